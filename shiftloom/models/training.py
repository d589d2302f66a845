"""Jobs that train, evaluate, log and save the models.

Each job takes completed runs and returns them with ``is_test``, the prediction and the test
metric. Runs are aggregated in one pass into a histogram used for both fitting and evaluation.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftloom.analytics.state import SITE_KEY
from shiftloom.models.boosting import (
    MAX_DEPTH,
    LEARNING_RATE,
    TREES,
    Learner,
    MachineTypeModel,
    UntrainedModel,
)
from shiftloom.models.evaluation import roc_auc
from shiftloom.models.features import FeatureIndex
from shiftloom.models.registry import BREAKDOWN_RISK, CYCLE_TIME, ModelRegistry
from shiftloom.models.splits import random_split, stratified_split
from shiftloom.operators.combine import union_by_name
from shiftloom.storage.intermediate import materialize

log = logging.getLogger(__name__)

# Below these thresholds a model still trains, but its predictions are unreliable.
MIN_RUNS = 10
MIN_BREAKDOWNS = 5


def check_training_data(machine_history: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether each site has enough runs and breakdowns for training."""
    return (
        union_by_name(
            [
                machine_history.select(SITE_KEY),
                runs.select("site_id", "ended_in_breakdown"),
            ]
        )
        .groupBy("site_id")
        .agg(
            F.expr("count(ended_in_breakdown) AS runs"),
            F.expr("count_if(ended_in_breakdown = 1) AS breakdowns"),
        )
        .selectExpr(
            "*",
            "int(breakdowns > 0) + int(runs > breakdowns) AS label_classes",
            f"runs < {MIN_RUNS} AS too_few_runs",
            f"breakdowns < {MIN_BREAKDOWNS} AS too_few_breakdowns",
        )
    )


def train_cycle_time(runs: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Train the run duration regressor and add ``predicted_minutes`` and ``test_mae_minutes``."""
    split_runs = random_split(runs)
    histogram, counts = _count_runs(split_runs, "duration_minutes")
    # Under squared error, fitting each type's mean, weighted by run count, equals fitting its runs.
    examples = (
        histogram.filter("NOT is_test")
        .groupBy("type")
        .agg(
            _weighted_mean("duration_minutes").alias("label"),
            F.expr("sum(runs) AS weight"),
        )
    )
    model = _fit(GBTRegressor, examples, histogram, counts)
    holdout = model.predict(histogram.filter("is_test"), "predicted")
    mae = holdout.select(_weighted_mean("abs(predicted - duration_minutes)")).first()[0]
    warning = (
        f"only {counts.runs} runs to learn from" if counts.runs < MIN_RUNS else None
    )
    _register(registry, CYCLE_TIME, model, counts, warning, test_mae_minutes=mae)
    scored = model.predict(split_runs, "predicted_minutes")
    return scored.withColumn("test_mae_minutes", F.lit(mae).cast("double"))


def train_breakdown_risk(runs: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Train the classifier for a run's breakdown probability and add ``risk`` and ``test_auc``.

    ``runs`` should be materialized, because the stratified split scans it several times.
    """
    split_runs = stratified_split(runs)
    histogram, counts = _count_runs(split_runs)
    examples = histogram.filter("NOT is_test").selectExpr(
        "type", "ended_in_breakdown AS label", "runs AS weight"
    )
    model = _fit(GBTClassifier, examples, histogram, counts)
    holdout = histogram.filter("is_test").selectExpr(
        "'model' AS predictor",
        "type",
        "runs",
        "runs * ended_in_breakdown AS breakdowns",
    )
    auc = roc_auc(model.predict(holdout, "score"), ["model"]).first().auc
    too_few_breakdowns = counts.breakdown_count < MIN_BREAKDOWNS
    warning = (
        f"only {counts.breakdown_count} breakdowns to learn from"
        if too_few_breakdowns
        else None
    )
    _register(registry, BREAKDOWN_RISK, model, counts, warning, test_auc=auc)
    return model.predict(split_runs, "risk").withColumn(
        "test_auc", F.lit(auc).cast("double")
    )


def _count_runs(split_runs: DataFrame, *extra_keys: str) -> tuple[DataFrame, Row]:
    """Return materialized run counts by type, split, outcome and ``extra_keys``, plus totals."""
    keys = ["type", "is_test", "ended_in_breakdown", *extra_keys]
    histogram = materialize(split_runs.groupBy(keys).agg(F.expr("count(*) AS runs")))
    totals = histogram.selectExpr(
        "sum(runs) AS runs",
        "sum(IF(is_test, 0, runs)) AS training_rows",
        "sum(runs * ended_in_breakdown) AS breakdown_count",
    )
    return histogram, totals.fillna(0).first()


def _weighted_mean(value_expr: str) -> Column:
    return F.expr(f"sum(runs * {value_expr}) / sum(runs)")


def _fit(
    learner: Learner, examples: DataFrame, histogram: DataFrame, counts: Row
) -> MachineTypeModel | UntrainedModel:
    if counts.training_rows == 0:
        return UntrainedModel()
    return MachineTypeModel.fit(learner, examples, FeatureIndex.of(histogram))


def _register(
    registry: ModelRegistry,
    name: str,
    model: MachineTypeModel | UntrainedModel,
    counts: Row,
    warning: str | None,
    **metrics: float | None,
) -> None:
    """Save the model if trained, and log the training run even if there was no training data."""
    if warning:
        log.warning("the %s model has %s", name, warning)
    params = {
        "trees": TREES,
        "depth": MAX_DEPTH,
        "learning_rate": LEARNING_RATE,
        **counts.asDict(),
    }
    summary = registry.folder.spark.range(1, numPartitions=1).select(
        F.expr("bigint(NULL) AS site_id"),
        F.lit(warning).cast("string").alias("warning"),
        *(
            F.lit(value).alias(column)
            for column, value in {**params, **metrics}.items()
        ),
    )
    model_folder = (
        registry.save(name, model) if isinstance(model, MachineTypeModel) else None
    )
    registry.log_training(name, model_folder, summary, list(params), list(metrics))
    log.info("trained the %s model on %d runs: %s", name, counts.training_rows, metrics)
