"""Queries for feature engineering, model training, scoring and backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics.state import MACHINE_KEY, get_current_machines
from shiftloom.models import evaluation, site_models, splits, training
from shiftloom.models.features import FeatureIndex
from shiftloom.models.registry import BREAKDOWN_RISK, CYCLE_TIME, ModelRegistry
from shiftloom.plans.durations import with_job_minutes
from shiftloom.queries.machines import machine_runs
from shiftloom.sources.feeds import MACHINE
from shiftloom.sources.tables import InputTables
from shiftloom.storage.folders import Folder, create_job_folder
from shiftloom.storage.intermediate import materialize


def run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature index and return each run's one-hot machine type and both labels."""
    runs = _materialize_runs(spark, data_dir)
    folder = create_job_folder(spark, "features")
    FeatureIndex.of(runs).save(folder)
    feature_columns = ["feature_count", "feature_index", "feature_name"]
    encoded = FeatureIndex.load(folder).encode(runs)
    return encoded.select(
        "seq", *feature_columns, "duration_minutes", "ended_in_breakdown"
    )


def encode_machines_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each machine's current type using the training feature index."""
    encoded = FeatureIndex.of(machine_runs(spark, data_dir)).encode(
        _load_current_machines(spark, data_dir)
    )
    return encoded.select(
        *MACHINE_KEY, "type", "feature_count", "feature_index", "is_unseen"
    )


def split_runs_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split runs 80/20, stratified by the breakdown label."""
    labels = machine_runs(spark, data_dir).select("seq", "ended_in_breakdown")
    return splits.stratified_split(materialize(labels))


def training_data_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site has enough runs and breakdowns for training."""
    history = InputTables(spark, data_dir).history(MACHINE)
    return training.check_training_data(history, machine_runs(spark, data_dir))


def train_cycle_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save the cycle-time model; return every run with its prediction."""
    scored = training.train_cycle_time(
        _materialize_runs(spark, data_dir), _open_registry(spark)
    )
    return scored.drop("site_id", "ended_in_breakdown")


def train_breakdown_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save the model of breakdown risk; return every run with its risk."""
    scored = training.train_breakdown_risk(
        _materialize_runs(spark, data_dir), _open_registry(spark)
    )
    return scored.drop("site_id", "duration_minutes")


def train_site_cycle_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log and save a cycle-time model per site; return every run with its prediction."""
    scored = site_models.train_site_models(
        _materialize_runs(spark, data_dir), _open_registry(spark)
    )
    return scored.drop("ended_in_breakdown")


def predict_job_minutes(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Predict job minutes per machine with the model in ``models``, or train one if omitted."""
    registry = _open_registry(spark, models)
    if models is None:
        training.train_cycle_time(machine_runs(spark, data_dir), registry)
    return with_job_minutes(
        _load_current_machines(spark, data_dir), registry.load(CYCLE_TIME)
    ).selectExpr(
        *MACHINE_KEY,
        "type",
        "run_minutes AS predicted_minutes",
        "changeover_minutes",
        "job_minutes",
    )


def score_breakdown_risk(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Each machine's breakdown risk under the model saved in ``models``, or under a new one."""
    registry = _open_registry(spark, models)
    if models is None:
        training.train_breakdown_risk(_materialize_runs(spark, data_dir), registry)
    return registry.load(BREAKDOWN_RISK).predict(
        _load_current_machines(spark, data_dir), "risk"
    )


def backtest_cycle_time_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily MAE of a cycle-time estimate that is retrained nightly."""
    return evaluation.backtest_cycle_time_mae(machine_runs(spark, data_dir))


def backtest_breakdown_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare machine type and per-machine history as breakdown predictors by AUC."""
    return evaluation.backtest_breakdown_auc(machine_runs(spark, data_dir))


def _load_current_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_machines(InputTables(spark, data_dir).history(MACHINE)).drop(
        "event_time"
    )


def _materialize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        machine_runs(spark, data_dir).drop("machine_id", "started_at", "ended_at")
    )


def _open_registry(spark: SparkSession, path: str | None = None) -> ModelRegistry:
    return ModelRegistry(
        create_job_folder(spark, "models") if path is None else Folder(spark, path)
    )
