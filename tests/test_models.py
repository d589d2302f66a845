"""Model tests: training, prediction accuracy, run logging and persistence."""

import logging
import math
from statistics import fmean

import pytest
from pyspark.ml.regression import GBTRegressor

from shiftloom.analytics.machines import get_completed_runs
from shiftloom.models import boosting
from shiftloom.models.boosting import MachineTypeModel, UntrainedModel
from shiftloom.models.features import FeatureIndex
from shiftloom.models.registry import BREAKDOWN_RISK, CYCLE_TIME, ModelRegistry
from shiftloom.models.site_models import SiteModels, train_site_models
from shiftloom.models.splits import stratified_split
from shiftloom.models.training import train_breakdown_risk, train_cycle_time
from shiftloom.queries import models
from shiftloom.sources.feeds import MACHINE
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize
from tests.support.brute_force import CHANGEOVER
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)

DURATION_PREDICTION_SCHEMA = "duration_minutes bigint, is_test boolean, predicted_minutes double, test_mae_minutes double"
RISK_PREDICTION_SCHEMA = (
    "ended_in_breakdown int, is_test boolean, risk double, test_auc double"
)


@pytest.fixture(scope="module")
def runs(sample):
    return materialize(get_completed_runs(sample.tables.history(MACHINE)))


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    return ModelRegistry(Folder(spark, str(tmp_path_factory.mktemp("models"))))


@pytest.fixture(scope="module")
def timed(runs, registry):
    return collect_rows(train_cycle_time(runs, registry))


@pytest.fixture(scope="module")
def risked(runs, registry):
    return collect_rows(train_breakdown_risk(runs, registry))


def get_unique_value(rows, column):
    (value,) = {row[column] for row in rows}
    return value


def get_types_with_enough_samples(rows):
    train_rows = group_rows(rows, "is_test")[False]
    by_type = group_rows(train_rows, "type")
    eligible_groups = [
        r
        for name, r in by_type.items()
        if name and len(r) >= max(100, len(train_rows) / 100)
    ]
    assert len(eligible_groups) >= 5
    return eligible_groups


def get_logged_run(registry, model_name):
    (entry,) = group_rows(collect_rows(registry.training_runs()), "model")[model_name]
    return dict(entry["params"]), dict(entry["metrics"]), entry["warning"]


def test_cycle_time_model_converges_to_mean_per_type(timed, registry):
    test_rows = group_rows(timed, "is_test")[True]
    assert abs(len(test_rows) - len(timed) / 5) <= 2 * math.sqrt(len(timed))
    # Null types have no indicator feature, so they always share a leaf and slightly bias rare types.
    for rows in get_types_with_enough_samples(timed):
        mean = fmean(row["duration_minutes"] for row in rows)
        assert get_unique_value(rows, "predicted_minutes") == pytest.approx(mean, abs=2)
    mae = fmean(
        abs(row["predicted_minutes"] - row["duration_minutes"]) for row in test_rows
    )
    assert get_unique_value(timed, "test_mae_minutes") == pytest.approx(mae)

    params, metrics, warning = get_logged_run(registry, CYCLE_TIME)
    assert (params["trees"], params["depth"]) == (50, 3)
    assert params["training_rows"] == len(timed) - len(test_rows)
    assert (metrics, warning) == ({"test_mae_minutes": pytest.approx(mae)}, None)


def test_risk_model_converges_to_breakdown_rate_per_type(risked, registry):
    for rows in get_types_with_enough_samples(risked):
        breakdown_rate = fmean(row["ended_in_breakdown"] for row in rows)
        assert get_unique_value(rows, "risk") == pytest.approx(breakdown_rate, abs=0.01)
    by_label = group_rows(group_rows(risked, "is_test")[True], "ended_in_breakdown")
    auc = fmean(
        (positive["risk"] > negative["risk"])
        + (positive["risk"] == negative["risk"]) / 2
        for positive in by_label[1]
        for negative in by_label[0]
    )
    assert get_unique_value(risked, "test_auc") == pytest.approx(auc)

    params, metrics, _ = get_logged_run(registry, BREAKDOWN_RISK)
    assert params["breakdown_count"] == sum(row["ended_in_breakdown"] for row in risked)
    assert metrics == {"test_auc": pytest.approx(auc)}


def test_machine_scores_match_run_predictions_for_same_type(
    spark, sample, registry, timed, risked
):
    cases = [
        (models.predict_job_minutes, timed, "predicted_minutes"),
        (models.score_breakdown_risk, risked, "risk"),
    ]
    for query, scored_runs, column in cases:
        expected = {
            name: get_unique_value(rows, column)
            for name, rows in group_rows(scored_runs, "type").items()
        }
        machines = collect_rows(
            query(spark, str(sample.path), models=registry.folder.path)
        )
        assert len(machines) == len(
            group_rows(sample.history(MACHINE), "site_id", "machine_id")
        )
        for row in machines:
            assert row[column] == expected.get(row["type"], expected[None])
            if "job_minutes" in row:
                assert row["job_minutes"] == round(
                    row[column] + CHANGEOVER.get(row["type"], 15)
                )


def test_saved_model_preserves_feature_columns_and_ignores_unseen_types(
    spark, registry, timed
):
    model = registry.load(CYCLE_TIME)
    known_types = sorted({row["type"] for row in timed} - {None})
    columns = model.features.table.orderBy("feature_index").collect()
    assert [column.feature_name for column in columns] == [
        f"type_{name}" for name in known_types
    ]
    unseen_df = spark.createDataFrame([(None,), ("Teleporter",)], "type STRING")
    assert math.isfinite(
        get_unique_value(collect_rows(model.predict(unseen_df, "minutes")), "minutes")
    )


def test_training_handles_high_cardinality_types(spark, folder, monkeypatch):
    monkeypatch.setattr(boosting, "TREES", 1)
    types_df = spark.range(100_001).selectExpr("string(id) AS type")
    rows = [("7", 9.0, 1), ("99999", 50.0, 1)]
    train_df = spark.createDataFrame(rows, ["type", "label", "weight"])
    MachineTypeModel.fit(GBTRegressor, train_df, FeatureIndex.of(types_df)).save(folder)
    model = MachineTypeModel.load(folder)
    assert model.features.table.count() == 100_001
    assert all(
        row.minutes == row.label for row in model.predict(train_df, "minutes").collect()
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (models.train_cycle_time_model, f"type string, {DURATION_PREDICTION_SCHEMA}"),
        (
            models.train_site_cycle_time_models,
            f"site_id bigint, type string, {DURATION_PREDICTION_SCHEMA}",
        ),
        (models.train_breakdown_risk_model, f"type string, {RISK_PREDICTION_SCHEMA}"),
    ],
    ids=["cycle time", "site cycle time", "breakdown risk"],
)
def test_training_queries_return_every_run_with_its_prediction(inputs, query, columns):
    status_updates = [("running", "CNC"), ("idle", None)] * 30
    inputs.add_history(
        MACHINE,
        [
            event(
                n,
                at(minutes=20 * n),
                machine_id="M-1",
                status=status,
                type=machine_type,
            )
            for n, (status, machine_type) in enumerate(status_updates)
        ],
    )
    scored_df = query(inputs.spark, str(inputs.path))
    assert ", ".join(map(" ".join, scored_df.dtypes)) == f"seq bigint, {columns}"
    rows = scored_df.collect()
    assert sorted(row.seq for row in rows) == list(range(1, 60, 2))
    for *_, label, _, prediction, metric in rows:
        assert prediction == pytest.approx(label, abs=0.03)
        assert not metric


def test_site_models_fit_each_site_independently(runs, folder):
    registry = ModelRegistry(folder)
    by_site = group_rows(collect_rows(train_site_models(runs, registry)), "site_id")
    entries = {row["site_id"]: row for row in collect_rows(registry.training_runs())}
    assert set(entries) == set(by_site)
    for site_id, rows in by_site.items():
        splits = group_rows(rows, "is_test")
        for type_rows in group_rows(splits[False], "type").values():
            mean = fmean(row["duration_minutes"] for row in type_rows)
            assert get_unique_value(type_rows, "predicted_minutes") == pytest.approx(
                mean
            )
        errors = [
            abs(r["predicted_minutes"] - r["duration_minutes"])
            for r in splits.get(True, [])
        ]
        assert get_unique_value(rows, "test_mae_minutes") == (
            pytest.approx(fmean(errors)) if errors else None
        )
        assert dict(entries[site_id]["params"]) == {"training_rows": len(splits[False])}
        assert (entries[site_id]["warning"] is not None) == (len(rows) < 10)

    single_site_df = SiteModels.load(registry, site_id=1).predict(
        runs, "predicted_minutes"
    )
    predictions = collect_rows(single_site_df.filter("predicted_minutes IS NOT NULL"))
    columns = ["seq", "predicted_minutes"]
    assert_same_rows(
        select_columns(predictions, *columns), select_columns(by_site[1], *columns)
    )


def test_stratified_split_holds_out_a_fifth_of_each_label(dataset):
    for rows in group_rows(
        dataset.run(models.split_runs_stratified), "ended_in_breakdown"
    ).values():
        assert sum(row["is_test"] for row in rows) == round(len(rows) / 5)


@pytest.mark.parametrize("breakdowns, others", [(2, 3), (0, 8), (1003, 20_002)])
def test_stratified_split_is_exact_random_and_independent_of_partitioning(
    spark, breakdowns, others
):
    labels = spark.range(breakdowns + others).selectExpr(
        "id AS seq", f"int(id < {breakdowns}) AS ended_in_breakdown"
    )
    test_rows = collect_rows(stratified_split(labels).filter("is_test"))
    assert_same_rows(
        collect_rows(stratified_split(labels.repartition(7)).filter("is_test")),
        test_rows,
    )
    assert sum(row["ended_in_breakdown"] for row in test_rows) == round(breakdowns / 5)
    assert len(test_rows) == round(breakdowns / 5) + round(others / 5)
    if others > 1000:
        assert fmean(row["seq"] for row in test_rows) == pytest.approx(
            labels.count() / 2, rel=0.05
        )


def test_insufficient_data_warns_but_still_trains(spark, folder, caplog):
    registry = ModelRegistry(folder)
    null_type_runs = spark.range(3).selectExpr(
        "id AS seq", "string(NULL) AS type", "0 AS ended_in_breakdown"
    )
    with caplog.at_level(logging.WARNING):
        rows = collect_rows(train_breakdown_risk(null_type_runs, registry))
    assert "only 0 breakdowns" in caplog.text
    assert 0 <= get_unique_value(rows, "risk") < 0.03
    assert get_unique_value(rows, "test_auc") is None
    assert registry.load(BREAKDOWN_RISK).features.table.isEmpty()


def test_machine_scores_are_null_without_completed_runs(inputs):
    inputs.add_history(
        MACHINE, [event(1, at(), machine_id="M-1", status="running", type="Paint")]
    )
    (prediction,) = inputs.run(models.predict_job_minutes)
    assert (prediction["changeover_minutes"], prediction["job_minutes"]) == (25, None)
    assert [row["risk"] for row in inputs.run(models.score_breakdown_risk)] == [None]


def test_empty_input_yields_untrained_model_and_null_predictions(runs, folder):
    registry = ModelRegistry(folder)
    assert train_cycle_time(runs.limit(0), registry).isEmpty()
    assert get_logged_run(registry, CYCLE_TIME)[2] == "only 0 runs to learn from"
    model = registry.load(CYCLE_TIME)
    assert isinstance(model, UntrainedModel)
    assert model.predict(runs, "minutes").first().minutes is None
