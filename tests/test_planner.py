"""From disruptions over the cooldown to published plans."""

import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiftloom.analytics.machines import get_completed_runs
from shiftloom.models.registry import CYCLE_TIME, ModelRegistry
from shiftloom.models.training import train_cycle_time
from shiftloom.plans.durations import MeanRunTimeEstimator
from shiftloom.queries import live
from shiftloom.sources.feeds import MACHINE, MATERIAL, PLANT_FEEDS, SCHEDULE, WORKORDER
from shiftloom.sources.tables import BATCH_BYTES_SETTING
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable
from shiftloom.streaming.planner import DisruptionPlanner, WallClockPlanner
from shiftloom.streaming.triggers import (
    DISRUPTION_FEEDS,
    TriggerThrottle,
    DisruptionLog,
)
from tests.support import brute_force, wire
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.plan_checks import assert_optimal_plan
from tests.support.restarts import feed_in_slices, drop_last_commit, wait_until


def expected_disruptions(dataset):
    return brute_force.disruptions(
        dataset.messages(MACHINE), dataset.messages(MATERIAL)
    )


def add_breakdowns(inputs, *seconds, site_id=1):
    report = partial(wire.message, MACHINE, site_id=site_id, status="down")
    inputs.add_messages(
        MACHINE, [report(s, at(s), machine_id=f"M-{s}") for s in seconds]
    )


def add_site(inputs, site_id):
    report = partial(event, site_id, at(), site_id)
    inputs.add_history(MACHINE, [report(machine_id="spare", status="idle")])
    inputs.add_history(
        WORKORDER, [report(order_id="O-1", status="queued", priority="normal")]
    )


def collect_outcomes(planner):
    outcomes = planner.replans.outcomes.read().orderBy("fired_at")
    return outcomes.select("site_id", "outcome", "orders_published").collect()


def collect_trigger_firings(job):
    return sorted(
        ((row.fired_at - at()).seconds, row.disruptions) for row in job.read().collect()
    )


@pytest.fixture
def small_plant(inputs):
    add_site(inputs, 1)
    return inputs


@pytest.fixture
def three_sites(inputs):
    """Each has one order, one spare machine and a breakdown."""
    for site_id in (1, 2, 3):
        add_site(inputs, site_id)
        add_breakdowns(inputs, site_id, site_id=site_id)
    return inputs


@pytest.fixture(scope="module")
def saved_models(spark, odd_plant, tmp_path_factory):
    registry = ModelRegistry(Folder(spark, str(tmp_path_factory.mktemp("models"))))
    train_cycle_time(get_completed_runs(odd_plant.tables.history(MACHINE)), registry)
    return registry


def test_disruptions_are_found_in_both_feeds(dataset):
    assert_same_rows(
        dataset.run(live.stream_disruptions), expected_disruptions(dataset)
    )


def test_triggers_cover_every_disruption_once(dataset):
    expected = brute_force.compute_triggers(expected_disruptions(dataset))
    assert_same_rows(dataset.run(live.stream_cooldown_triggers), expected)


def test_each_trigger_is_planned_on_what_was_known_when_it_fired(dataset):
    expected = brute_force.replans(dataset)
    for row in expected:
        del row["disruptions"]
    assert_same_rows(dataset.run(live.reschedule_on_disruption), expected)


def test_a_job_started_at_the_latest_message_skips_only_the_first_backlog(
    inputs, folder
):
    for second in (1, 2, 3):
        add_breakdowns(inputs, second)
        DisruptionLog(folder).start(inputs.tables, position="latest").awaitTermination()
        drop_last_commit(folder)
    assert sorted(row.detail for row in DisruptionLog(folder).read().collect()) == [
        "M-2",
        "M-3",
    ]


def test_triggers_do_not_depend_on_cuts_or_crashes(odd_plant, inputs, folder):
    for _ in feed_in_slices(odd_plant, inputs, DISRUPTION_FEEDS, slices=7):
        TriggerThrottle(folder).start(inputs.tables).awaitTermination()
        drop_last_commit(folder)
    TriggerThrottle(folder).start(inputs.tables, flush=True).awaitTermination()
    expected = brute_force.compute_triggers(expected_disruptions(odd_plant))
    assert_same_rows(collect_rows(TriggerThrottle(folder).read()), expected)


def test_pending_disruptions_fire_once_any_site_moves_the_clock(inputs, folder):
    job = TriggerThrottle(folder)
    add_breakdowns(inputs, 0, 3, 5)
    job.start(inputs.tables).awaitTermination()
    assert collect_trigger_firings(job) == [(0, 1)]

    inputs.add_messages(MACHINE, [wire.raw_message(99, at(16), None, site_id=2)])
    job.start(inputs.tables).awaitTermination()
    assert collect_trigger_firings(job) == [(0, 1), (15, 2)]

    # This one was overtaken on its way, so it misses the firing at second 15.
    add_breakdowns(inputs, 7)
    job.start(inputs.tables, flush=True).awaitTermination()
    assert collect_trigger_firings(job) == [(0, 1), (15, 2), (30, 1)]


def test_a_pause_between_catch_up_runs_changes_no_firing(inputs, folder, monkeypatch):
    job = TriggerThrottle(folder)
    real_time = time.time
    add_breakdowns(inputs, 0, 3)
    job.start(inputs.tables).awaitTermination()
    monkeypatch.setattr(time, "time", lambda: real_time() + 16)
    job.start(inputs.tables).awaitTermination()
    add_breakdowns(inputs, 5)
    add_breakdowns(inputs, 6, site_id=2)
    job.start(inputs.tables, flush=True).awaitTermination()
    assert collect_trigger_firings(job) == [(0, 1), (6, 1), (15, 2)]

    # No firing of its own site has overtaken this one.
    add_breakdowns(inputs, 1, site_id=3)
    job.start(inputs.tables).awaitTermination()
    assert collect_trigger_firings(job) == [(0, 1), (1, 1), (6, 1), (15, 2)]


def test_small_batches_in_any_order_give_the_same_triggers_and_plans(
    odd_plant, inputs, configure
):
    for feed in PLANT_FEEDS:
        inputs.add_history(feed, odd_plant.history(feed))
        for part in range(3):
            inputs.add_messages(feed, odd_plant.messages(feed)[part::3])
    configure(BATCH_BYTES_SETTING, 1)
    test_triggers_cover_every_disruption_once(inputs)
    test_each_trigger_is_planned_on_what_was_known_when_it_fired(inputs)


def test_pending_disruptions_fire_when_all_feeds_fall_silent(inputs, folder):
    job = TriggerThrottle(folder, seconds=2)
    add_breakdowns(inputs, 0, 1)
    query = job.start(inputs.tables, every="500 milliseconds")
    try:
        wait_until(lambda: collect_trigger_firings(job) == [(0, 1), (2, 1)], query)
    finally:
        query.stop()


def test_the_planner_publishes_each_plan_once_despite_crashes(
    odd_plant, inputs, folder
):
    run_times = MeanRunTimeEstimator.of(odd_plant.tables.history(MACHINE))
    for is_last in feed_in_slices(odd_plant, inputs, PLANT_FEEDS):
        planner = DisruptionPlanner(folder, odd_plant.tables, run_times)
        planner.start(inputs.tables, flush=is_last).awaitTermination()
        drop_last_commit(folder)
    outcomes = collect_rows(planner.replans.outcomes.read())
    assert_same_rows(outcomes, brute_force.replans(odd_plant))

    messages = wire.decode(SCHEDULE, collect_rows(planner.replans.outbox.table.read()))
    assert len(group_rows(messages, "msg_id")) == len(messages)
    assert all(row["msg_key"] == row["order_id"] for row in messages)
    cause = ["site_id", "solved_at", "triggered_by", "trigger_detail"]
    expected = [
        {**row, "solved_at": row["fired_at"].replace(microsecond=0)}
        for row in outcomes
        for _ in range(row["orders_published"])
    ]
    assert_same_rows(select_columns(messages, *cause), select_columns(expected, *cause))


def test_one_bad_site_costs_the_others_nothing_and_the_planner_goes_on(
    three_sites, folder
):
    class Given:
        minutes = "IF(site_id = 2, raise_error('bad machine data'), 30)"

        def predict(self, rows, name):
            return rows.selectExpr("*", f"double({self.minutes}) AS {name}")

    planner = DisruptionPlanner(folder, three_sites.tables, Given())
    planner.drain(three_sites.tables)
    assert collect_outcomes(planner) == [
        (1, "scheduled", 1),
        (2, "failed", 0),
        (3, "scheduled", 1),
    ]
    Given.minutes = "30"
    add_breakdowns(three_sites, 100, site_id=2)
    planner.drain(three_sites.tables)
    assert collect_outcomes(planner)[3:] == [(2, "scheduled", 1)]


@pytest.mark.parametrize("table", ["plans", "outbox", "outcomes"])
def test_every_plan_goes_out_once_after_an_outage(
    three_sites, folder, monkeypatch, waits, table
):
    source = three_sites.tables
    append = AppendTable.append

    def unreachable(self, *args, **note):
        if self.folder.name == table:
            raise OSError("storage is unreachable")
        append(self, *args, **note)

    planner = DisruptionPlanner(
        folder, source, MeanRunTimeEstimator.of(source.history(MACHINE))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", unreachable)
        planner.drain(source)
    assert collect_outcomes(planner) == []
    planner.drain(source)
    assert collect_outcomes(planner) == [(site, "scheduled", 1) for site in (1, 2, 3)]
    assert sorted(
        row.site_id for row in planner.replans.outbox.table.read().collect()
    ) == [1, 2, 3]


def test_each_trigger_gets_the_best_plan_under_the_saved_model(dataset, saved_models):
    events = brute_force.load_events(dataset)
    types = dataset.spark.createDataFrame(
        zip({None, *group_rows(events[0], "type")}), "type STRING"
    )
    minutes = dict(saved_models.load(CYCLE_TIME).predict(types, "minutes").collect())
    query = partial(live.reschedule_with_trained_model, models=saved_models.folder.path)
    plans = group_rows(dataset.run(query), "site_id", "fired_at")
    for trigger, site in brute_force.sites_at_triggers(dataset, minutes.get):
        plan = plans.pop((trigger["site_id"], trigger["fired_at"]), [])
        assert all(row["triggered_by"] == trigger["triggered_by"] for row in plan)
        if site.outcome() == "scheduled":
            assert_optimal_plan(plan, site)
            assert all(
                row["job_minutes"] == site.job_minutes[row["machine_id"]]
                for row in plan
            )
        else:
            assert [row["machine_id"] for row in plan] == [None] * len(site.selected())
    assert not plans


def test_the_wall_clock_planner_avoids_a_machine_that_just_broke(
    small_plant, folder, saved_models
):
    small_plant.add_history(MACHINE, [event(2, at(), machine_id="M-5", status="idle")])
    planner = WallClockPlanner(
        folder, small_plant.tables, saved_models.load(CYCLE_TIME)
    )
    add_breakdowns(small_plant, 5)
    planner.start(small_plant.tables, position="earliest").awaitTermination()
    assert [row.machine_id for row in planner.replans.orders().collect()] == ["spare"]


def test_the_wall_clock_planner_cools_down_from_the_end_of_a_solve(small_plant, folder):
    source = small_plant.tables
    planner = WallClockPlanner(
        folder, source, MeanRunTimeEstimator.of(source.history(MACHINE)), 4
    )
    add_breakdowns(small_plant, 1)
    planner.start(source).awaitTermination()
    assert planner.replans.outcomes.read().isEmpty()

    add_breakdowns(small_plant, 2)
    planner.start(source).awaitTermination()
    drop_last_commit(folder)
    new_order = wire.message(WORKORDER, 1, at(2), order_id="O-2", status="queued")
    small_plant.add_messages(WORKORDER, [new_order])
    add_breakdowns(small_plant, 3, 4)
    planner.start(source).awaitTermination()
    planner.drain(source)

    outcomes = planner.replans.outcomes
    first, second = outcomes.read().orderBy("fired_at").collect()
    assert (first.trigger_detail, first.orders_published) == ("M-2", 1)
    assert second.trigger_detail == "M-4 (+1 more disruption(s) during cooldown)"
    assert second.orders_published == 2
    assert planner.replans.outbox.table.read().count() == 3
    published_at = (
        planner.replans.outbox.table.read().selectExpr("min(received_at)").first()[0]
    )
    assert second.fired_at >= published_at + timedelta(seconds=4)


def test_the_wall_clock_planner_answers_every_disruption_from_what_is_loaded(dataset):
    rows = dataset.run(live.reschedule_on_wall_clock)
    received = [
        row["received_at"] for feed in PLANT_FEEDS for row in dataset.messages(feed)
    ]
    first = min(received, default=at())
    last = max(received, default=at())
    # The messages are replayed in two halves.
    halfway = first + (last - first) // 2
    loaded = [brute_force.load_site_states(dataset, end) for end in (halfway, last)]
    disruptions = group_rows(expected_disruptions(dataset), "site_id")
    assert set(group_rows(rows, "site_id")) == set(disruptions)
    for site_id, own in group_rows(rows, "site_id").items():
        assert sum(row["disruptions"] for row in own) == len(disruptions[site_id])
        times = sorted(row["fired_at"] for row in own)
        assert all(b - a >= timedelta(seconds=15) for a, b in zip(times, times[1:]))
        began_early = min(d["received_at"] for d in disruptions[site_id]) <= halfway
        for row in own:
            site = loaded[0 if began_early and row["fired_at"] == times[0] else 1].get(
                site_id
            )
            expected = (site.outcome(), site.least_cost()) if site else ("empty", None)
            assert (row["outcome"], row["weighted_tardiness"]) == expected


def test_stopping_the_planner_in_the_middle_of_a_solve_loses_no_plan(
    small_plant, folder, tmp_path
):
    solving = tmp_path / "solving"

    class SlowAtFirst:
        def predict(self, rows, name):
            def minutes(_):
                if not solving.exists():
                    solving.touch()
                    time.sleep(60)
                return 30.0

            return rows.withColumn(name, F.udf(minutes, "double")("type"))

    planner = DisruptionPlanner(folder, small_plant.tables, SlowAtFirst())
    add_breakdowns(small_plant, 10)
    query = planner.start(small_plant.tables, flush=True)
    wait_until(solving.exists, query)
    query.stop()
    planner.drain(small_plant.tables)
    assert [row.outcome for row in planner.replans.outcomes.read().collect()] == [
        "scheduled"
    ]
    assert planner.replans.outbox.table.read().count() == 1
