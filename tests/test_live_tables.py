"""Live table tests: results are correct regardless of micro-batch boundaries and crashes."""

import pytest

from shiftloom.analytics.state import MACHINES, OPERATORS, ORDERS
from shiftloom.queries import live
from shiftloom.queries.definitions import load_sql_definitions
from shiftloom.sources.feeds import MACHINE, MATERIAL, OPERATOR, SCHEDULE, WORKORDER
from shiftloom.storage.intermediate import materialize
from shiftloom.streaming import machine_events
from shiftloom.streaming.current_state import CurrentState
from shiftloom.streaming.machine_events import (
    BreakdownWindows,
    LiveRuns,
    MachineEventDeduplicator,
)
from shiftloom.streaming.order_events import (
    EscalationConfirmations,
    LiveOrderCounts,
    LiveTardinessTrend,
)
from tests.support import wire
from tests.support.brute_force import last_non_null
from tests.support.datasets import assert_same_rows, at, event, group_rows, collect_rows
from tests.support.restarts import feed_in_slices, drop_last_commit


def group_events_by_key(dataset, feed):
    events = dataset.history(feed) + wire.decode_accepted(feed, dataset.messages(feed))
    return group_rows(events, "site_id", feed.key)


def expected_state(dataset, entity):
    feed, columns = {
        MACHINES.name: (MACHINE, ["status", "type"]),
        ORDERS.name: (WORKORDER, ["status", "priority"]),
        OPERATORS.name: (OPERATOR, ["shift", "available"]),
    }[entity.name]
    rows_by_key = {
        key: {
            name: last_non_null(events, name)
            for name in [*entity.keys, *columns, "event_time"]
        }
        for key, events in group_events_by_key(dataset, feed).items()
    }
    if entity is ORDERS:
        materials = group_events_by_key(dataset, MATERIAL)
        for key, row in rows_by_key.items():
            row["due_date"] = last_non_null(materials.get(key, []), "due_date")
    return list(rows_by_key.values())


def expected_trend(dataset):
    schedules = group_rows(
        wire.decode_accepted(SCHEDULE, dataset.messages(SCHEDULE)),
        "site_id",
        "solved_at",
    )
    return [
        {
            "site_id": site_id,
            "solved_at": solved_at,
            "total_tardy": sum(row["tardy_minutes"] for row in rows),
            "orders_in_batch": len(rows),
        }
        for (site_id, solved_at), rows in schedules.items()
    ]


def assert_events_deduplicated(rows, dataset):
    dedup_keys = ["site_id", "machine_id", "status", "event_time"]
    input_by_key = group_rows(
        wire.decode_accepted(MACHINE, dataset.messages(MACHINE)), *dedup_keys
    )
    output_by_key = group_rows(rows, *dedup_keys)
    assert set(output_by_key) == set(input_by_key)
    for key, (row,) in output_by_key.items():
        assert row["msg_id"] in group_rows(input_by_key[key], "msg_id")


@pytest.mark.parametrize(
    "query, entity",
    [
        (live.upsert_current_machines, MACHINES),
        (live.upsert_current_orders, ORDERS),
        (live.upsert_current_operators, OPERATORS),
    ],
)
def test_current_state_has_latest_values_from_history_and_messages(
    query, entity, dataset
):
    assert_same_rows(dataset.run(query), expected_state(dataset, entity))


def test_resent_events_are_deduplicated(dataset):
    assert_events_deduplicated(dataset.run(live.stream_drop_resent_events), dataset)


def test_tardiness_trend_counts_every_valid_message(dataset):
    assert_same_rows(dataset.run(live.stream_tardiness_trend), expected_trend(dataset))


def run_with_restarts(make_job, feeds, source, inputs, folder):
    """Run a new job instance on each slice of messages, simulating a crash after each run."""
    for _ in feed_in_slices(source, inputs, feeds):
        job = make_job(folder)
        job.start(inputs.tables).awaitTermination()
        drop_last_commit(folder)
    return job


def test_current_state_recovers_from_crashes(odd_plant, inputs, folder):
    feeds = [WORKORDER, MATERIAL]
    job = run_with_restarts(
        lambda job_folder: CurrentState(ORDERS, job_folder, odd_plant.tables),
        feeds,
        odd_plant,
        inputs,
        folder,
    )
    assert_same_rows(collect_rows(job.read()), expected_state(odd_plant, ORDERS))
    decoded = [
        row for feed in feeds for row in wire.decode(feed, odd_plant.messages(feed))
    ]
    assert job.quarantine.read().count() == sum(
        row["error_kind"] is not None for row in decoded
    )


def test_resent_events_are_deduplicated_after_crashes(odd_plant, inputs, folder):
    job = run_with_restarts(
        MachineEventDeduplicator, [MACHINE], odd_plant, inputs, folder
    )
    inputs.add_messages(MACHINE, odd_plant.messages(MACHINE))
    job.start(inputs.tables).awaitTermination()
    assert_events_deduplicated(collect_rows(job.read()), odd_plant)


def test_tardiness_trend_recovers_from_crashes(odd_plant, inputs, folder):
    job = run_with_restarts(LiveTardinessTrend, [SCHEDULE], odd_plant, inputs, folder)
    assert_same_rows(collect_rows(job.read()), expected_trend(odd_plant))


@pytest.mark.parametrize(
    "make_job, feeds, definition",
    [
        (LiveRuns, [MACHINE], "stream_machine_runs"),
        (BreakdownWindows, [MACHINE], "stream_breakdown_windows"),
        (LiveOrderCounts, [WORKORDER], "stream_order_status_summary"),
        (
            EscalationConfirmations,
            [MATERIAL, WORKORDER],
            "stream_escalation_confirmations",
        ),
    ],
)
def test_table_matches_sql_definition_after_each_out_of_order_batch(
    make_job, feeds, definition, odd_plant, inputs, folder
):
    for batch_index in range(2):
        for feed in feeds:
            inputs.add_history(feed, odd_plant.history(feed)[batch_index::2])
        job = make_job(folder)
        job.start(inputs.tables).awaitTermination()
        assert_same_rows(
            collect_rows(job.read()),
            inputs.sql(load_sql_definitions()[definition]).to_pylist(),
        )
        drop_last_commit(folder)


def test_late_event_on_separate_day_inserts_updates_or_deletes_run(inputs, folder):
    job = LiveRuns(folder)

    def ingest_and_get_runs(*status_updates):
        rows = [
            event(n, at(days=n), machine_id="M-1", status=status)
            for n, status in status_updates
        ]
        inputs.add_history(MACHINE, rows)
        job.start(inputs.tables).awaitTermination()
        return sorted(
            ((run.started_at - at()).days, run.seq) for run in job.read().collect()
        )

    assert ingest_and_get_runs((0, "running"), (30, "idle")) == [(0, 30)]
    assert ingest_and_get_runs((20, "maintenance")) == []
    assert ingest_and_get_runs((10, "down"), (25, "running")) == [(0, 10), (25, 30)]
    assert ingest_and_get_runs((5, "running"), (15, "running")) == [(5, 10), (25, 30)]


def test_live_runs_materializes_only_prior_batch_events_even_on_replay(
    inputs, folder, monkeypatch
):
    materialized_seqs = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_seqs.append(sorted(row.seq for row in materialized_df.collect()))
        return materialized_df

    monkeypatch.setattr(machine_events, "materialize", materialize_spy)
    for status_updates in ([(1, "running"), (5, "idle")], [(3, "down")]):
        rows = [
            event(n, at(minutes=n), machine_id="M-1", status=status)
            for n, status in status_updates
        ]
        inputs.add_history(MACHINE, rows)
        LiveRuns(folder).start(inputs.tables).awaitTermination()
        drop_last_commit(folder)
    assert materialized_seqs == [[], [], [1, 5]]
    assert LiveRuns(folder).read().select("seq", "duration_minutes").collect() == [
        (3, 2)
    ]
