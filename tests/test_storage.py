"""Tests for table storage: atomic writes, retries, retention and ownership checks on deletion."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftloom.analytics.dashboard import Dashboard
from shiftloom.analytics.state import MACHINE_KEY
from shiftloom.queries import feeds
from shiftloom.sources.feeds import FEEDS, MACHINE, PLANT_FEEDS, SCHEDULE, WORKORDER
from shiftloom.storage import folders, maintenance
from shiftloom.storage.event_days import DailyEventStore
from shiftloom.storage.folders import shared_root
from shiftloom.storage.history import HistoryStore
from shiftloom.storage.intermediate import (
    intermediate_scope,
    materialize,
    materialize_all,
)
from shiftloom.storage.layouts import AppendTable, KeyedTable, format_sequence_name
from shiftloom.streaming.runtime import start_query
from tests.support import wire
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.odd_plant import NOW


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a process restart by clearing the set of written paths."""
    return lambda: monkeypatch.setattr(folders, "_written_by_this_process", set())


def data_files(folder):
    return sorted(Path(folder.path).rglob("*.parquet"))


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = Path(shared_root(spark).path.removeprefix("file:"))
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(root)


def test_scope_removes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with intermediate_scope():
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
        files = [
            Path(uri.removeprefix("file:"))
            for df in scoped_dfs
            for uri in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_loads_are_ordered_by_sequence_number(spark, folder):
    table = AppendTable(folder, "id BIGINT")
    for batch_id in (10, 2, 9):
        table.append(spark.range(1), format_sequence_name("batch", batch_id))
    assert table.last_load() == format_sequence_name("batch", 10)
    assert table.last_load(
        before=format_sequence_name("batch", 9)
    ) == format_sequence_name("batch", 2)
    assert table.next_load("batch") == format_sequence_name("batch", 11)
    assert table.next_load("merge") == format_sequence_name("merge", 0)


def test_append_is_atomic_and_idempotent(spark, folder):
    table = AppendTable(folder, "id BIGINT")
    assert table.read().isEmpty()
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk full'), id) id"),
            "a",
        )
    assert table.last_load() is None
    table.append(spark.range(3), "a", size=3)
    table.append(spark.range(50), "a", size=50)
    assert table.read().count() == 3
    assert table.load_folder("a").read_note() == {"size": 3}


def test_remove_rejects_folders_not_written_by_this_process(spark, folder, restart):
    (folder / "own").write_once(
        lambda staging: spark.range(1).write.parquet(staging.path)
    )
    for unowned_folder in (folder, folder / "own" / ".."):
        with pytest.raises(PermissionError):
            unowned_folder.remove()
    restart()
    with pytest.raises(PermissionError):
        (folder / "own").remove()
    assert data_files(folder)


def test_keyed_table_merge_is_idempotent_across_snapshots(spark, folder):
    def read_totals(**options):
        return dict(table.read(**options).collect())

    table = KeyedTable(folder, "id BIGINT, n BIGINT", add_up, ["id"], snapshot_every=2)
    table.seed(spark.range(2).selectExpr("id", "100L AS n"))
    table.seed(spark.range(2).selectExpr("id", "999L AS n"))
    for batch_id in range(6):
        for _ in range(2):
            table.merge(spark.range(1).selectExpr("id", "1L AS n"), batch_id)
        assert read_totals(before_batch=batch_id) == {0: 100 + batch_id, 1: 100}
    assert read_totals() == {0: 106, 1: 100}
    assert read_totals(only=spark.range(1)) == {0: 106}
    assert len(folder.names("changes-")) == 2
    assert [int(name[-2:]) for name in folder.names("snapshot-")] == [0, 4, 6]


def test_keyed_table_reads_and_rewrites_one_bucket_for_single_key(spark, folder):
    table = KeyedTable(folder, "id BIGINT, n BIGINT", add_up, ["id"], snapshot_every=1)
    table.seed(spark.range(10_000).selectExpr("id", "1L AS n"))
    original_files = set(table.read().inputFiles())
    table.merge(spark.range(1).selectExpr("id", "1L AS n"), 0)
    rewritten_files = set(table.read().inputFiles()) - original_files
    assert len(original_files) == 4 and len(rewritten_files) == 1
    assert set(table.read(only=spark.range(1)).inputFiles()) == rewritten_files
    assert table.read().agg(F.sum("n")).first()[0] == 10_001


def test_event_lookup_for_late_rows_prunes_partitions(spark, folder):
    schema = "site_id BIGINT, machine_id STRING, event_time TIMESTAMP_NTZ"
    rows = [
        (1, f"M-{machine}", at(days=day)) for machine in range(20) for day in range(10)
    ]
    store = DailyEventStore(folder, schema, MACHINE)
    store.append(spark.createDataFrame(rows, schema), 0)
    days = [at(days=day).date() for day in (0, 9)]
    # Corrupt the other date partitions so the scan fails unless they are pruned.
    for file in data_files(folder):
        if not file.parent.name.endswith(tuple(map(str, days))):
            file.write_bytes(b"damaged")
    keys_df = spark.createDataFrame(
        [(1, "M-3", d) for d in days], [*MACHINE_KEY, "event_date"]
    )
    assert (
        sorted(store.around(keys_df).select(keys_df.columns).collect())
        == keys_df.collect()
    )


def test_history_is_partitioned_by_date_and_sorted_by_entity_and_time(
    odd_plant, folder
):
    maintenance.import_histories(HistoryStore.open(folder), odd_plant.tables, [MACHINE])
    assert data_files(folder)
    for file in data_files(folder):
        rows = pq.ParquetFile(file).read().to_pylist()
        assert {f"event_date={row['event_time'].date()}" for row in rows} == {
            file.parent.name
        }
        keys = [(row["site_id"], row["machine_id"], row["event_time"]) for row in rows]
        assert keys == sorted(keys)


def test_store_is_reset_only_on_request(odd_plant, folder, restart):
    maintenance.import_histories(
        HistoryStore.open(folder), odd_plant.tables, [SCHEDULE]
    )
    assert not HistoryStore.open(folder).history(SCHEDULE).isEmpty()
    assert HistoryStore.open(folder, reset=True).history(SCHEDULE).isEmpty()
    assert not data_files(folder)

    maintenance.import_histories(
        HistoryStore.open(folder), odd_plant.tables, [SCHEDULE]
    )
    restart()
    assert HistoryStore.open(folder, reset=True).history(SCHEDULE).isEmpty()
    assert data_files(folder)


def test_retention_deletes_expired_rows_and_is_idempotent(odd_plant, folder):
    store = HistoryStore.open(folder)
    maintenance.import_histories(store, odd_plant.tables)
    assert maintenance.get_latest_event_time(store) == NOW
    first_run = collect_rows(maintenance.apply_retention(store, NOW))
    assert any(row["rows_kept"] and row["rows_dropped"] for row in first_run)
    for feed in FEEDS:
        files = data_files(store.table(feed).folder)
        on_disk = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        unexpired = [
            r
            for r in odd_plant.history(feed)
            if r[feed.time] >= NOW - timedelta(days=90)
        ]
        assert_same_rows(select_columns(on_disk, *feed.history_columns), unexpired)
    second_run = collect_rows(maintenance.apply_retention(store, NOW))
    assert_same_rows(
        second_run,
        [{**row, "rows_dropped": 0} for row in first_run if row["rows_kept"]],
    )


def test_retention_soft_deletes_files_from_earlier_process(odd_plant, folder, restart):
    maintenance.import_histories(HistoryStore.open(folder), odd_plant.tables, [MACHINE])
    original_files = data_files(folder)
    restart()
    maintenance.apply_retention(HistoryStore.open(folder), NOW, days=1)
    unexpired = [
        r
        for r in odd_plant.history(MACHINE)
        if r["event_time"] >= NOW - timedelta(days=1)
    ]
    assert HistoryStore.open(folder).history(MACHINE).count() == len(unexpired)
    assert set(original_files) <= set(data_files(folder))

    store = HistoryStore.existing(folder)
    unused = list(map(Path, maintenance.list_unused_folders(store)))
    active_files = [
        file for file in data_files(folder) if not any(map(file.is_relative_to, unused))
    ]
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in active_files) == len(
        unexpired
    )


def test_opening_existing_store_raises_if_missing(folder):
    with pytest.raises(FileNotFoundError):
        HistoryStore.existing(folder.make())


def test_maintenance_retains_and_compacts_unexpired_rows(dataset):
    rows = {
        feed: dataset.history(feed) + wire.decode_accepted(feed, dataset.messages(feed))
        for feed in FEEDS
    }
    now = max(
        (row["event_time"] for feed in PLANT_FEEDS for row in rows[feed]), default=at()
    )
    expected = []
    for feed in FEEDS:
        dated_rows = [row | {"day": row[feed.time].date()} for row in rows[feed]]
        for day, day_rows in group_rows(dated_rows, "day").items():
            retained = [
                row for row in day_rows if row[feed.time] >= now - timedelta(days=90)
            ]
            expected.append(
                {
                    "feed": feed.name,
                    "event_date": day,
                    "rows_kept": len(retained),
                    "rows_dropped": len(day_rows) - len(retained),
                    "distinct_seqs": len(
                        {(row.get("seq"), row.get("msg_id")) for row in retained}
                    ),
                    "data_files": min(len(retained), 1),
                }
            )
    assert_same_rows(dataset.run(feeds.maintain_history_store), expected)


def test_compaction_does_not_duplicate_rows_downstream(spark, folder):
    store = HistoryStore.open(folder / "store")
    rows_by_reader = {"early": [], "late": []}
    table = store.table(WORKORDER)

    def append_load(load_id):
        schema = (
            "msg_id BIGINT, site_id BIGINT, order_id STRING, event_time TIMESTAMP_NTZ"
        )
        df = spark.createDataFrame(
            [(day, 1, "O-1", at(days=day)) for day in (0, 1)], schema
        )
        events_df = df.selectExpr("*", "'queued' AS status", "'normal' AS priority")
        store.append(WORKORDER, events_df, format_sequence_name("feed", load_id))

    def consume_and_count(reader):
        def collect_batch(batch_df, _):
            rows_by_reader[reader] += batch_df.collect()

        stream = store.history_stream(WORKORDER, folder / reader)
        start_query(
            stream, collect_batch, folder / reader / "position"
        ).awaitTermination()
        return len(rows_by_reader[reader])

    append_load(0)
    for load_id in range(1, 100):
        shutil.copytree(
            *(
                table.load_folder(format_sequence_name("feed", n)).path
                for n in (0, load_id)
            )
        )
    assert consume_and_count("early") == 200
    assert [row.data_files for row in maintenance.run_maintenance(store).collect()] == [
        1,
        1,
    ]
    append_load(0)
    append_load(100)
    assert consume_and_count("early") == consume_and_count("late") == 202
    assert [row.rows_kept for row in maintenance.run_maintenance(store).collect()] == [
        101,
        101,
    ]
    assert consume_and_count("early") == consume_and_count("late") == 202

    store.expire_before(at(days=1))
    append_load(101)
    assert consume_and_count("late") == 203


def test_replayed_messages_are_labelled_with_merge_action(dataset):
    dedup_columns = ["site_id", "order_id", "status", "event_time"]
    stored = group_rows(dataset.history(WORKORDER), *dedup_columns)
    messages = wire.decode_accepted(WORKORDER, dataset.messages(WORKORDER))
    messages.sort(key=lambda message: message["msg_id"])
    for key, deliveries in group_rows(messages, *dedup_columns).items():
        for n, row in enumerate(deliveries):
            row["action"] = (
                "already_stored" if key in stored else "repeated" if n else "inserted"
            )
    expected = select_columns(messages, "msg_id", *dedup_columns, "action")
    assert_same_rows(dataset.run(feeds.merge_replayed_messages), expected)


def test_merge_inserts_only_missing_events_and_is_idempotent(odd_plant, folder):
    store = HistoryStore.open(folder)
    messages_df = odd_plant.tables.messages(WORKORDER)
    maintenance.import_histories(store, odd_plant.tables, [WORKORDER])
    actions = collect_rows(maintenance.merge_replay(store, WORKORDER, messages_df))
    rerun_actions = collect_rows(
        maintenance.merge_replay(store, WORKORDER, messages_df)
    )
    assert {row["action"] for row in rerun_actions} == {"already_stored"}

    before = odd_plant.history(WORKORDER)
    last_seq = max(row["seq"] for row in before)
    after = collect_rows(store.history(WORKORDER).drop("event_date"))
    assert_same_rows([row for row in after if row["seq"] <= last_seq], before)
    inserted = [row for row in after if row["seq"] > last_seq]
    columns = ["site_id", *WORKORDER.columns]
    assert_same_rows(
        select_columns(inserted, *columns),
        select_columns(group_rows(actions, "action")["inserted"], *columns),
    )
    assert len(group_rows(inserted, "seq")) == len(inserted)
    assert store.quarantine.read().count() == messages_df.count() - len(actions)


def test_dashboard_refresh_replaces_previous_reports(inputs, folder):
    dashboard = Dashboard(folder)
    update = {"site_id": 1, "order_id": "O-1", "solved_at": at(), "tardy_minutes": 1}
    inputs.add_history(SCHEDULE, [{"seq": n, **update} for n in range(20)])
    for seq, status in enumerate(["running", "idle", "down"]):
        inputs.add_history(
            MACHINE, [event(seq, at(seq), machine_id="M-1", status=status)]
        )
        dashboard.refresh(inputs.tables)
    summary = collect_rows(dashboard.report("machine_status_summary"))
    assert summary == [{"site_id": 1, "status": "down", "cnt": 1}]
    assert dashboard.report("recent_reschedules").count() == 15
    assert len(folder.names("version-")) == 2
