"""Feed ingestion tests: every message is written to history or quarantine exactly once."""

import pytest

from shiftloom.analytics.state import get_current_machines
from shiftloom.queries import feeds
from shiftloom.sources.feeds import (
    AVRO_FEEDS,
    FEEDS,
    MACHINE,
    MATERIAL,
    OPERATOR,
    SCHEDULE,
    WORKORDER,
)
from shiftloom.storage.maintenance import import_histories, reprocess_quarantine
from shiftloom.storage.history import HistoryStore
from shiftloom.streaming.ingest import ingest, start_ingest
from tests.support import wire
from tests.support.datasets import (
    assert_same_rows,
    at,
    event,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.restarts import feed_in_slices, drop_last_commit

INGEST_QUERIES = {
    MACHINE: feeds.ingest_machine_status,
    WORKORDER: feeds.ingest_workorder_status,
    MATERIAL: feeds.ingest_material_events,
    OPERATOR: feeds.ingest_operator_availability,
    SCHEDULE: feeds.ingest_schedule_updates,
}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_history_matches_valid_messages(feed, dataset):
    expected = select_columns(
        wire.decode_accepted(feed, dataset.messages(feed)),
        "msg_id",
        "site_id",
        *feed.columns,
    )
    assert_same_rows(dataset.run(INGEST_QUERIES[feed]), expected)


def test_quarantine_matches_invalid_messages(dataset):
    expected = [
        {
            **row,
            "payload_bytes": None if row["payload"] is None else len(row["payload"]),
        }
        for feed in FEEDS
        for row in wire.decode(feed, dataset.messages(feed))
        if row["error_kind"]
    ]
    columns = ["feed", "msg_id", "site_id", "error_kind", "payload_bytes"]
    assert_same_rows(
        dataset.run(feeds.quarantine_bad_messages), select_columns(expected, *columns)
    )


def test_work_order_versions_align_to_latest_schema(dataset):
    columns = ["msg_id", "site_id", "schema_id", "due_date", *WORKORDER.columns]
    expected = select_columns(
        wire.decode_accepted(WORKORDER, dataset.messages(WORKORDER)), *columns
    )
    assert_same_rows(dataset.run(feeds.align_workorder_versions), expected)


def test_store_rebuild_reports_stats_per_feed_and_day(dataset):
    expected = []
    for feed in FEEDS:
        valid_rows = wire.decode_accepted(feed, dataset.messages(feed))
        for day, rows in group_rows(
            [{**r, "day": r[feed.time].date()} for r in valid_rows], "day"
        ).items():
            expected.append(
                {
                    "feed": feed.name,
                    "event_date": day,
                    "row_count": len(rows),
                    "entities": len(group_rows(rows, "site_id", feed.key)),
                    "first_time": min(row[feed.time] for row in rows),
                    "last_time": max(row[feed.time] for row in rows),
                }
            )
    assert_same_rows(dataset.run(feeds.rebuild_history_store), expected)


def test_ingest_resumes_after_crashes_without_loss_or_duplicates(
    odd_plant, inputs, folder
):
    store = HistoryStore.open(folder)
    for _ in feed_in_slices(odd_plant, inputs, [MACHINE]):
        start_ingest(
            inputs.tables.message_stream(MACHINE), MACHINE, store
        ).awaitTermination()
        drop_last_commit(folder)
    stored = collect_rows(store.table(MACHINE).read())
    quarantined = collect_rows(store.quarantine.read())
    messages = wire.decode(MACHINE, odd_plant.messages(MACHINE))
    valid_ids = sorted(row["msg_id"] for row in messages if not row["error_kind"])
    assert sorted(row["msg_id"] for row in stored) == valid_ids
    assert len(group_rows(stored, "seq")) == len(stored)
    assert all(row["ingested_at"] for row in stored)
    columns = ["msg_id", "payload", "error_kind"]
    invalid_rows = [row for row in messages if row["error_kind"]]
    assert_same_rows(
        select_columns(quarantined, *columns), select_columns(invalid_rows, *columns)
    )


def test_message_with_lower_id_is_sequenced_after_imported_rows(inputs, folder):
    inputs.add_history(MACHINE, [event(900, at(), machine_id="M-1", status="running")])
    inputs.add_messages(
        MACHINE, [wire.message(MACHINE, 7, at(), machine_id="M-1", status="down")]
    )
    store = HistoryStore.open(folder)
    import_histories(store, inputs.tables, [MACHINE])
    ingest(inputs.tables, store, [MACHINE])
    assert get_current_machines(store.history(MACHINE)).first().status == "down"


def test_import_rejects_conflicting_sequence_numbers(inputs, folder):
    inputs.add_history(MACHINE, [event(7, at(), machine_id="M-1", status="running")])
    inputs.add_messages(
        MACHINE, [wire.message(MACHINE, 7, at(), machine_id="M-1", status="down")]
    )
    store = HistoryStore.open(folder)
    ingest(inputs.tables, store, [MACHINE])
    with pytest.raises(ValueError, match="numbers"):
        import_histories(store, inputs.tables, [MACHINE])


def test_quarantined_messages_are_reprocessed_with_additional_schema_ids(dataset):
    expected = []
    for feed in AVRO_FEEDS:
        messages = dataset.messages(feed)
        extended_feed = feed.with_schema_ids(feeds.SECOND_REGISTRY)
        for original, reprocessed in zip(
            wire.decode(feed, messages), wire.decode(extended_feed, messages)
        ):
            stored = {} if reprocessed["error_kind"] else reprocessed
            outcome = {
                "first_error": original["error_kind"],
                "remaining_error": reprocessed["error_kind"],
                "entity_id": stored.get(feed.key),
                "event_time": stored.get(feed.time),
            }
            if original["error_kind"]:
                expected.append(
                    select_columns([original], "feed", "msg_id", "site_id")[0] | outcome
                )
    assert_same_rows(dataset.run(feeds.reprocess_quarantined_messages), expected)


def test_recovered_messages_are_stored_exactly_once_after_crash(
    inputs, folder, monkeypatch
):
    def send_message(msg_id, schema_id):
        row = wire.message(
            WORKORDER, msg_id, at(), order_id=f"O-{msg_id}", status="queued"
        )
        payload = b"\0" + schema_id.to_bytes(4, "big") + row["payload"][5:]
        inputs.add_messages(WORKORDER, [row | {"payload": payload}])
        return payload

    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    store = HistoryStore.open(folder)
    *_, unknown_schema_payload = (
        send_message(1, 21),
        send_message(2, 70021),
        send_message(3, 99),
    )
    ingest(inputs.tables, store, [WORKORDER])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HistoryStore, "append", raise_storage_error)
        reprocess_quarantine(store, feeds.SECOND_REGISTRY)
    send_message(4, 70021)
    ingest(inputs.tables, store, [WORKORDER])
    for expected_ids in ([3, 4], [3]):
        report = reprocess_quarantine(store, feeds.SECOND_REGISTRY)
        assert sorted(row.msg_id for row in report.collect()) == expected_ids
        stored = store.history(WORKORDER).orderBy("seq").collect()
        assert [row.order_id for row in stored] == ["O-1", "O-2", "O-4"]
        (quarantined,) = store.quarantine.read().collect()
        assert (quarantined.payload, quarantined.error_kind) == (
            unknown_schema_payload,
            "unknown_schema",
        )
