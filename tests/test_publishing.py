"""Tests for publishing schedule updates: wire format, idempotency and retries."""

import pytest

from shiftloom.plans.publishing import Outbox
from shiftloom.queries import planning
from shiftloom.sources.feeds import SCHEDULE
from shiftloom.storage.layouts import AppendTable
from tests.support import wire
from tests.support.datasets import assert_same_rows, group_rows


@pytest.fixture
def update_count(odd_plant):
    return len(group_rows(odd_plant.history(SCHEDULE), "seq"))


def test_publishes_stored_rows_as_keyed_framed_messages(dataset):
    expected = []
    for row, *_ in group_rows(dataset.history(SCHEDULE), "seq").values():
        payload = {
            **row,
            "trigger_detail": row["trigger_detail"] or None,
            "solved_at": f"{row['solved_at'].isoformat()}+00:00",
        }
        expected.append(
            {
                "seq": row["seq"],
                "site_id": row["site_id"],
                "msg_key": row["order_id"],
                "payload_hex": wire.encode(SCHEDULE, payload).hex().upper(),
            }
        )
    assert_same_rows(dataset.run(planning.publish_schedule_updates), expected)


def test_rerun_publishes_only_new_updates(odd_plant, folder, update_count):
    outbox = Outbox(folder)
    schedules_df = odd_plant.tables.history(SCHEDULE)
    first_report = outbox.publish_history(schedules_df.filter("site_id = 1"))
    assert outbox.publish_history(schedules_df) == (
        update_count - first_report.published,
        0,
    )
    assert outbox.publish_history(schedules_df) == (0, 0)
    assert outbox.table.read().count() == update_count


@pytest.mark.parametrize("failures", [2, 3])
def test_write_is_attempted_up_to_three_times(
    odd_plant, folder, update_count, monkeypatch, waits, failures
):
    attempts, original_append = [], AppendTable.append

    def flaky_append(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise OSError("storage is unreachable")
        original_append(*args)

    monkeypatch.setattr(AppendTable, "append", flaky_append)
    report = Outbox(folder).publish_history(odd_plant.tables.history(SCHEDULE))
    assert (len(attempts), waits) == (3, [2, 4])
    assert report == ((update_count, 0) if failures < 3 else (0, update_count))
