"""Publish plans as schedule messages for downstream systems."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions import avro
from shiftloom.functions.times import format_time, utc_now
from shiftloom.plans.problems import explode_assignments
from shiftloom.retries import JOB_ERRORS, with_retries
from shiftloom.sources.feeds import MESSAGE_SCHEMA, SCHEDULE, SCHEDULE_SCHEMA_ID
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of published messages and of messages that failed after retries."""

    published: int
    failed: int

    def require_complete(self) -> None:
        """Raise if any message failed, for jobs that must not continue after a partial publish."""
        if self.failed:
            raise RuntimeError(f"{self.failed} schedule updates could not be published")


def encode_schedule_messages(updates: DataFrame) -> DataFrame:
    """Encode schedule rows as framed Avro messages keyed by order ID. Requires ``msg_id``."""
    formatted = updates.withColumns(
        {
            "trigger_detail": F.expr("nullif(trigger_detail, '')"),
            "solved_at": format_time("solved_at"),
        }
    )
    payload = avro.encode_record(
        SCHEDULE_SCHEMA_ID, SCHEDULE.avro_versions[SCHEDULE_SCHEMA_ID]
    )
    return formatted.select(
        "msg_id",
        "site_id",
        utc_now().alias("received_at"),
        F.expr("order_id AS msg_key"),
        payload.alias("payload"),
    )


@dataclass(frozen=True)
class Outbox:
    """The outgoing schedule feed: a message table that can be loaded or relayed like any feed."""

    folder: Folder

    @property
    def table(self) -> AppendTable:
        """The table of published messages."""
        return AppendTable(self.folder, MESSAGE_SCHEMA)

    def publish_history(self, schedules: DataFrame) -> PublishReport:
        """Publish stored schedule rows with ``seq`` as ``msg_id``, skipping those already sent."""
        updates = schedules.selectExpr(
            "seq AS msg_id", "site_id", *SCHEDULE.columns
        ).distinct()
        unsent = updates.join(self.table.read(), "msg_id", "left_anti")
        return self._send(unsent, self.table.next_load("history"))

    def publish_plans(self, plans: DataFrame, load_id: str) -> PublishReport:
        """Publish one update per planned order, unless ``load_id`` was already published.

        ``plans`` are solved problems with ``solved_at``, ``triggered_by`` and ``trigger_detail``.
        """
        msg_id = F.monotonically_increasing_id() + self._last_msg_id() + 1
        updates = explode_assignments(plans).select(
            msg_id.alias("msg_id"), "site_id", *SCHEDULE.columns
        )
        return self._send(updates, load_id)

    def _send(self, updates: DataFrame, load_id: str) -> PublishReport:
        try:
            with_retries(
                partial(self.table.append, encode_schedule_messages(updates), load_id),
                "publishing",
            )
            report = PublishReport(published=self.table.read(load_id).count(), failed=0)
        except JOB_ERRORS:
            log.exception("giving up on publishing %s", load_id)
            report = PublishReport(published=0, failed=updates.count())
        log.info("%s: %d schedule updates published, %d failed", load_id, *report)
        return report

    def _last_msg_id(self) -> int:
        for load_id in self.table.loads():
            max_msg_id = self.table.read(load_id).selectExpr("max(msg_id)").first()[0]
            if max_msg_id is not None:
                return max_msg_id
        return 0
