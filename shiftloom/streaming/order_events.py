"""Streaming order tables: counts by status, escalation confirmations and the tardiness trend."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.analytics.dashboard import compute_plan_totals
from shiftloom.analytics.disruptions import IS_ESCALATION
from shiftloom.analytics.orders import CONFIRMATION_MINUTES, confirm_escalations
from shiftloom.analytics.published_plans import PLAN_KEY
from shiftloom.analytics.state import ORDER_KEY, SITE_KEY
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.selection import latest
from shiftloom.sources.feeds import MATERIAL, SCHEDULE, WORKORDER
from shiftloom.sources.messages import filter_accepted
from shiftloom.sources.tables import HistorySource, MessageSource
from shiftloom.storage.event_days import DailyEventStore
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize
from shiftloom.storage.layouts import KeyedTable
from shiftloom.streaming.runtime import read_feeds, start_query, start_stateful_query

_ORDER_FIELDS = "site_id BIGINT, order_id STRING"


class LiveOrderCounts:
    """Maintains the dashboard's order counts, using each order's latest reported status."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._orders = KeyedTable(
            folder / "orders",
            f"""{_ORDER_FIELDS},
                report STRUCT<event_time TIMESTAMP_NTZ, seq BIGINT, status STRING, rush BIGINT>""",
            _get_latest_reports,
            ORDER_KEY,
        )
        counts_schema = "site_id BIGINT, status STRING, cnt BIGINT, rush_cnt BIGINT"
        self._counts = KeyedTable(
            folder / "counts", counts_schema, _sum_count_deltas, SITE_KEY
        )

    def start(self, source: HistorySource, every: str | None = None) -> StreamingQuery:
        """Start consuming work-order history."""
        report_sql = "struct(event_time, seq, status, bigint(priority = 'rush') AS rush) AS report"
        reports = source.history_stream(WORKORDER, self._folder).selectExpr(
            *ORDER_KEY, report_sql
        )
        return start_query(reports, self._process, self._folder / "position", every)

    def read(self) -> DataFrame:
        """Return total and rush order counts per site and status."""
        return self._counts.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._orders.merge(_get_latest_reports(batch), batch_id)
        existing = self._orders.read(
            before_batch=batch_id, only=updates.select(ORDER_KEY)
        )
        deltas = (
            updates.join(existing.withColumnRenamed("report", "old"), ORDER_KEY, "left")
            .filter("old IS NULL OR report > old")
            .selectExpr("site_id", "stack(2, 1L, report, -1L, old) AS (cnt, side)")
            .filter("side IS NOT NULL")
            .selectExpr("site_id", "side.status", "cnt", "cnt * side.rush AS rush_cnt")
        )
        self._counts.merge(_sum_count_deltas(deltas), batch_id)


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(ORDER_KEY).agg(F.expr("max(report) AS report"))


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    return (
        moves.groupBy("site_id", "status")
        .agg(F.expr("sum(cnt) AS cnt"), F.expr("sum(rush_cnt) AS rush_cnt"))
        .filter("cnt != 0 OR rush_cnt != 0")
    )


class EscalationConfirmations:
    """Matches each rush escalation to the work-order report that confirms it, if any.

    A stream-stream join would pair every escalation of an order with every report, and would
    require a watermark that drops late rows. Instead, both sides are stored in a table, and each
    batch reruns an as-of join for only the affected orders and days.
    """

    def __init__(self, folder: Folder, minutes: int = CONFIRMATION_MINUTES) -> None:
        self._folder, self._minutes = folder, minutes
        self._events = DailyEventStore(
            folder / "events",
            f"seq BIGINT, {_ORDER_FIELDS}, event_time TIMESTAMP_NTZ",
            WORKORDER,
        )
        self._confirmations = KeyedTable(
            folder / "confirmations",
            f"""seq BIGINT, {_ORDER_FIELDS}, escalated_at TIMESTAMP_NTZ,
                confirmed_at TIMESTAMP_NTZ, delay_seconds BIGINT""",
            lambda df: df.groupBy("seq", *ORDER_KEY, "escalated_at").agg(
                F.expr("min(confirmed_at) AS confirmed_at"),
                F.expr("min(delay_seconds) AS delay_seconds"),
            ),
            ORDER_KEY,
        )

    def start(self, source: HistorySource, every: str | None = None) -> StreamingQuery:
        """Start consuming material and work-order history. Only escalations retain ``seq``."""
        escalations = source.history_stream(MATERIAL, self._folder).filter(
            IS_ESCALATION
        )
        reports = source.history_stream(WORKORDER, self._folder).filter(
            "priority = 'rush'"
        )
        events = union_by_name([escalations, reports.drop("seq")]).select(
            "seq", *ORDER_KEY, "event_time"
        )
        return start_query(events, self._process, self._folder / "position", every)

    def read(self) -> DataFrame:
        """Return one row per escalation processed so far."""
        return self._confirmations.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self._events.append(batch, batch_id)
        tolerance = f"INTERVAL {self._minutes} MINUTES"
        dates_sql = f"explode(sequence(date(event_time - {tolerance}), date(event_time + {tolerance})))"
        affected_keys = batch.selectExpr(
            *ORDER_KEY, f"{dates_sql} AS event_date"
        ).distinct()
        candidates = self._events.around(affected_keys)
        events = materialize(
            join_lookup(candidates, affected_keys, affected_keys.columns, "left_semi")
        )
        events = events.drop("event_date")
        escalations = events.filter("seq IS NOT NULL")
        reports = events.filter("seq IS NULL")
        confirmations = confirm_escalations(escalations, reports, self._minutes)
        self._confirmations.merge(confirmations, batch_id)


class LiveTardinessTrend:
    """Aggregates per-plan totals directly from the published schedule feed."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._trend = KeyedTable(
            folder / "trend",
            "site_id BIGINT, solved_at TIMESTAMP_NTZ, total_tardy BIGINT, orders_in_batch BIGINT",
            # A plan's message count only increases, so the row with the highest count is the latest.
            partial(
                latest,
                keys=PLAN_KEY,
                columns=["total_tardy", "orders_in_batch"],
                order=["orders_in_batch"],
            ),
            PLAN_KEY,
        )

    def start(self, source: MessageSource, every: str | None = None) -> StreamingQuery:
        """Start consuming the schedule feed."""
        totals = compute_plan_totals(
            filter_accepted(read_feeds(source, [SCHEDULE], self._folder))
        )
        return start_stateful_query(
            totals, self._trend.merge, self._folder / "position", every
        )

    def read(self) -> DataFrame:
        """Return one row per site and plan."""
        return self._trend.read()
