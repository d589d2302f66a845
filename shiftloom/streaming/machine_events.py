"""Streaming machine tables: deduplicated events, completed runs and windowed breakdown counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.analytics.disruptions import IS_BREAKDOWN
from shiftloom.analytics.machines import (
    CAN_END_RUN,
    ENDS_RUN,
    to_runs,
    get_status_transitions,
)
from shiftloom.analytics.state import MACHINE_KEY
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.selection import latest
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import MACHINE
from shiftloom.sources.messages import filter_accepted
from shiftloom.sources.tables import HistorySource, MessageSource
from shiftloom.storage.event_days import DailyEventStore
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize
from shiftloom.storage.layouts import AppendTable, KeyedTable, format_sequence_name
from shiftloom.storage.maintenance import event_dedup_key
from shiftloom.streaming.runtime import (
    deduplicate_stream,
    read_feeds,
    start_query,
    start_stateful_query,
)

_EVENT_FIELDS = "event_time TIMESTAMP_NTZ, seq BIGINT, status STRING, type STRING"
_MACHINE_FIELDS = "site_id BIGINT, machine_id STRING"
_MACHINE_DAY = [*MACHINE_KEY, "event_date"]


class MachineEventDeduplicator:
    """Deduplicates events from the machine feed, which has at-least-once delivery."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        schema = (
            f"{_MACHINE_FIELDS}, status STRING, event_time TIMESTAMP_NTZ, msg_id BIGINT"
        )
        self._events = AppendTable(folder / "events", schema)

    def start(self, source: MessageSource, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on the machine feed."""
        dedup_key = event_dedup_key(MACHINE)
        events = filter_accepted(read_feeds(source, [MACHINE], self._folder)).select(
            *dedup_key, "msg_id"
        )
        return start_stateful_query(
            deduplicate_stream(events, dedup_key),
            lambda batch, batch_id: self._events.append(
                batch, format_sequence_name("batch", batch_id)
            ),
            self._folder / "position",
            every,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events, each with the ``msg_id`` of one of its deliveries."""
        return self._events.read()


class BreakdownWindows:
    """Counts breakdowns per site in sliding windows to detect multi-machine outages."""

    def __init__(
        self, folder: Folder, length: str = "60 minutes", slide: str = "15 minutes"
    ):
        self._folder = folder
        self._length = length
        self._slide = slide
        group_key = [*MACHINE_KEY, "window_start"]
        self._counts = KeyedTable(
            folder / "counts",
            f"{_MACHINE_FIELDS}, window_start TIMESTAMP_NTZ, count BIGINT",
            lambda df: df.groupBy(group_key).agg(F.expr("max(count) AS count")),
            MACHINE_KEY,
        )

    def start(self, source: HistorySource, every: str | None = None) -> StreamingQuery:
        """Start streaming machine history, aggregating per machine to avoid a distinct count."""
        events = source.history_stream(MACHINE, self._folder).filter(IS_BREAKDOWN)
        counts = (
            deduplicate_stream(
                events.select("seq", *MACHINE_KEY, "event_time"), ["seq"]
            )
            .groupBy(*MACHINE_KEY, F.window("event_time", self._length, self._slide))
            .count()
            .selectExpr(*MACHINE_KEY, "window.start AS window_start", "count")
        )
        return start_stateful_query(
            counts, self._counts.merge, self._folder / "position", every
        )

    def read(self) -> DataFrame:
        """Return breakdown and distinct machine counts per non-empty window, open or closed."""
        windows = self._counts.read().groupBy("site_id", "window_start")
        return windows.agg(
            F.expr("sum(count) AS breakdowns"), F.expr("count(*) AS machines")
        )


class LiveRuns:
    """Incrementally maintains completed runs, correcting them when events arrive out of order.

    Also stores the events and each machine's first and last event per day. A micro-batch rereads
    only the machine-days it affects. The boundary events of the other days provide the preceding
    and following events, regardless of how long the gap between them is.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        machine_day_fields = f"{_MACHINE_FIELDS}, event_date DATE"
        self._events = DailyEventStore(
            folder / "events", f"{_MACHINE_FIELDS}, {_EVENT_FIELDS}", MACHINE
        )
        self._day_ends = KeyedTable(
            folder / "day_ends",
            f"{machine_day_fields}, first STRUCT<{_EVENT_FIELDS}>, last STRUCT<{_EVENT_FIELDS}>",
            _merge_daily_bounds,
            MACHINE_KEY,
        )
        self._runs = KeyedTable(
            folder / "runs",
            f"""seq BIGINT, {_MACHINE_FIELDS}, type STRING, started_at TIMESTAMP_NTZ,
                ended_at TIMESTAMP_NTZ, duration_minutes BIGINT, ended_in_breakdown INT,
                is_run BOOLEAN, batch_id BIGINT""",
            lambda df: latest(df, ["seq"], df.drop("seq").columns, ["batch_id"]),
            ["seq"],
        )

    def start(self, source: HistorySource, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on machine history."""
        events = source.history_stream(MACHINE, self._folder).selectExpr(
            *MACHINE_KEY,
            "date(event_time) AS event_date",
            "event_time",
            "seq",
            "status",
            "type",
        )
        return start_query(events, self._process, self._folder / "position", every)

    def read(self) -> DataFrame:
        """Return the completed runs derived from the events processed so far."""
        return self._runs.read().filter("is_run").drop("is_run", "batch_id")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        event_struct = "struct(event_time, seq, status, type)"
        daily_bounds = _merge_daily_bounds(
            batch.selectExpr(
                *_MACHINE_DAY, f"{event_struct} AS first", f"{event_struct} AS last"
            )
        )
        affected_days, appended_events = run_concurrently(
            batch.sparkSession,
            [
                partial(self._day_ends.merge, daily_bounds, batch_id),
                partial(self._events.append, batch, batch_id),
            ],
        )
        # Every event in this batch is new, so only earlier batches are read and materialized.
        new_events = appended_events.filter("event_date IS NOT NULL").withColumn(
            "is_news", F.lit(True)
        )
        events = union_by_name(
            [new_events, materialize(self._surroundings(affected_days, batch_id))]
        )
        # Only events flagged is_news and their direct successors can have a new predecessor. Upsert
        # a row for each one that could end a run; is_run = false retracts a previously stored run.
        transitions = get_status_transitions(events, "is_news")
        run_updates = transitions.filter(
            f"(is_news OR prev_is_news) AND {CAN_END_RUN}"
        ).selectExpr("*", f"({ENDS_RUN}) IS TRUE AS is_run", f"{batch_id}L AS batch_id")
        self._runs.merge(to_runs(run_updates, "is_run", "batch_id"), batch_id)

    def _surroundings(self, affected_days: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' events for affected machine-days, plus adjacent days' bounds."""
        prior_events = self._events.around(affected_days, before_batch=batch_id)
        first_new_times = affected_days.selectExpr(
            *_MACHINE_DAY, "first.event_time AS news_from"
        )
        same_day_events = join_lookup(
            prior_events, first_new_times, _MACHINE_DAY, "inner"
        ).selectExpr(*prior_events.columns, "event_time >= news_from AS is_news")

        day_window = "OVER (PARTITION BY site_id, machine_id ORDER BY event_date)"
        adjacent_new_time = F.expr(
            f"coalesce(lag(news_from) {day_window}, lead(news_from) {day_window})"
        )
        daily_bounds = self._day_ends.read(
            only=affected_days.select(MACHINE_KEY).distinct()
        )
        adjacent_day_events = (
            join_lookup(daily_bounds, first_new_times, _MACHINE_DAY)
            .withColumn("news_next_door", adjacent_new_time)
            .filter("news_from IS NULL AND news_next_door IS NOT NULL")
            .selectExpr(*_MACHINE_DAY, "inline(array(first, last))", "false AS is_news")
        )
        return union_by_name([same_day_events, adjacent_day_events])


def _merge_daily_bounds(ends: DataFrame) -> DataFrame:
    machine_days = ends.groupBy(_MACHINE_DAY)
    return machine_days.agg(F.expr("min(first) AS first"), F.expr("max(last) AS last"))
