"""Streaming planners that re-plan on disruptions, subject to a cooldown, and publish the plans."""

from __future__ import annotations

import time
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.analytics.disruptions import (
    COOLDOWN_SECONDS,
    REPLAN_REQUEST_SCHEMA,
    REPLAN_REQUEST_AGGS,
    to_replan_requests,
    to_triggers,
    get_live_disruptions,
)
from shiftloom.analytics.state import SITE_KEY
from shiftloom.functions.times import timestamp_literal
from shiftloom.operators.combine import union_by_name
from shiftloom.plans.durations import RunTimeEstimator
from shiftloom.plans.problems import build_site_problems
from shiftloom.plans.timeline import build_problems_at_firings
from shiftloom.rules import DEFAULT_LIMITS, PlanLimits
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import PLANT_FEEDS
from shiftloom.sources.tables import HistorySource, MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, format_sequence_name
from shiftloom.streaming.arrivals import ArrivalProcessor, ArrivalBatch
from shiftloom.streaming.current_state import LivePlant
from shiftloom.streaming.replans import ReplanSink
from shiftloom.streaming.runtime import (
    StartingPosition,
    cached,
    read_feeds,
    start_query,
)
from shiftloom.streaming.triggers import TriggerThrottle


class DisruptionPlanner:
    """Re-plans using the point-in-time plant state known when each trigger fired.

    Consumes all three plant feeds and maintains its own state, bootstrapped from history. The
    same messages always produce the same plans, regardless of micro-batch boundaries.
    """

    def __init__(
        self,
        folder: Folder,
        history_source: HistorySource,
        run_times: RunTimeEstimator,
        cooldown_seconds: int = COOLDOWN_SECONDS,
        limits: PlanLimits = DEFAULT_LIMITS,
    ) -> None:
        self._terms = run_times, cooldown_seconds, limits
        self._arrivals = ArrivalProcessor(
            folder, PLANT_FEEDS, _narrow, self._process, cooldown_seconds
        )
        self._cooldown = TriggerThrottle(folder, cooldown_seconds)
        self._plant = LivePlant(folder, history_source)
        self.replans = ReplanSink(folder)

    def start(
        self,
        source: MessageSource,
        every: str | None = None,
        position: StartingPosition = "earliest",
        flush: bool = False,
    ) -> StreamingQuery:
        """Start consuming the feeds. ``flush`` signals end of input and emits pending triggers."""
        return self._arrivals.start(source, every, position, flush)

    def drain(
        self, source: MessageSource, position: StartingPosition = "earliest"
    ) -> None:
        """Process the backlog and all pending triggers. The planner must be stopped."""
        self.start(source, position=position, flush=True).awaitTermination()

    def _process(self, batch: ArrivalBatch) -> None:
        def build_problems(triggers: DataFrame) -> DataFrame:
            sites = triggers.select("site_id")
            states = self._plant.states
            reads = [
                partial(s.facts_during, batch.messages, batch.number, sites)
                for s in states
            ]
            facts = run_concurrently(triggers.sparkSession, reads)
            return build_problems_at_firings(triggers, *facts, *self._terms)

        def replan() -> None:
            self.replans.answer(
                self._cooldown.advance(batch),
                build_problems,
                format_sequence_name("batch", batch.number),
            )

        update_state = partial(self._plant.merge, batch.messages, batch.number)
        run_concurrently(batch.messages.sparkSession, [replan, update_state])


class WallClockPlanner:
    """Re-plans using the latest loaded state, as often as the cooldown allows.

    Bootstraps from history, starts at the latest messages, and merges each batch into its
    current-state tables before planning. A site's cooldown is measured in wall-clock time from
    the end of its last solve, so slow solves cannot build up a backlog.
    """

    def __init__(
        self,
        folder: Folder,
        history_source: HistorySource,
        run_times: RunTimeEstimator,
        cooldown_seconds: int = COOLDOWN_SECONDS,
        limits: PlanLimits = DEFAULT_LIMITS,
    ) -> None:
        self._folder, self._run_times = folder, run_times
        self._plant = LivePlant(folder, history_source)
        self._cooldown_seconds = cooldown_seconds
        self._limits = limits
        # Per-batch snapshots of the sites that have a pending request or are in cooldown.
        self._agenda = AppendTable(
            folder / "agenda",
            f"site_id BIGINT, {REPLAN_REQUEST_SCHEMA}, ready_at DOUBLE, fired_at TIMESTAMP_NTZ",
        )
        self.replans = ReplanSink(folder)

    def start(
        self,
        source: MessageSource,
        every: str | None = None,
        position: StartingPosition = "latest",
    ) -> StreamingQuery:
        """Start consuming the three plant feeds."""
        messages = _narrow(
            read_feeds(source, PLANT_FEEDS, self._folder, position, with_ticks=True)
        )
        return start_query(
            messages, cached(self._process), self._folder / "position", every
        )

    def drain(
        self, source: MessageSource, position: StartingPosition = "latest"
    ) -> None:
        """Process all pending requests as their cooldowns expire. The planner must be stopped."""
        while (ready_at := _next_due_time(self._open_items())) is not None:
            time.sleep(max(0.0, ready_at - time.time()))
            self.start(source, position=position).awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self._plant.merge(batch, batch_id)
        load_id = format_sequence_name("batch", batch_id)
        requests = to_replan_requests(
            get_live_disruptions(batch), "received_at", "msg_id"
        ).drop("wanted_at")
        # Persist the triggered sites first, so that a retried batch re-plans the same sites.
        if not self._agenda.load_folder(load_id).exists():
            now = time.time()
            previous_snapshot = self._open_items(before=load_id)
            if (
                requests.isEmpty()
                and previous_snapshot.filter(_is_due_sql(now)).isEmpty()
            ):
                return
            fired_at = datetime.fromtimestamp(now, timezone.utc).replace(tzinfo=None)
            snapshot = (
                union_by_name([previous_snapshot, requests])
                .groupBy("site_id")
                .agg(
                    *map(F.expr, REPLAN_REQUEST_AGGS),
                    F.expr("coalesce(max(ready_at), 0) AS ready_at"),
                )
                .filter(f"disruptions > 0 OR ready_at > {now}")
                .withColumn(
                    "fired_at",
                    F.when(F.expr(_is_due_sql(now)), timestamp_literal(fired_at)),
                )
            )
            self._agenda.append(snapshot, load_id)
        triggers = to_triggers(
            self._agenda.read(load_id).filter("fired_at IS NOT NULL")
        )
        self.replans.answer(triggers, self._pose, load_id)

    def _open_items(self, before: str | None = None) -> DataFrame:
        """Return the latest snapshot, with the cooldown started for sites that were planned."""
        load_id = self._agenda.last_load(before)
        snapshot = self._agenda.read(load_id)
        outcome_folder = self.replans.outcomes.load_folder(load_id) if load_id else None
        if outcome_folder is None or not outcome_folder.exists():
            return snapshot.drop("fired_at")
        cooldown_end = (
            outcome_folder.read_note()["finished_at"] + self._cooldown_seconds
        )
        return snapshot.selectExpr(
            "site_id",
            "IF(fired_at IS NULL, disruptions, 0) AS disruptions",
            "IF(fired_at IS NULL, cause, NULL) AS cause",
            f"IF(fired_at IS NULL, ready_at, {cooldown_end}D) AS ready_at",
        )

    def _pose(self, triggers: DataFrame) -> DataFrame:
        inputs = self._plant.plan_inputs(self._run_times, triggers.select("site_id"))
        problems = build_site_problems(inputs, self._limits)
        return triggers.join(problems, SITE_KEY, "left").fillna({"outcome": "empty"})


def _narrow(messages: DataFrame) -> DataFrame:
    return messages.drop(
        "msg_key", "payload", "schema_id", "reason", "expected_repair_min"
    )


def _is_due_sql(now: float) -> str:
    return f"disruptions > 0 AND ready_at <= {now}D"


def _next_due_time(snapshot: DataFrame) -> float | None:
    return snapshot.filter("disruptions > 0").selectExpr("min(ready_at)").first()[0]
