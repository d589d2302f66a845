"""Detect disruptions in the feeds and throttle them into re-plan triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.analytics.disruptions import (
    COOLDOWN_SECONDS,
    REPLAN_REQUEST_SCHEMA,
    IS_DISRUPTION,
    to_replan_requests,
    to_triggers,
    apply_cooldown,
    get_live_disruptions,
)
from shiftloom.analytics.state import SITE_KEY
from shiftloom.functions.times import timestamp_literal
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.sources.feeds import MACHINE, MATERIAL
from shiftloom.sources.tables import MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, format_sequence_name
from shiftloom.streaming.arrivals import ArrivalProcessor, ArrivalBatch
from shiftloom.streaming.runtime import StartingPosition, read_feeds, start_query

DISRUPTION_FEEDS = (MACHINE, MATERIAL)


class DisruptionLog:
    """Records every breakdown and rush escalation as it arrives."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._log = AppendTable(
            folder / "disruptions",
            """triggered_by STRING, msg_id BIGINT, site_id BIGINT, detail STRING,
               received_at TIMESTAMP_NTZ""",
        )

    def start(
        self,
        source: MessageSource,
        every: str | None = None,
        position: StartingPosition = "earliest",
    ) -> StreamingQuery:
        """Start consuming the machine and material feeds."""
        return start_query(
            get_live_disruptions(
                read_feeds(source, DISRUPTION_FEEDS, self._folder, position)
            ),
            lambda batch, batch_id: self._log.append(
                batch, format_sequence_name("batch", batch_id)
            ),
            self._folder / "position",
            every,
        )

    def read(self) -> DataFrame:
        """Return the disruptions recorded so far."""
        return self._log.read()


class TriggerThrottle:
    """Emits at most one trigger per site per cooldown period, measured in ``received_at`` time.

    A trigger is emitted once the arrival-time watermark passes it, since no further disruptions
    can then be merged into it. Each batch persists its triggers. The next batch feeds the pending
    ones, and each site's last emitted one, back in as re-plan requests, so streaming and batch
    replay share one implementation and produce identical results.
    """

    def __init__(self, folder: Folder, seconds: int = COOLDOWN_SECONDS) -> None:
        self._folder, self._seconds = folder, seconds
        self._firings = AppendTable(
            folder / "firings",
            f"""site_id BIGINT, fired_at TIMESTAMP_NTZ, {REPLAN_REQUEST_SCHEMA},
                was_released BOOLEAN, is_due BOOLEAN""",
        )

    def start(
        self,
        source: MessageSource,
        every: str | None = None,
        position: StartingPosition = "earliest",
        flush: bool = False,
    ) -> StreamingQuery:
        """Start consuming the machine and material feeds.

        ``flush`` signals end of input and emits all pending triggers. If ``every`` is set, they
        are also emitted once all feeds have been idle for a full cooldown period.
        """
        processor = ArrivalProcessor(
            self._folder, DISRUPTION_FEEDS, _narrow, self.advance, self._seconds
        )
        return processor.start(source, every, position, flush)

    def read(self, load_id: str | None = None) -> DataFrame:
        """Return all triggers emitted so far, or only those for ``load_id``."""
        return to_triggers(
            self._firings.read(load_id).filter("is_due AND NOT was_released")
        )

    def advance(self, batch: ArrivalBatch) -> DataFrame:
        """Process a batch's decoded messages and return the newly emitted triggers."""
        load_id = format_sequence_name("batch", batch.number)
        previous_triggers = self._firings.read_loads(
            [batch.previous] if batch.previous else []
        )
        emitted = previous_triggers.filter("was_released OR is_due").groupBy("site_id")
        emitted = emitted.agg(F.expr("max(fired_at) AS released_at"))
        pending = previous_triggers.filter("NOT was_released AND NOT is_due")

        # Emitted triggers are immutable, so shift late messages to just after the last one.
        requests = to_replan_requests(
            get_live_disruptions(batch.messages), "received_at", "msg_id"
        )
        requests = join_lookup(requests, emitted, SITE_KEY).withColumn(
            "wanted_at",
            F.expr("greatest(wanted_at, released_at + INTERVAL '0.000001' SECOND)"),
        )
        prior_requests = [
            emitted.selectExpr("site_id", "released_at AS wanted_at"),
            pending.selectExpr(
                "site_id", "fired_at AS wanted_at", "disruptions", "cause"
            ),
        ]
        is_due = F.lit(batch.is_final) | (
            F.col("fired_at") < timestamp_literal(batch.clock)
        )
        triggers = apply_cooldown(
            union_by_name([requests.drop("released_at"), *prior_requests]),
            self._seconds,
        ).withColumns({"was_released": F.col("disruptions").isNull(), "is_due": is_due})
        self._firings.append(triggers, load_id)
        return self.read(load_id)


def _narrow(messages: DataFrame) -> DataFrame:
    """Keep disruptions, plus each feed's latest non-disruption timestamp to advance the watermark."""
    details = "struct(msg_id, site_id, status, event, machine_id, order_id)"
    disruption = F.expr(f"IF({IS_DISRUPTION}, {details}, NULL) AS disruption")
    latest_arrivals = messages.groupBy("feed", disruption).agg(
        F.expr("max(received_at) AS received_at")
    )
    return latest_arrivals.select("feed", "received_at", "disruption.*")
