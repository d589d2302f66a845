"""Detect events that require replanning and throttle them into triggers with a cooldown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.combine import union_by_name
from shiftloom.operators.throttle import with_firing_time

COOLDOWN_SECONDS = 15

IS_BREAKDOWN = "status = 'down'"
IS_ESCALATION = "event = 'rush_escalation'"
IS_DISRUPTION = (
    f"(feed = 'machine' AND {IS_BREAKDOWN}) OR (feed = 'material' AND {IS_ESCALATION})"
)

# A replan request holds the number of disruptions it covers and the latest one as its cause.
REPLAN_REQUEST_SCHEMA = """disruptions BIGINT,
    cause STRUCT<noted_at TIMESTAMP_NTZ, triggered_by STRING, arrival BIGINT, detail STRING>"""
REPLAN_REQUEST_AGGS = ("sum(disruptions) AS disruptions", "max(cause) AS cause")


def get_historical_disruptions(
    machine_history: DataFrame, material_history: DataFrame
) -> DataFrame:
    """Return all past breakdowns and rush escalations; ``detail`` is the machine or order ID."""

    def to_disruptions(
        events: DataFrame, triggered_by: str, id_column: str
    ) -> DataFrame:
        detail = f"coalesce(nullif({id_column}, ''), 'unknown') AS detail"
        return events.selectExpr(
            f"'{triggered_by}' AS triggered_by", "seq", "site_id", detail, "event_time"
        )

    breakdowns = to_disruptions(
        machine_history.filter(IS_BREAKDOWN), "machine_breakdown", "machine_id"
    )
    escalations = to_disruptions(
        material_history.filter(IS_ESCALATION), "rush_order", "order_id"
    )
    return union_by_name([breakdowns, escalations]).distinct()


def get_live_disruptions(messages: DataFrame) -> DataFrame:
    """Extract breakdowns and rush escalations from decoded machine and material messages.

    A decodable message is included even if ingestion rejects it, because a breakdown with an
    invalid timestamp still requires replanning.
    """
    is_machine = "feed = 'machine'"
    return messages.filter(IS_DISRUPTION).selectExpr(
        f"IF({is_machine}, 'machine_breakdown', 'rush_order') AS triggered_by",
        "msg_id",
        "site_id",
        f"coalesce(IF({is_machine}, machine_id, order_id), 'unknown') AS detail",
        "received_at",
    )


def to_replan_requests(
    disruptions: DataFrame, time_column: str, arrival_column: str
) -> DataFrame:
    """Convert each disruption to a replan request, with ``wanted_at`` as the request time."""
    return disruptions.selectExpr(
        "site_id",
        f"{time_column} AS wanted_at",
        "1L AS disruptions",
        f"struct({time_column} AS noted_at, triggered_by, {arrival_column} AS arrival, detail) AS cause",
    )


def apply_cooldown(requests: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Merge each site's requests into firings at least one cooldown apart, without dropping any."""
    throttled = with_firing_time(requests, "site_id", "wanted_at", cooldown_seconds)
    return throttled.groupBy("site_id", "fired_at").agg(
        *map(F.expr, REPLAN_REQUEST_AGGS)
    )


def to_triggers(firings: DataFrame) -> DataFrame:
    """Label each firing with its latest disruption and the number of others it covers."""
    suffix = "concat(' (+', disruptions - 1, ' more disruption(s) during cooldown)')"
    return firings.selectExpr(
        "site_id",
        "fired_at",
        "disruptions",
        "cause.triggered_by",
        f"nullif(concat(cause.detail, IF(disruptions > 1, {suffix}, '')), '') AS trigger_detail",
    )


def replay_cooldown(
    disruptions: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Replay :func:`get_historical_disruptions` to find when and why each site would replan."""
    return to_triggers(
        apply_cooldown(
            to_replan_requests(disruptions, "event_time", "seq"), cooldown_seconds
        )
    )
