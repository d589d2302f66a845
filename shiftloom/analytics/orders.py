"""Work order analytics: lead times, backlog, on-time performance and feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.disruptions import IS_ESCALATION
from shiftloom.analytics.state import IS_OPEN, ORDER_KEY
from shiftloom.functions.times import (
    elapsed_minutes,
    count_minute_boundaries,
    seconds_between,
)
from shiftloom.operators.ordered import with_previous
from shiftloom.operators.selection import EVENT_ORDER, latest
from shiftloom.operators.temporal import asof_join

CONFIRMATION_MINUTES = 240

_IS_OPEN_RUSH = f"{IS_OPEN} AND priority = 'rush'"
_FIRST_COMPLETION = "min(event_time) FILTER (WHERE status = 'complete')"

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_lead_times(workorders: DataFrame) -> DataFrame:
    """Compute the time from each order's first event to its start and to its completion."""
    sort_key = "struct(event_time, seq)"
    orders = workorders.groupBy(ORDER_KEY).agg(
        F.expr("min(event_time) AS first_seen_at"),
        F.expr("min(event_time) FILTER (WHERE status = 'in_progress') AS started_at"),
        F.expr(f"{_FIRST_COMPLETION} AS completed_at"),
        F.expr("bool_or(priority = 'rush') AS was_rush"),
        F.expr(f"max({sort_key}) FILTER (WHERE {IS_OPEN}) AS last_open"),
        F.expr(f"min({sort_key}) FILTER (WHERE status = 'complete') AS first_complete"),
    )
    return orders.select(
        *ORDER_KEY,
        "first_seen_at",
        "started_at",
        "completed_at",
        count_minute_boundaries("first_seen_at", "started_at").alias("wait_minutes"),
        count_minute_boundaries("first_seen_at", "completed_at").alias("lead_minutes"),
        "was_rush",
        F.expr("(last_open > first_complete) IS TRUE AS reopened"),
    )


def compute_daily_backlog(workorders: DataFrame) -> DataFrame:
    """Count each site's open orders at the end of every day, including days without events.

    Uses a running sum of deltas between days with events, which avoids exploding orders across
    the days they stay open. Both windows hold at most one row per calendar day per partition.
    """
    count_exprs = {
        "queued_orders": "int(status = 'queued')",
        "in_progress_orders": "int(status = 'in_progress')",
        "open_rush_orders": f"int({_IS_OPEN_RUSH})",
    }
    order_window = "PARTITION BY site_id, order_id ORDER BY day"
    site_window = "PARTITION BY site_id ORDER BY day"
    events = workorders.withColumn("day", F.expr("unix_date(date(event_time))"))
    deltas = latest(events, [*ORDER_KEY, "day"], ["status", "priority"]).selectExpr(
        "site_id",
        "day",
        *(
            f"{expr} - lag({expr}, 1, 0) OVER ({order_window}) AS {name}"
            for name, expr in count_exprs.items()
        ),
    )
    return (
        deltas.groupBy("site_id", "day")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_exprs))
        .selectExpr(
            "site_id",
            f"sequence(day, coalesce(lead(day) OVER ({site_window}) - 1, day)) AS days",
            *(f"sum({name}) OVER ({site_window}) AS {name}" for name in count_exprs),
        )
        .selectExpr("site_id", "explode(days) AS day", *count_exprs)
        .selectExpr("site_id", "date_from_unix_date(day) AS event_date", *count_exprs)
    )


def compute_backlog_deltas(workorders: DataFrame) -> DataFrame:
    """Compute each event's delta to its site's ``open_orders`` and ``open_rush_orders`` counts."""
    events = workorders.selectExpr(
        *ORDER_KEY,
        *EVENT_ORDER,
        f"int({IS_OPEN}) AS open",
        f"int({_IS_OPEN_RUSH}) AS rush",
    )
    paired = with_previous(
        events, ORDER_KEY, EVENT_ORDER, was_open="open", was_rush="rush"
    )
    return paired.selectExpr(
        *ORDER_KEY,
        "event_time",
        "open - coalesce(was_open, 0) AS open_orders",
        "rush - coalesce(was_rush, 0) AS open_rush_orders",
    )


def get_latest_due_dates(materials: DataFrame) -> DataFrame:
    """Return each order's latest non-null ``due_date`` and the time it was announced."""
    due_date_events = materials.filter("due_date IS NOT NULL")
    due_dates = latest(due_date_events, ORDER_KEY, ["due_date", "event_time"])
    return due_dates.withColumnRenamed("event_time", "announced_at")


def compute_due_date_performance(
    workorders: DataFrame, materials: DataFrame
) -> DataFrame:
    """Compute on-time performance per site and rush flag for orders with an explicit due date."""
    orders = workorders.groupBy(ORDER_KEY).agg(
        F.expr("max_by(priority = 'rush', struct(event_time, seq)) AS is_rush"),
        F.expr(f"{_FIRST_COMPLETION} AS finished_at"),
    )
    return (
        orders.join(get_latest_due_dates(materials), ORDER_KEY)
        .withColumn("due_at", F.expr("CAST(due_date AS TIMESTAMP_NTZ)"))
        .withColumn("delay", elapsed_minutes("due_at", "finished_at"))
        .groupBy("site_id", "is_rush")
        .agg(
            F.expr("count_if(finished_at <= due_at) AS on_time_orders"),
            F.expr("count_if(finished_at > due_at) AS late_orders"),
            F.expr("count_if(finished_at IS NULL) AS unfinished_orders"),
            F.expr("sum(greatest(delay, 0)) AS tardy_minutes"),
        )
    )


def find_rush_mismatches(workorders: DataFrame, materials: DataFrame) -> DataFrame:
    """Find orders marked rush in only one of the two feeds, which planning weights incorrectly."""
    escalations = (
        materials.filter(IS_ESCALATION)
        .groupBy(ORDER_KEY)
        .agg(F.expr("max(event_time) AS escalated_at"))
    )
    finding = """CASE WHEN escalated_at IS NULL THEN IF(priority = 'rush', 'not_escalated', NULL)
                      WHEN status IS NULL THEN 'unknown_order'
                      WHEN priority != 'rush' THEN 'not_applied' END AS finding"""
    return (
        latest(workorders, ORDER_KEY, ["status", "priority"])
        .join(escalations, ORDER_KEY, "full")
        .selectExpr(*ORDER_KEY, finding, "escalated_at", "status", "priority")
        .filter("finding IS NOT NULL")
    )


def confirm_escalations(
    escalations: DataFrame,
    rush_events: DataFrame,
    tolerance_minutes: int = CONFIRMATION_MINUTES,
) -> DataFrame:
    """Left-join each escalation to its order's next rush event within ``tolerance_minutes``."""
    matched = asof_join(
        escalations.selectExpr("seq", *ORDER_KEY, "event_time AS escalated_at"),
        rush_events.selectExpr(*ORDER_KEY, "event_time AS reported_at"),
        ORDER_KEY,
        "escalated_at",
        "reported_at",
        match="at_or_after",
    )
    within_tolerance = (
        f"reported_at <= escalated_at + INTERVAL {tolerance_minutes} MINUTES"
    )
    return matched.selectExpr(
        "seq",
        *ORDER_KEY,
        "escalated_at",
        f"IF({within_tolerance}, reported_at, NULL) AS confirmed_at",
    ).withColumn("delay_seconds", seconds_between("escalated_at", "confirmed_at"))


def estimate_active_orders(workorders: DataFrame) -> DataFrame:
    """Estimate the distinct orders reported per day and over the trailing seven days.

    A single pass builds one HyperLogLog sketch per day; the weekly estimate unions seven of them.
    """
    sketch = F.expr(
        f"hll_sketch_agg(xxhash64(site_id, order_id), {_SKETCH_BITS}) AS orders"
    )
    return (
        workorders.groupBy(F.expr("date(event_time) AS day"))
        .agg(F.expr("count(*) AS day_rows"), sketch)
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("day + age AS event_date"))
        .agg(
            F.expr("max(IF(age = 0, day_rows, NULL)) AS reports"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(orders), NULL)) AS orders_day"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS orders_week"),
        )
        .filter("reports IS NOT NULL")
    )
