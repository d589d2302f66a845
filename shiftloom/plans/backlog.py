"""Scheduling for the full order backlog, beyond the order cap and horizon of a single plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import FALLBACK_DUE_HOURS, ORDER_KEY, SITE_KEY
from shiftloom.functions.times import add_minutes, elapsed_minutes, seconds_between
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import (
    with_row_number,
    with_running_max,
    with_running_sum,
)
from shiftloom.plans.capacity import build_slot_grid, with_unbounded_slots
from shiftloom.plans.inputs import PlanInputs
from shiftloom.rules import HORIZON_MINUTES
from shiftloom.storage.intermediate import materialize

_URGENCY_CLASS = ["site_id", "can_wait"]


def rank_by_urgency(orders: DataFrame) -> DataFrame:
    """Add ``order_rank`` within each site and uncapped ``due_minutes`` from the site's ``now``."""
    due_minutes = F.greatest(elapsed_minutes("now", "due_at"), F.lit(0)).alias(
        "due_minutes"
    )
    classified = materialize(
        orders.select("*", F.expr("priority != 'rush' AS can_wait"), due_minutes)
    )
    ranked = with_row_number(
        classified, SITE_KEY, ["can_wait", "due_at", "order_id"], "order_rank"
    )
    return ranked.drop("can_wait")


def schedule_backlog(inputs: PlanInputs) -> DataFrame:
    """Schedule all open orders by urgency and return their completion times and tardiness."""
    idle_machines = inputs.machines.withColumn("free_at", F.lit(0))
    return with_unbounded_slots(
        rank_by_urgency(inputs.orders), idle_machines
    ).selectExpr(
        *ORDER_KEY,
        "order_rank",
        "due_minutes",
        "machine_id",
        "end_minutes",
        "IF(end_minutes < due_minutes, 0, end_minutes - due_minutes) AS tardy_minutes",
    )


def schedule_rolling_horizons(
    inputs: PlanInputs, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Fill successive horizons with the most urgent remaining orders.

    Orders without a due date are always due one day after the current horizon starts, so the
    ranking changes between horizons. All horizons are still scheduled at once, so the number of
    Spark jobs does not grow with the backlog.
    """
    slots = materialize(build_slot_grid(inputs.machines, horizon_minutes))
    orders = inputs.orders.withColumn("can_wait", F.expr("priority != 'rush'"))
    site_stats = (
        union_by_name(
            [slots.select("site_id", "slot_rank"), orders.select("site_id", "can_wait")]
        )
        .groupBy("site_id")
        .agg(
            F.expr("max(slot_rank) AS capacity"),
            F.expr("count_if(NOT can_wait) AS rush_orders"),
        )
    )
    queue = _with_sequence_position(
        materialize(join_lookup(orders, site_stats, SITE_KEY)), horizon_minutes
    ).selectExpr(
        *ORDER_KEY,
        "now",
        "int((turn - 1) div capacity + 1) AS round_no",
        "(turn - 1) % capacity + 1 AS slot_rank",
    )
    planned_end = add_minutes(
        "now", f"(round_no - 1L) * {horizon_minutes} + end_minutes"
    )
    return join_lookup(queue, slots, ["site_id", "slot_rank"]).select(
        *ORDER_KEY,
        "round_no",
        "machine_id",
        "end_minutes",
        planned_end.alias("planned_end_at"),
    )


def _with_sequence_position(orders: DataFrame, horizon_minutes: int) -> DataFrame:
    """Add ``turn``, the position of each order in its site's sequence across all horizons.

    Rush orders come first. Within an urgency class, undated orders are sorted by ID and dated
    orders by due time, so merging them only requires the number of undated orders ahead of each
    dated one. A dated order follows the preceding dated orders and is deferred until the first
    horizon in which the fallback due time of undated orders is later than its own.
    """
    orders_with_counts = materialize(
        with_running_sum(
            orders,
            _URGENCY_CLASS,
            ["order_id"],
            undated_so_far="int(NOT has_real_due_date)",
        )
    )
    dated = with_row_number(
        orders_with_counts.filter("has_real_due_date"),
        _URGENCY_CLASS,
        ["due_at", "order_id"],
        "dated_rank",
    )
    slack = seconds_between(f"now + INTERVAL {FALLBACK_DUE_HOURS} HOURS", "due_at")
    horizon_seconds = horizon_minutes * 60
    dated_with_offsets = dated.withColumn("slack", slack).selectExpr(
        *dated.columns,
        f"(floor(slack / {horizon_seconds}) + 1) * capacity AS turns_to_wait",
        "turns_to_wait - IF(can_wait, rush_orders, 0) - (dated_rank - 1) AS turns_left_open",
        # If an order ties with the undated orders in the previous horizon, break the tie by ID.
        f"""IF(slack % {horizon_seconds} = 0,
               least(turns_left_open, greatest(turns_left_open - capacity, undated_so_far)),
               turns_left_open) AS own_wait""",
    )
    dated = with_running_max(
        materialize(dated_with_offsets),
        _URGENCY_CLASS,
        ["dated_rank"],
        undated_ahead="own_wait",
    )
    undated = orders_with_counts.filter("NOT has_real_due_date").selectExpr(
        "*", "undated_so_far AS undated_ahead", "0L AS dated_rank"
    )
    sort_columns = ["can_wait", "undated_ahead", "dated_rank"]
    merged = union_by_name([dated, undated]).select(
        *ORDER_KEY, "now", "capacity", *sort_columns
    )
    return with_row_number(materialize(merged), SITE_KEY, sort_columns, "turn")
