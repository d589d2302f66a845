"""Repair the published plan after disruptions while minimizing reassignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.disruptions import IS_ESCALATION
from shiftloom.analytics.published_plans import (
    PLAN_KEY,
    get_latest_plan_keys,
    get_planned_orders,
)
from shiftloom.analytics.state import MACHINE_KEY, ORDER_KEY, SITE_KEY
from shiftloom.functions.times import add_minutes, elapsed_minutes
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import with_running_sum
from shiftloom.plans.backlog import rank_by_urgency
from shiftloom.plans.capacity import with_unbounded_slots
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.problems import explode_assignments
from shiftloom.plans.solver import with_best_lineup
from shiftloom.rules import ORDER_CAP, ORDER_WEIGHT
from shiftloom.storage.intermediate import materialize


def repair_plans(
    inputs: PlanInputs, schedules: DataFrame, materials: DataFrame
) -> DataFrame:
    """Re-plan open orders affected by a disruption and pin the rest of each site's latest plan.

    An order is affected if its machine is currently down (``cause`` is ``machine_breakdown``) or
    it was escalated after the plan was created (``rush_order``), even if it was not in the plan.
    All affected orders, with no cap, are queued after the pinned work on the available machines.
    The ``action`` is ``pinned``, ``replanned``, or ``unplaced`` if no machine is available.
    An escalated order stays pinned to its previous slot unless re-planning finishes it earlier.

    Expired slots are not reserved. An order in an expired slot is re-planned if it is affected.
    Otherwise it is ``overdue``, with null machine, end time and tardiness until the next full plan.
    """
    scoped_orders = materialize(_orders_in_scope(inputs, schedules, materials))

    # Keep the slots of escalated orders reserved until a better slot is confirmed.
    machine_load = scoped_orders.groupBy(
        "site_id", F.expr("prev_machine_id AS machine_id")
    ).agg(F.expr("max(held_until) AS busy_minutes"))
    machines = inputs.machines.join(machine_load, MACHINE_KEY, "left").withColumn(
        "free_at", F.expr("greatest(busy_minutes, 0)")
    )
    moves = _accept_proposals(
        _propose_slots(scoped_orders.filter("cause IS NOT NULL"), machines)
    )

    action = """CASE WHEN end_minutes IS NOT NULL THEN 'replanned'
                     WHEN held_until IS NOT NULL THEN 'pinned'
                     WHEN cause IS NULL THEN 'overdue'
                     ELSE 'unplaced' END"""
    lateness = elapsed_minutes("greatest(due_at, now)", "planned_end_at")
    return (
        scoped_orders.join(moves, ORDER_KEY, "left")
        .withColumns(
            {"action": F.expr(action), "new_end_at": add_minutes("now", "end_minutes")}
        )
        .withColumn(
            "planned_end_at", F.expr("IF(action = 'pinned', prev_end_at, new_end_at)")
        )
        .select(
            *ORDER_KEY,
            "action",
            "cause",
            "prev_machine_id",
            "prev_end_at",
            F.expr("IF(action = 'pinned', prev_machine_id, machine_id) AS machine_id"),
            "planned_end_at",
            F.when(lateness < 0, 0).otherwise(lateness).alias("tardy_minutes"),
        )
    )


def _orders_in_scope(
    inputs: PlanInputs, schedules: DataFrame, materials: DataFrame
) -> DataFrame:
    """Return open orders that are in their site's latest plan or were escalated after it."""
    latest_plan_keys = materialize(get_latest_plan_keys(schedules))
    planned = get_planned_orders(
        join_lookup(schedules, latest_plan_keys, PLAN_KEY, "left_semi")
    )
    assigned = join_lookup(planned, inputs.machines, MACHINE_KEY).selectExpr(
        *ORDER_KEY,
        "machine_id AS prev_machine_id",
        "planned_end_at AS prev_end_at",
        "status <=> 'down' AS is_stranded",
    )
    escalated = (
        join_lookup(materials.filter(IS_ESCALATION), latest_plan_keys, SITE_KEY)
        .filter("solved_at IS NULL OR event_time > solved_at")
        .selectExpr(*ORDER_KEY, "true AS is_escalated")
    )
    agg_cols = ["prev_machine_id", "prev_end_at", "is_stranded", "is_escalated"]
    assigned_or_escalated = (
        union_by_name([assigned, escalated])
        .groupBy(ORDER_KEY)
        .agg(*(F.expr(f"max({name}) AS {name}") for name in agg_cols))
    )
    cause = """CASE WHEN is_stranded THEN 'machine_breakdown'
                    WHEN is_escalated THEN 'rush_order' END AS cause"""
    reserved_until = "IF(NOT is_stranded AND prev_end_at > now, prev_end_at, NULL)"
    remaining_minutes = -elapsed_minutes(reserved_until, "now")
    return assigned_or_escalated.join(inputs.orders, ORDER_KEY).select(
        "*", F.expr(cause), remaining_minutes.alias("held_until")
    )


def _propose_slots(affected_orders: DataFrame, machines: DataFrame) -> DataFrame:
    """Propose the earliest free slots for affected orders, optimizing each batch of ranks."""
    # The work-order feed lags behind escalations, so override the priority of escalated orders.
    orders = affected_orders.selectExpr(
        *ORDER_KEY,
        "IF(is_escalated, 'rush', priority) AS priority",
        "due_at",
        "now",
        "held_until",
    )
    order = f"struct(order_rank, order_id, {ORDER_WEIGHT} AS weight, due_minutes, held_until)"
    slot = "struct(end_minutes, machine_id, start_minutes)"
    problems = (
        with_unbounded_slots(rank_by_urgency(orders), machines)
        .filter("machine_id IS NOT NULL")
        .groupBy("site_id", F.expr(f"(order_rank - 1) div {ORDER_CAP} AS batch"))
        .agg(
            F.expr(f"sort_array(collect_list({order})) AS orders"),
            F.expr(f"sort_array(collect_list({slot})) AS slots"),
        )
    )
    return explode_assignments(with_best_lineup(problems))


def _accept_proposals(proposals: DataFrame) -> DataFrame:
    """Drop proposals that do not improve on a reserved slot and shift later jobs into the gaps."""
    flagged = materialize(
        proposals.withColumn("is_declined", F.expr("end_minutes >= held_until"))
    )
    gap_minutes = "IF(is_declined, end_minutes - start_minutes, 0)"
    return (
        with_running_sum(flagged, MACHINE_KEY, ["end_minutes"], freed=gap_minutes)
        .filter("is_declined IS NOT TRUE")
        .selectExpr(*ORDER_KEY, "machine_id", "end_minutes - freed AS end_minutes")
    )
