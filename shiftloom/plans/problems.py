"""Build one bounded scheduling problem per site.

Job duration depends only on the machine, so a machine with ``d``-minute jobs provides *slots*
ending at ``d``, ``2d``, ``3d`` and so on. Since tardiness never decreases with time, some optimal
plan for ``n`` orders uses exactly the ``n`` earliest slots, all of which are on the ``n`` fastest
machines. Regardless of site size, a problem is therefore one row with two arrays bounded by the
order cap, and solving it reduces to assigning orders to slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import SITE_KEY
from shiftloom.functions.times import elapsed_minutes
from shiftloom.operators.combine import union_by_name
from shiftloom.operators.selection import top_k
from shiftloom.plans.inputs import PlanInputs
from shiftloom.rules import DEFAULT_LIMITS, ORDER_WEIGHT, PlanLimits

ORDER_URGENCY_SORT = ["priority != 'rush'", "due_at", "order_id"]
MACHINE_SPEED_SORT = ["status = 'down'", "job_minutes", "machine_id"]

OUTCOME_SQL = """CASE WHEN orders_selected = 0 OR machines_known = 0 THEN 'empty'
                  WHEN machines_available = 0 THEN 'no_machines'
                  WHEN slot_count < orders_selected THEN 'infeasible'
                  ELSE 'scheduled' END AS outcome"""


def select_orders(
    orders: DataFrame,
    limits: PlanLimits = DEFAULT_LIMITS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Select the most urgent open orders, adding ``order_rank``, ``weight`` and ``due_minutes``.

    ``due_minutes`` is clamped to the horizon: an overdue order is due immediately, and one due
    after the horizon can never be late.
    """
    return (
        top_k(orders, keys, ORDER_URGENCY_SORT, limits.order_cap, "order_rank")
        .withColumn("due_minutes", elapsed_minutes("now", "due_at"))
        .selectExpr(
            *keys,
            "order_id",
            "order_rank",
            "priority",
            f"{ORDER_WEIGHT} AS weight",
            "due_at",
            "has_real_due_date",
            f"int(least(greatest(due_minutes, 0), {limits.horizon_minutes})) AS due_minutes",
        )
    )


def build_problems(
    instances: DataFrame,
    orders: DataFrame,
    machines: DataFrame,
    keys: Sequence[str],
    limits: PlanLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add ranked ``orders``, ``slots`` and an ``outcome`` to each row of ``instances``.

    ``orders`` must be open and ``machines`` must have job minutes; both are joined on ``keys``.
    When the outcome is ``scheduled``, there is exactly one slot per order.
    """
    order_struct = (
        "struct(order_rank, order_id, weight, due_minutes, has_real_due_date)"
    )
    selected_orders = (
        select_orders(orders, limits, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list({order_struct})) AS orders"),
            F.expr("int(count(*)) AS orders_selected"),
            F.expr("int(count_if(has_real_due_date)) AS real_due_orders"),
        )
    )
    # Machines that are down rank last, so a count of 0 in the top k holds for the whole site.
    is_usable = "status != 'down' AND job_minutes IS NOT NULL"
    machine_struct = f"IF({is_usable}, struct(job_minutes, machine_id), NULL)"
    fastest_machines = (
        top_k(machines, keys, MACHINE_SPEED_SORT, limits.order_cap)
        .groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list({machine_struct})) AS machines"),
            F.expr("count(*) AS machines_known"),
            F.expr("count_if(status != 'down') AS machines_available"),
        )
    )
    return (
        instances.join(selected_orders, list(keys), "left")
        .join(fastest_machines, list(keys), "left")
        .fillna(0, ["orders_selected", "real_due_orders", "machines_known"])
        .selectExpr(
            "*", f"{_earliest_slots_sql(limits)} AS slots", "size(slots) AS slot_count"
        )
        .selectExpr(
            *instances.columns,
            OUTCOME_SQL,
            "orders_selected",
            "real_due_orders",
            "orders",
            "slots",
        )
    )


def build_site_problems(
    inputs: PlanInputs, limits: PlanLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the current scheduling problem for each site, including the site's ``now``."""
    return build_problems(
        inputs.sites, inputs.orders, inputs.machines, SITE_KEY, limits
    )


def lineup_cost_sql(lineup: str, weighted: bool = True) -> str:
    """Return SQL for total tardiness when the k-th order of ``lineup`` takes the k-th slot."""
    weight = "o.weight" if weighted else "1"
    costs = f"zip_with({lineup}, slots, (o, s) -> {weight} * {tardiness_sql('o', 's')})"
    return f"aggregate({costs}, 0L, (total, cost) -> total + cost)"


def tardiness_sql(order: str, slot: str) -> str:
    """Return SQL for the tardiness, in minutes, of an order assigned to a slot."""
    return f"greatest({slot}.end_minutes - {order}.due_minutes, 0)"


def explode_assignments(plans: DataFrame) -> DataFrame:
    """Explode each ``lineup`` into one row per order, with its slot and the other plan columns."""
    plan_columns = [
        name for name in plans.columns if name not in ("orders", "slots", "lineup")
    ]
    return plans.selectExpr(
        *plan_columns, "inline(arrays_zip(lineup, slots))"
    ).selectExpr(
        *plan_columns,
        "lineup.*",
        "slots.*",
        f"{tardiness_sql('lineup', 'slots')} AS tardy_minutes",
    )


def explode_selected_orders(plans: DataFrame) -> DataFrame:
    """Union :func:`explode_assignments` with the orders of unsolved problems, using null slots."""
    unplanned = plans.filter("lineup IS NULL").selectExpr("*", "inline(orders)")
    return union_by_name(
        [explode_assignments(plans), unplanned.drop("orders", "slots", "lineup")]
    )


def _earliest_slots_sql(limits: PlanLimits) -> str:
    """Return SQL for the earliest slots on the sorted ``machines``, at most one per order."""
    # Each faster machine finishes its k-th job first, so the j-th fastest runs at most n / j jobs.
    max_jobs = f"int(least({limits.horizon_minutes} div m.job_minutes, orders_selected div (j + 1)))"
    slots_by_machine = f"""transform(machines, (m, j) ->
        transform(array_repeat(m.job_minutes, {max_jobs}), (minutes, k) -> named_struct(
            'end_minutes', (k + 1) * minutes,
            'machine_id', m.machine_id,
            'start_minutes', k * minutes)))"""
    return f"slice(sort_array(flatten({slots_by_machine})), 1, orders_selected)"
