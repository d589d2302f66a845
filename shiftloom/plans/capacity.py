"""Machine capacity per site. ``machines`` inputs must have ``status`` and ``job_minutes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import MACHINE_KEY, SITE_KEY
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import with_row_number
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.problems import OUTCOME_SQL, select_orders
from shiftloom.rules import DEFAULT_LIMITS, HORIZON_MINUTES, PlanLimits
from shiftloom.storage.intermediate import materialize

_EARLIEST_FIRST = ["end_minutes", "machine_id"]
_SLOTS_PER_BLOCK = 10_000


def filter_available(machines: DataFrame) -> DataFrame:
    """Return the machines that are available for scheduling, i.e. not down."""
    return machines.filter("status != 'down'")


def build_slot_grid(
    machines: DataFrame, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Generate all slots on available machines within the horizon, ranked per site by end time."""
    slots = (
        filter_available(machines)
        .filter(f"job_minutes <= {horizon_minutes}")
        .selectExpr(
            "*",
            f"explode(sequence(1, int({horizon_minutes} div job_minutes))) AS slot_no",
        )
        .selectExpr(
            *MACHINE_KEY,
            "slot_no",
            "(slot_no - 1) * job_minutes AS start_minutes",
            "slot_no * job_minutes AS end_minutes",
        )
    )
    return with_row_number(materialize(slots), SITE_KEY, _EARLIEST_FIRST, "slot_rank")


def with_unbounded_slots(orders: DataFrame, machines: DataFrame) -> DataFrame:
    """Assign the order with ``order_rank`` k to its site's k-th earliest slot, with no horizon.

    Each machine starts at its ``free_at`` minute. If a site has no available machine,
    ``machine_id``, ``start_minutes`` and ``end_minutes`` are null.
    """
    machines = filter_available(machines).select(*MACHINE_KEY, "job_minutes", "free_at")
    # By minute t, a machine completes more than (t - free_at) / job_minutes - 1 jobs. Summing per
    # site and solving for t gives a cutoff that yields enough slots with little surplus.
    site_demand = (
        union_by_name([orders.select("site_id", "order_rank"), machines])
        .groupBy("site_id")
        .agg(
            F.expr("count(order_rank) AS wanted"),
            F.expr(
                "ceil((count(*) + sum(free_at / job_minutes)) / sum(1 / job_minutes)) AS until"
            ),
        )
    )
    blocks = (
        join_lookup(machines, site_demand, SITE_KEY)
        .withColumn("jobs", F.expr("least(wanted, (until - free_at) div job_minutes)"))
        .filter("jobs > 0 AND job_minutes IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, jobs, {_SLOTS_PER_BLOCK})) AS first")
    )
    # One machine may need millions of slots, so repartition by block before exploding to avoid skew.
    num_partitions = orders.sparkSession.sparkContext.defaultParallelism
    slots = (
        blocks.repartition(num_partitions, *MACHINE_KEY, "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_SLOTS_PER_BLOCK - 1}, jobs))) AS job",
        )
        .selectExpr(
            *MACHINE_KEY,
            "free_at + (job - 1) * job_minutes AS start_minutes",
            "free_at + job * job_minutes AS end_minutes",
        )
    )
    ranked_slots = with_row_number(
        materialize(slots), SITE_KEY, _EARLIEST_FIRST, "order_rank"
    )
    return orders.join(ranked_slots, ["site_id", "order_rank"], "left")


def build_duration_matrix(
    inputs: PlanInputs, limits: PlanLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Pair each selected order with each available machine at its site, for an external optimizer.

    Each machine joins to one array bounded by the order cap, so output size is linear in machines.
    """
    orders_by_site = (
        select_orders(inputs.orders, limits)
        .groupBy("site_id")
        .agg(F.expr("collect_list(struct(order_id, weight, due_minutes)) AS orders"))
    )
    return (
        join_lookup(
            filter_available(inputs.machines), orders_by_site, SITE_KEY, "inner"
        )
        .selectExpr(*MACHINE_KEY, "job_minutes", "inline(orders)")
        .selectExpr(
            "site_id",
            "order_id",
            "machine_id",
            "job_minutes",
            "weight",
            "due_minutes",
            "greatest(job_minutes - due_minutes, 0) AS least_tardy_minutes",
        )
    )


def check_feasibility(
    inputs: PlanInputs, limits: PlanLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report whether each site has capacity for its selected orders, and the reason if not."""
    slots_per_machine = (
        f"IF(status != 'down', {limits.horizon_minutes} div job_minutes, 0)"
    )
    return (
        union_by_name(
            [inputs.sites, select_orders(inputs.orders, limits), inputs.machines]
        )
        .groupBy("site_id")
        .agg(
            F.expr("count(machine_id) AS machines_known"),
            F.expr("count_if(status != 'down') AS machines_available"),
            F.expr("count(order_id) AS orders_selected"),
            F.expr("count_if(has_real_due_date) AS real_due_orders"),
            F.expr(f"sum({slots_per_machine}) AS slot_count"),
        )
        .selectExpr("*", OUTCOME_SQL)
        .withColumnRenamed("slot_count", "slots")
    )
