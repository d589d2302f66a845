"""Audits of published plans. A plan is the set of rows sharing a site and ``solved_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.disruptions import IS_BREAKDOWN
from shiftloom.analytics.machines import (
    get_completed_runs,
    compute_run_stats_by_type,
    compute_status_deltas,
)
from shiftloom.analytics.orders import compute_backlog_deltas
from shiftloom.analytics.state import (
    IS_OPEN,
    MACHINE_KEY,
    ORDER_KEY,
    SITE_KEY,
    PlantHistory,
    get_current_machines,
    get_site_planning_time,
)
from shiftloom.functions.times import add_minutes, seconds_between
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import with_previous, with_running_sum
from shiftloom.operators.selection import EVENT_ORDER, latest
from shiftloom.operators.temporal import asof_join
from shiftloom.rules import HORIZON_MINUTES, ORDER_WEIGHT
from shiftloom.storage.intermediate import materialize, materialize_all

PLAN_KEY = ["site_id", "solved_at"]


def get_planned_orders(schedules: DataFrame) -> DataFrame:
    """Deduplicate schedules to one row per plan and order, keeping the highest ``seq``."""
    columns = ["machine_id", "end_minutes", "tardy_minutes"]
    orders = latest(schedules, [*PLAN_KEY, "order_id"], columns, order=["seq"])
    return orders.withColumn("planned_end_at", add_minutes("solved_at", "end_minutes"))


def validate_plans(
    schedules: DataFrame,
    machine_summary: DataFrame,
    machines: DataFrame,
    horizon_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """Count each plan's constraint violations.

    Each order must have one machine and end within the horizon. End times on a machine must be at
    least its ``job_minutes`` (from ``machines``) apart. No assigned machine may be down at solve
    time, according to ``machine_summary``, which must be built with outages.
    """
    assignments = materialize(
        schedules.select(*PLAN_KEY, "order_id", "machine_id", "end_minutes").distinct()
    )
    outages = machine_summary.filter("machines_down != 0").select(
        *MACHINE_KEY, *EVENT_ORDER, "machines_down"
    )
    order_checks = (
        asof_join(assignments, outages, MACHINE_KEY, "solved_at", "event_time")
        .groupBy(*PLAN_KEY, "order_id")
        .agg(
            F.expr("count(*) AS assignments"),
            F.expr("bigint(count(*) > 1) AS repeated_orders"),
            F.expr(
                f"count_if(end_minutes NOT BETWEEN 1 AND {horizon_minutes}) AS outside_horizon"
            ),
            F.expr("count_if(machines_down > 0) AS on_down_machine"),
        )
    )

    # Jobs with the same machine and end time always overlap.
    plan_machine_key = [*PLAN_KEY, "machine_id"]
    end_time_counts = materialize(
        assignments.groupBy(*plan_machine_key, "end_minutes").count()
    )
    paired = with_previous(
        end_time_counts, plan_machine_key, ["end_minutes"], prev_end="end_minutes"
    )
    gaps = paired.withColumn("gap", F.expr("bigint(end_minutes) - prev_end"))
    overlaps = join_lookup(gaps, machines, MACHINE_KEY, "inner").selectExpr(
        *PLAN_KEY, "count - IF(gap < job_minutes, 0, 1) AS overlapping"
    )

    violations = [
        "repeated_orders",
        "outside_horizon",
        "overlapping",
        "on_down_machine",
    ]
    return (
        union_by_name([order_checks, overlaps])
        .groupBy(PLAN_KEY)
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ["assignments", *violations]
            )
        )
        .withColumn("is_valid", F.expr(f"{' + '.join(violations)} = 0"))
    )


def weighted_tardiness(schedules: DataFrame, workorders: DataFrame) -> DataFrame:
    """Compute each plan's objective: tardiness weighted by order priority as of solve time."""
    orders = materialize(
        get_planned_orders(schedules).select(*PLAN_KEY, "order_id", "tardy_minutes")
    )
    priorities = workorders.select(*ORDER_KEY, "event_time", "seq", "priority")
    return (
        asof_join(orders, priorities, ORDER_KEY, "solved_at", "event_time")
        .groupBy(PLAN_KEY)
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count_if(priority = 'rush') AS rush_orders"),
            F.expr("count_if(tardy_minutes > 0) AS tardy_orders"),
            F.expr(
                f"sum({ORDER_WEIGHT} * bigint(tardy_minutes)) AS weighted_tardiness"
            ),
        )
    )


def get_plant_state_at_plans(
    schedules: DataFrame, machine_history: DataFrame, workorders: DataFrame
) -> DataFrame:
    """Count known machines, down machines and open orders as of each plan's solve time.

    The counts are running sums of deltas, which avoids joining plans to machines or orders.
    """
    count_columns = [
        "machines_known",
        "machines_down",
        "open_orders",
        "open_rush_orders",
    ]
    deltas = union_by_name(
        [compute_status_deltas(machine_history), compute_backlog_deltas(workorders)]
    )
    plans = schedules.selectExpr(
        "site_id", "solved_at AS event_time", "true AS is_plan"
    )
    timeline = (
        union_by_name(
            [
                deltas.filter(" OR ".join(f"{name} != 0" for name in count_columns)),
                plans,
            ]
        )
        .groupBy("site_id", "event_time")
        .agg(
            F.expr("bool_or(is_plan) AS is_plan"),
            *(F.expr(f"sum({name}) AS {name}_change") for name in count_columns),
        )
    )
    delta_columns = {name: f"{name}_change" for name in count_columns}
    running_totals = with_running_sum(
        materialize(timeline), SITE_KEY, ["event_time"], **delta_columns
    )
    return running_totals.filter("is_plan").selectExpr(
        "site_id", "event_time AS solved_at", *count_columns
    )


def compute_plan_churn(schedules: DataFrame) -> DataFrame:
    """Count orders added, dropped, moved, retimed and unchanged since the site's previous plan."""
    orders = materialize(
        get_planned_orders(schedules).select(
            *PLAN_KEY, "order_id", "machine_id", "end_minutes"
        )
    )
    plan_sizes = materialize(orders.groupBy(PLAN_KEY).count())
    plans = with_previous(
        plan_sizes,
        SITE_KEY,
        ["solved_at"],
        prev_solved_at="solved_at",
        prev_size="count",
    )
    previous_orders = orders.selectExpr(
        *ORDER_KEY,
        "solved_at AS prev_solved_at",
        "machine_id AS prev_machine",
        "end_minutes AS prev_end",
    )
    return (
        join_lookup(orders, plans, PLAN_KEY)
        .join(previous_orders, [*ORDER_KEY, "prev_solved_at"], "left")
        .groupBy(*PLAN_KEY, "prev_solved_at")
        .agg(
            F.expr("count_if(prev_machine IS NULL) AS added"),
            F.expr("coalesce(max(prev_size), 0) - count(prev_machine) AS dropped"),
            F.expr("count_if(machine_id != prev_machine) AS moved"),
            F.expr(
                "count_if(machine_id = prev_machine AND end_minutes != prev_end) AS retimed"
            ),
            F.expr(
                "count_if(machine_id = prev_machine AND end_minutes = prev_end) AS unchanged"
            ),
        )
    )


def compute_response_times(disruptions: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute the time from each disruption to its site's next plan, or null if none followed."""
    events, plans = materialize_all(
        disruptions.select("triggered_by", "seq", "site_id", "event_time"),
        schedules.selectExpr("site_id", "solved_at AS next_solved_at").distinct(),
    )
    matched = asof_join(
        events, plans, SITE_KEY, "event_time", "next_solved_at", "at_or_after"
    )
    wait_seconds = seconds_between("event_time", "next_solved_at").alias("wait_seconds")
    return matched.select(*events.columns, "next_solved_at", wait_seconds)


def find_orders_affected_by_breakdowns(
    machine_history: DataFrame, schedules: DataFrame
) -> DataFrame:
    """For each breakdown, find the machine's remaining orders in the plan active at that time."""
    breakdowns, plans, orders = materialize_all(
        machine_history.filter(IS_BREAKDOWN).select("seq", *MACHINE_KEY, "event_time"),
        schedules.select(PLAN_KEY).distinct(),
        get_planned_orders(schedules),
    )
    breakdowns_with_plan = asof_join(
        breakdowns, plans, SITE_KEY, "event_time", "solved_at", "before"
    )
    # Join through the machine's distinct end times so a breakdown matches only affected orders.
    # Grouping by day caps each array at 1,440 entries, one per minute.
    plan_machine_key = [*PLAN_KEY, "machine_id"]
    orders_by_day = orders.groupBy(
        *plan_machine_key, F.expr("date(planned_end_at) AS end_date")
    )
    end_times = orders_by_day.agg(F.expr("collect_set(planned_end_at) AS ends"))
    return (
        join_lookup(breakdowns_with_plan, end_times, plan_machine_key, "inner")
        .selectExpr(
            "*", "explode(filter(ends, end -> end > event_time)) AS planned_end_at"
        )
        .join(orders, [*plan_machine_key, "planned_end_at"])
        .select(
            "seq", "order_id", *MACHINE_KEY, "event_time", "solved_at", "planned_end_at"
        )
    )


def get_current_assignments(
    workorders: DataFrame, schedules: DataFrame, machine_history: DataFrame
) -> DataFrame:
    """Return every open order with its latest assignment and whether it needs a new one."""
    orders = latest(workorders, ORDER_KEY, ["status"]).filter(IS_OPEN)
    assignments = latest(
        schedules,
        ORDER_KEY,
        ["machine_id", "solved_at", "end_minutes"],
        ["solved_at", "seq"],
    )
    machines = get_current_machines(machine_history).selectExpr(
        *MACHINE_KEY, "status AS machine_status"
    )
    return join_lookup(
        orders.join(assignments, ORDER_KEY, "left"), machines, MACHINE_KEY
    ).select(
        *ORDER_KEY,
        "machine_id",
        "solved_at",
        add_minutes("solved_at", "end_minutes").alias("planned_end_at"),
        "machine_status",
        F.expr("solved_at IS NULL OR machine_status <=> 'down' AS needs_plan"),
    )


def get_latest_plan_keys(schedules: DataFrame) -> DataFrame:
    """Return the key of each site's latest plan."""
    return schedules.groupBy("site_id").agg(F.expr("max(solved_at) AS solved_at"))


def compute_schedule_adherence(
    schedules: DataFrame, workorders: DataFrame
) -> DataFrame:
    """Compare actual and planned order end times per site and completion date.

    Each order is measured against the last plan that included it before its first completion.
    Slip is the actual minus the planned end time, reported in minutes and negative if early.
    """
    completions, planned_ends = materialize_all(
        workorders.filter("status = 'complete'")
        .groupBy(ORDER_KEY)
        .agg(F.expr("min(event_time) AS completed_at")),
        get_planned_orders(schedules).select(*ORDER_KEY, "solved_at", "planned_end_at"),
    )
    return (
        asof_join(
            completions, planned_ends, ORDER_KEY, "completed_at", "solved_at", "before"
        )
        .withColumn("slip", seconds_between("planned_end_at", "completed_at"))
        .groupBy("site_id", F.expr("date(completed_at) AS event_date"))
        .agg(
            F.expr("count(*) AS completed_orders"),
            F.expr("count(slip) AS planned_orders"),
            F.expr("count_if(slip <= 0) AS on_plan_orders"),
            F.expr("avg(slip) / 60 AS mean_slip_minutes"),
        )
    )


def compute_breakdown_exposure(schedules: DataFrame, plant: PlantHistory) -> DataFrame:
    """Compute the expected orders affected by a breakdown per machine in each site's latest plan.

    Only jobs planned to end after the site's planning time count. Each fails at the historical
    breakdown rate of the machine type, affecting that job and all later ones. If the machine is
    down, all jobs are affected. Otherwise the metrics are null if the type has no completed runs.
    """
    latest_plan_orders = get_planned_orders(
        join_lookup(schedules, get_latest_plan_keys(schedules), PLAN_KEY, "left_semi")
    )
    remaining_orders = join_lookup(
        latest_plan_orders, get_site_planning_time(plant), SITE_KEY
    ).filter("now IS NULL OR planned_end_at > now")
    queues = remaining_orders.groupBy(MACHINE_KEY).agg(F.expr("count(*) AS jobs"))
    rates = compute_run_stats_by_type(get_completed_runs(plant.machines)).filter(
        "type IS NOT NULL"
    )
    queues_with_type = queues.join(
        get_current_machines(plant.machines), MACHINE_KEY, "left"
    )
    effective_rate = F.expr("IF(status = 'down', 1, breakdown_rate)")
    # The k-th job is unaffected with probability (1 - rate) ^ k, so the sum is a geometric series.
    expected_unaffected = (
        "IF(breakdown_rate = 0, jobs, breakdown_chance * (1 / breakdown_rate - 1))"
    )
    queues_with_rate = join_lookup(queues_with_type, rates, ["type"]).withColumn(
        "breakdown_rate", effective_rate
    )
    return queues_with_rate.selectExpr(
        *MACHINE_KEY,
        "type",
        "jobs",
        "1 - pow(1 - breakdown_rate, jobs) AS breakdown_chance",
        f"jobs - {expected_unaffected} AS expected_orders_hit",
    )
