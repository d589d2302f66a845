"""Build point-in-time planning problems for many trigger firings at once.

A micro-batch can contain hours of messages and thousands of firings for one site. Each firing
needs the plant state as of its timestamp, but joining every firing to every order is quadratic.
Instead, time is bucketed into cooldown-length *steps*, each with at most one firing per site. Each
machine or order version is valid for an interval of steps, and each firing looks up only the
intervals relevant to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import (
    IS_OPEN,
    MACHINES,
    ORDERS,
    SITE_KEY,
    EntityState,
    with_due_time,
)
from shiftloom.functions.times import MICROS_PER_SECOND, epoch_micros
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.temporal import top_k_at_steps
from shiftloom.plans.durations import RunTimeEstimator, with_job_minutes
from shiftloom.plans.problems import MACHINE_SPEED_SORT, build_problems
from shiftloom.rules import PlanLimits
from shiftloom.session import run_concurrently
from shiftloom.storage.intermediate import materialize

FIRING_KEY = ["site_id", "fired_at"]


def build_problems_at_firings(
    firings: DataFrame,
    machine_facts: DataFrame,
    order_facts: DataFrame,
    run_times: RunTimeEstimator,
    cooldown_seconds: int,
    limits: PlanLimits,
) -> DataFrame:
    """Build a planning problem for each firing from the facts received at or before it.

    A site's firings must be at least one cooldown apart. Facts with a null ``received_at`` are
    valid from the first step.
    """
    step_micros = cooldown_seconds * MICROS_PER_SECOND
    fired = epoch_micros("fired_at")
    start, end, count = (
        firings.select(F.min(fired), F.max(fired), F.count("*")).fillna(0).first()
    )
    last_step = (end - start) // step_micros

    def with_step(df: DataFrame, time_col: str) -> DataFrame:
        epoch_df = df.withColumn("step", epoch_micros(time_col))
        return epoch_df.withColumn(
            "step", F.expr(f"greatest(step - {start}L, 0) div {step_micros}")
        )

    firing_steps = with_step(firings.select(FIRING_KEY), "fired_at")
    sites = firings.select("site_id").distinct()

    def agg_by_step(entity: EntityState, facts: DataFrame) -> DataFrame:
        site_facts = with_step(
            join_lookup(facts, sites, SITE_KEY, "left_semi"), "received_at"
        )
        # Facts received after their step's firing take effect in the next step.
        effective = join_lookup(
            site_facts, firing_steps, ["site_id", "step"]
        ).withColumn("step", F.expr("step + IF(received_at > fired_at, 1, 0)"))
        return materialize(
            entity.combine(effective.filter(f"step <= {last_step}"), "step")
        )

    machine_steps, order_steps = run_concurrently(
        firings.sparkSession,
        [
            lambda: agg_by_step(MACHINES, machine_facts),
            lambda: agg_by_step(ORDERS, order_facts),
        ],
    )
    firings_with_site_time = _with_site_time(firing_steps, machine_steps, order_steps)

    machine_intervals = with_job_minutes(
        _build_state_intervals(MACHINES, machine_steps), run_times
    )
    machines = top_k_at_steps(
        firing_steps,
        machine_intervals,
        SITE_KEY,
        MACHINE_SPEED_SORT,
        limits.order_cap,
        last_step,
        point_count=count,
    )
    # Fetch dated and undated orders separately: their relative rank depends on the firing's `now`.
    order_intervals = _build_state_intervals(ORDERS, order_steps).filter(IS_OPEN)
    orders = top_k_at_steps(
        firings_with_site_time,
        order_intervals.withColumn("is_dated", F.expr("due_date IS NOT NULL")),
        SITE_KEY,
        ["priority != 'rush'", "due_date", "order_id"],
        limits.order_cap,
        last_step,
        classes=["is_dated"],
        point_count=count,
    )
    return build_problems(firings, with_due_time(orders), machines, FIRING_KEY, limits)


def _build_state_intervals(entity: EntityState, updates: DataFrame) -> DataFrame:
    """Build each entity's state validity intervals between updates, at most one row per step."""
    window_spec = f"PARTITION BY {', '.join(entity.keys)} ORDER BY step"
    versions = updates.selectExpr(
        *entity.keys,
        *(f"max({name}) OVER ({window_spec}) AS {name}" for name in entity.fact_names),
        "step AS first_step",
        f"lead(step) OVER ({window_spec}) AS end_step",
    )
    return entity.current(versions, "first_step", "end_step")


def _with_site_time(
    firing_steps: DataFrame, machine_steps: DataFrame, order_steps: DataFrame
) -> DataFrame:
    """Add ``now``, the latest event time the site had received as of each firing."""
    timeline = union_by_name(
        [
            firing_steps,
            machine_steps.selectExpr("site_id", "step", "report.event_time AS seen_at"),
            order_steps.select("site_id", "step", "seen_at"),
        ]
    )
    return (
        timeline.groupBy("site_id", "step")
        .agg(F.expr("max(fired_at) AS fired_at"), F.expr("max(seen_at) AS seen_at"))
        .selectExpr(
            *FIRING_KEY,
            "step",
            "max(seen_at) OVER (PARTITION BY site_id ORDER BY step) AS now",
        )
        .filter("fired_at IS NOT NULL")
    )
