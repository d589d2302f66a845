"""Queries that plan production and publish the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics.machines import build_machine_summary
from shiftloom.analytics.state import (
    ORDER_KEY,
    PlantHistory,
    get_current_orders,
    get_site_planning_time,
)
from shiftloom.commissioning import Deployment, run_pipeline
from shiftloom.plans import backlog, capacity, dispatch, problems, repair, swaps
from shiftloom.plans.durations import estimate_machine_job_minutes
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.publishing import Outbox
from shiftloom.plans.site_plans import SitePlanStore
from shiftloom.sources.feeds import MACHINE, MATERIAL, SCHEDULE
from shiftloom.sources.tables import InputTables
from shiftloom.storage.folders import create_job_folder

_ASSIGNMENT_COLUMNS = ["machine_id", "end_minutes", "tardy_minutes"]


def reference_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's planning time, based on event time rather than the wall clock."""
    return get_site_planning_time(_plant(spark, data_dir)).withColumnRenamed(
        "now", "reference_now"
    )


def select_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's 30 most urgent open orders, with their weight and due minutes."""
    return problems.select_orders(get_current_orders(_plant(spark, data_dir)))


def machine_job_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's job minutes as its type's mean run time plus changeover."""
    return estimate_machine_job_minutes(
        build_machine_summary(InputTables(spark, data_dir).history(MACHINE))
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the duration matrix of selected orders by available machines."""
    return capacity.build_duration_matrix(_load_plan_inputs(spark, data_dir))


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job slots for each site's available machines within the planning horizon."""
    return capacity.build_slot_grid(machine_job_minutes(spark, data_dir))


def schedule_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site has a feasible schedule and report the reason if not."""
    return capacity.check_feasibility(_load_plan_inputs(spark, data_dir))


def solve_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each site's plan for minimum weighted tardiness; store it with the solver outcome."""
    plan_store = SitePlanStore(create_job_folder(spark, "plans"))
    plan_store.solve(_load_plan_inputs(spark, data_dir))
    return plan_store.orders().filter("machine_id IS NOT NULL")


def dispatch_rush_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a greedy plan that assigns the most urgent order to the earliest slot."""
    plan = problems.explode_assignments(
        dispatch.rush_first(_load_site_problems(spark, data_dir))
    )
    return plan.select(
        *ORDER_KEY,
        "order_rank",
        "weight",
        "due_minutes",
        "machine_id",
        "start_minutes",
        "end_minutes",
        "tardy_minutes",
    )


def dispatch_best_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's lowest-cost plan across five rush-priority dispatch rules."""
    plan = problems.explode_assignments(
        dispatch.dispatch_best_head_start(_load_site_problems(spark, data_dir))
    )
    return plan.select(
        *ORDER_KEY, "head_start", *_ASSIGNMENT_COLUMNS, "weighted_tardiness"
    )


def tardiness_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum optimality gap of each site's greedy plan."""
    return dispatch.compute_optimality_gap(_load_site_problems(spark, data_dir))


def improve_schedule_by_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improve each site's greedy plan by swapping orders until no swap lowers the cost."""
    improved = swaps.improve_by_swaps(
        dispatch.rush_first(_load_site_problems(spark, data_dir))
    )
    return problems.explode_assignments(improved).select(
        *ORDER_KEY,
        "weight",
        "due_minutes",
        *_ASSIGNMENT_COLUMNS,
        "start_cost",
        "final_cost",
    )


def schedule_full_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every open order's completion time, ignoring the order cap and horizon."""
    return backlog.schedule_backlog(_load_plan_inputs(spark, data_dir))


def plan_rolling_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all open orders over rolling horizons, re-ranking the remainder after each."""
    return backlog.schedule_rolling_horizons(_load_plan_inputs(spark, data_dir))


def reschedule_affected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each site's latest published plan by rescheduling only the disrupted orders."""
    schedules, materials = map(
        InputTables(spark, data_dir).history, (SCHEDULE, MATERIAL)
    )
    return repair.repair_plans(_load_plan_inputs(spark, data_dir), schedules, materials)


def publish_schedule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored schedule rows as framed Avro messages and read them back."""
    outbox = Outbox(create_job_folder(spark, "outbox"))
    outbox.publish_history(
        InputTables(spark, data_dir).history(SCHEDULE)
    ).require_complete()
    return outbox.table.read().selectExpr(
        "msg_id AS seq", "site_id", "msg_key", "hex(payload) AS payload_hex"
    )


def ingest_train_and_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw messages to published plans; return every selected order."""
    deployment = Deployment(create_job_folder(spark, "deployment"))
    run_pipeline(InputTables(spark, data_dir), deployment)
    return deployment.plans.orders().selectExpr(
        *ORDER_KEY,
        "weight",
        "due_minutes",
        "machine_id",
        "end_minutes - start_minutes AS job_minutes",
        "end_minutes",
        "tardy_minutes",
    )


def _plant(spark: SparkSession, data_dir: str) -> PlantHistory:
    return PlantHistory.of(InputTables(spark, data_dir))


def _load_plan_inputs(spark: SparkSession, data_dir: str) -> PlanInputs:
    return PlanInputs.of(_plant(spark, data_dir))


def _load_site_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return problems.build_site_problems(_load_plan_inputs(spark, data_dir))
