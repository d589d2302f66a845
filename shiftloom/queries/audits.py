"""Audit queries over historical disruptions and the plans published in response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics import disruptions, published_plans
from shiftloom.analytics.machines import build_machine_summary
from shiftloom.analytics.state import PlantHistory
from shiftloom.plans.durations import estimate_machine_job_minutes
from shiftloom.sources.feeds import MACHINE, MATERIAL, SCHEDULE, WORKORDER, Feed
from shiftloom.sources.tables import InputTables


def classify_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical events that require re-planning: breakdowns and rush escalations."""
    return disruptions.get_historical_disruptions(
        *_read_histories(spark, data_dir, MACHINE, MATERIAL)
    )


def throttle_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and why each site would re-plan under the 15-second cooldown."""
    return disruptions.replay_cooldown(classify_disruptions(spark, data_dir))


def disruption_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each disruption to its site's next published plan."""
    schedules = InputTables(spark, data_dir).history(SCHEDULE)
    return published_plans.compute_response_times(
        classify_disruptions(spark, data_dir), schedules
    )


def validate_published_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planning rule violations for each published plan."""
    schedules, machine_history = _read_histories(spark, data_dir, SCHEDULE, MACHINE)
    summary = build_machine_summary(machine_history, with_outages=True)
    return published_plans.validate_plans(
        schedules, summary, estimate_machine_job_minutes(summary)
    )


def published_weighted_tardiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published plan's weighted tardiness using point-in-time order priorities."""
    return published_plans.weighted_tardiness(
        *_read_histories(spark, data_dir, SCHEDULE, WORKORDER)
    )


def plant_state_at_replans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's machine and order counts as of each historical plan."""
    histories = _read_histories(spark, data_dir, SCHEDULE, MACHINE, WORKORDER)
    return published_plans.get_plant_state_at_plans(*histories)


def schedule_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders added, dropped, moved and retimed between consecutive plans."""
    return published_plans.compute_plan_churn(
        InputTables(spark, data_dir).history(SCHEDULE)
    )


def orders_hit_by_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each breakdown, return the orders still assigned to that machine in the active plan."""
    return published_plans.find_orders_affected_by_breakdowns(
        *_read_histories(spark, data_dir, MACHINE, SCHEDULE)
    )


def current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open order's latest published assignment and whether it needs re-planning."""
    histories = _read_histories(spark, data_dir, WORKORDER, SCHEDULE, MACHINE)
    return published_plans.get_current_assignments(*histories)


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order completion times with their latest planned end times, per site and day."""
    return published_plans.compute_schedule_adherence(
        *_read_histories(spark, data_dir, SCHEDULE, WORKORDER)
    )


def plan_breakdown_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders at risk from a breakdown in each site's latest plan, per machine."""
    tables = InputTables(spark, data_dir)
    return published_plans.compute_breakdown_exposure(
        tables.history(SCHEDULE), PlantHistory.of(tables)
    )


def _read_histories(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    return [InputTables(spark, data_dir).history(feed) for feed in feeds]
