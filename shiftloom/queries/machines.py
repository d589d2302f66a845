"""Queries for machine and operator analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics import machines, staffing, state
from shiftloom.sources.feeds import MACHINE, OPERATOR
from shiftloom.sources.tables import InputTables


def machine_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each machine event with the previous one and flag unexpected status transitions."""
    return machines.get_status_transitions(_history(spark, data_dir))


def machine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed runs with duration and breakdown label, the base table for both models."""
    return machines.get_completed_runs(_history(spark, data_dir))


def run_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean run duration and breakdown rate per machine type."""
    return machines.compute_run_stats_by_type(machine_runs(spark, data_dir))


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail run durations per machine type."""
    return machines.compute_run_duration_quantiles(machine_runs(spark, data_dir))


def machine_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for point-in-time lookups of machine status."""
    return machines.build_status_periods(_history(spark, data_dir))


def machine_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent running, idle and down per machine and day."""
    return machines.compute_daily_utilization(_history(spark, data_dir))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean run time between failures (MTBF) and mean time to repair (MTTR) per machine."""
    return machines.compute_reliability_metrics(_history(spark, data_dir))


def repair_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime and repair estimate error by breakdown reason."""
    return machines.compute_repair_estimate_accuracy(_history(spark, data_dir))


def peak_machines_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of machines down concurrently, per site and day."""
    return machines.compute_peak_machines_down(_history(spark, data_dir))


def silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that are considered available but have not reported for over a shift."""
    return machines.find_stale_machines(
        state.PlantHistory.of(InputTables(spark, data_dir))
    )


def approx_noisiest_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machines that send a high volume of status events on each day."""
    return machines.find_high_volume_machines(_history(spark, data_dir))


def current_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's latest shift and availability."""
    return state.get_current_operators(InputTables(spark, data_dir).history(OPERATOR))


def shift_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present and absent operators per site, day and shift."""
    return staffing.shift_staffing(InputTables(spark, data_dir).history(OPERATOR))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).history(MACHINE)
