"""Queries for the shop-floor dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics import dashboard
from shiftloom.sources.feeds import MACHINE, SCHEDULE, WORKORDER
from shiftloom.sources.tables import InputTables
from shiftloom.storage.folders import create_job_folder


def machine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine with its latest status, latest known type and display labels."""
    return dashboard.build_machine_list(InputTables(spark, data_dir).history(MACHINE))


def machine_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines by site and latest status."""
    return dashboard.machine_status_summary(machine_list(spark, data_dir))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by site and latest status."""
    return dashboard.order_status_summary(
        InputTables(spark, data_dir).history(WORKORDER)
    )


def recent_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recent schedule updates for each site."""
    return dashboard.recent_reschedules(InputTables(spark, data_dir).history(SCHEDULE))


def tardiness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's total tardiness and size in chronological order."""
    return dashboard.compute_tardiness_trend(
        InputTables(spark, data_dir).history(SCHEDULE)
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five reports and return each site's summary metrics."""
    reports = dashboard.Dashboard(create_job_folder(spark, "dashboard"))
    reports.refresh(InputTables(spark, data_dir))
    return reports.headlines()
