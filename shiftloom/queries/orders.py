"""Queries about work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics import orders, state
from shiftloom.sources.feeds import MATERIAL, WORKORDER
from shiftloom.sources.tables import InputTables


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every open order with its latest priority and an explicit or fallback due time."""
    return state.get_current_orders(
        state.PlantHistory.of(InputTables(spark, data_dir))
    ).drop("now")


def latest_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest known due date and when it was reported."""
    return orders.get_latest_due_dates(InputTables(spark, data_dir).history(MATERIAL))


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's lead times from its first event to start and completion."""
    return orders.compute_lead_times(InputTables(spark, data_dir).history(WORKORDER))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's end-of-day order backlog."""
    return orders.compute_daily_backlog(InputTables(spark, data_dir).history(WORKORDER))


def due_date_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time completions among orders with an explicit due date."""
    tables = InputTables(spark, data_dir)
    return orders.compute_due_date_performance(
        tables.history(WORKORDER), tables.history(MATERIAL)
    )


def reconcile_rush_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose rush status differs between the material and work-order feeds."""
    tables = InputTables(spark, data_dir)
    return orders.find_rush_mismatches(
        tables.history(WORKORDER), tables.history(MATERIAL)
    )


def approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of orders reported per day and over the trailing week."""
    return orders.estimate_active_orders(
        InputTables(spark, data_dir).history(WORKORDER)
    )
