"""Operator staffing and absence metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.selection import latest


def shift_staffing(operator_history: DataFrame) -> DataFrame:
    """Compute attendance per site, day and shift from each operator's latest event of the day."""
    events = operator_history.withColumn("event_date", F.expr("date(event_time)"))
    return (
        latest(events, ["site_id", "operator_id", "event_date"], ["shift", "available"])
        .groupBy("site_id", "event_date", "shift")
        .agg(
            F.expr("count(*) AS operators"),
            F.expr("count_if(available) AS available_operators"),
            F.expr("count_if(NOT available) / count(*) AS absence_rate"),
        )
    )
