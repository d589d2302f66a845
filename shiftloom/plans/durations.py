"""Job duration per machine: estimated run time plus changeover time."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.machines import get_completed_runs
from shiftloom.analytics.state import MACHINES
from shiftloom.operators.combine import join_lookup
from shiftloom.rules import CHANGEOVER_MINUTES, DEFAULT_CHANGEOVER_MINUTES
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize

_MAX_INT = 2**31 - 1


class RunTimeEstimator(Protocol):
    """An estimator of run minutes by machine type, such as the trained cycle-time model."""

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the estimate for the ``type`` of each row as column ``name``."""


@dataclass(frozen=True)
class MeanRunTimeEstimator:
    """Mean run time per machine type, which the cycle-time model approximates. Needs no training."""

    totals: DataFrame

    @classmethod
    def of(cls, machine_history: DataFrame) -> MeanRunTimeEstimator:
        """Build an estimator from completed runs, materializing the totals per machine type."""
        totals = (
            get_completed_runs(machine_history)
            .groupBy("type")
            .agg(F.expr("count(*) AS runs"), F.expr("sum(duration_minutes) AS minutes"))
        )
        return cls(materialize(totals))

    @classmethod
    def from_digest(cls, summary: DataFrame) -> MeanRunTimeEstimator:
        """Build from the output of :func:`~shiftloom.analytics.machines.build_machine_summary`."""
        by_type = summary.filter("runs > 0").groupBy(F.col("run_type").alias("type"))
        return cls(
            by_type.agg(F.expr("sum(runs) AS runs"), F.expr("sum(minutes) AS minutes"))
        )

    @classmethod
    def load(cls, folder: Folder) -> MeanRunTimeEstimator:
        """Load an estimator written by :meth:`save`."""
        reader = folder.spark.read.schema("type STRING, runs BIGINT, minutes BIGINT")
        return cls(reader.parquet(folder.path))

    def save(self, folder: Folder) -> None:
        """Write the totals to a new folder as Parquet."""
        self.totals.write.parquet(folder.path)

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the mean run time for each row's type, falling back to the overall mean, then 0."""
        known_types = self.totals.filter("type IS NOT NULL")
        type_means = known_types.selectExpr("type", f"minutes / runs AS {name}")
        overall_mean = self.totals.selectExpr(
            "coalesce(sum(minutes) / sum(runs), 0)"
        ).scalar()
        return join_lookup(df, type_means, ["type"]).withColumn(
            name, F.coalesce(name, overall_mean)
        )


def with_job_minutes(machines: DataFrame, estimator: RunTimeEstimator) -> DataFrame:
    """Add ``run_minutes``, ``changeover_minutes`` and their rounded sum ``job_minutes``.

    The sum is rounded half to even, with a minimum of 1. It is null if there is no estimate.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {minutes}" for name, minutes in CHANGEOVER_MINUTES.items()
    )
    rounded = (
        f"least(greatest(bround(run_minutes + changeover_minutes), 1), {_MAX_INT})"
    )
    return estimator.predict(machines, "run_minutes").selectExpr(
        "*",
        f"CASE type {when_clauses} ELSE {DEFAULT_CHANGEOVER_MINUTES} END AS changeover_minutes",
        f"IF(run_minutes IS NULL, NULL, int({rounded})) AS job_minutes",
    )


def estimate_machine_job_minutes(summary: DataFrame) -> DataFrame:
    """Return each machine's status, type and job minutes, using the summary's mean run times."""
    machines = MACHINES.current(MACHINES.from_events(summary)).drop("event_time")
    return with_job_minutes(machines, MeanRunTimeEstimator.from_digest(summary))
