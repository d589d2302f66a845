"""Batch job that builds a plan for each site from its history and persists the result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiftloom.analytics.state import ORDER_KEY
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.problems import explode_selected_orders, build_site_problems
from shiftloom.plans.solver import with_best_lineup
from shiftloom.rules import DEFAULT_LIMITS, PlanLimits
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import VersionedStore


@dataclass(frozen=True)
class SitePlanStore:
    """Versioned store of site plans. Each solve writes a new version; reads use the latest."""

    folder: Folder

    def solve(
        self, inputs: PlanInputs, limits: PlanLimits = DEFAULT_LIMITS
    ) -> DataFrame:
        """Compute and store each site's optimal plan; return one solved problem per site.

        Planning is all-or-nothing per site. A site without a plan does not block the others.
        """
        solved = with_best_lineup(build_site_problems(inputs, limits))
        version = VersionedStore(self.folder).add(
            lambda target: solved.write.parquet(target.path)
        )
        return self.folder.spark.read.schema(solved.schema).parquet(version.path)

    def outcomes(self) -> DataFrame:
        """Return each site's outcome, cost and count of selected orders with explicit due dates."""
        return self._newest().drop("orders", "slots", "lineup")

    def orders(self) -> DataFrame:
        """Return each selected order with its assignment, which is null if the site has no plan."""
        return explode_selected_orders(self._newest()).select(
            *ORDER_KEY,
            "weight",
            "due_minutes",
            "machine_id",
            "start_minutes",
            "end_minutes",
            "tardy_minutes",
            "weighted_tardiness",
        )

    def _newest(self) -> DataFrame:
        return self.folder.spark.read.parquet(
            VersionedStore(self.folder).require_latest().path
        )
