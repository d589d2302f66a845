"""Build plans and status reports from current-state tables without scanning history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.dashboard import (
    count_orders_by_status,
    add_machine_labels,
    machine_status_summary,
)
from shiftloom.analytics.state import IS_OPEN, MACHINES, ORDERS
from shiftloom.operators.combine import union_by_name
from shiftloom.plans.durations import RunTimeEstimator
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.site_plans import SitePlanStore
from shiftloom.rules import DEFAULT_LIMITS, PlanLimits
from shiftloom.session import run_concurrently
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import VersionedStore


@dataclass(frozen=True)
class StatusBoard:
    """Plans for all sites and three status reports, replaced atomically on each refresh."""

    folder: Folder

    def refresh(
        self,
        machine_state: DataFrame,
        order_state: DataFrame,
        run_times: RunTimeEstimator,
        limits: PlanLimits = DEFAULT_LIMITS,
    ) -> None:
        """Rebuild the plans and reports from a single persisted state snapshot."""
        inputs = PlanInputs.from_state(machine_state, order_state, run_times)
        machines = add_machine_labels(MACHINES.current(machine_state))
        reports = {
            "machine_list": machines,
            "machine_status_summary": machine_status_summary(machines),
            "order_status_summary": count_orders_by_status(ORDERS.current(order_state)),
        }

        def write_version(version: Folder) -> None:
            solve = partial(SitePlanStore(version / "plans").solve, inputs, limits)
            writes = [
                partial(df.write.parquet, (version / n).path)
                for n, df in reports.items()
            ]
            run_concurrently(self.folder.spark, [solve, *writes])

        store = VersionedStore(self.folder)
        store.add(write_version)
        # Retain the previous version, since a reader may still be using it.
        store.prune(keep=2)

    @property
    def plans(self) -> SitePlanStore:
        """The plan store from the latest refresh."""
        return SitePlanStore(VersionedStore(self.folder).require_latest() / "plans")

    def report(self, name: str) -> DataFrame:
        """Read ``machine_list``, ``machine_status_summary`` or ``order_status_summary``."""
        return self.folder.spark.read.parquet(
            (VersionedStore(self.folder).require_latest() / name).path
        )

    def headlines(self) -> DataFrame:
        """Return each site's summary counts and plan outcome from the stored reports and plans."""
        machines = self.report("machine_status_summary").withColumnRenamed(
            "cnt", "machines"
        )
        orders = self.report("order_status_summary").withColumnRenamed("cnt", "orders")
        metrics = {
            "machines_tracked": "sum(machines)",
            "machines_down": "sum(machines) FILTER (WHERE status = 'down')",
            "orders_tracked": "sum(orders)",
            "open_orders": f"sum(orders) FILTER (WHERE {IS_OPEN})",
        }
        agg_exprs = [F.expr(sql).alias(name) for name, sql in metrics.items()]
        counts = union_by_name([machines, orders]).groupBy("site_id").agg(*agg_exprs)
        sites = (
            self.plans.outcomes()
            .join(counts, "site_id", "left")
            .fillna(0, list(metrics))
        )
        return sites.selectExpr(
            "site_id",
            "now AS reference_now",
            *metrics,
            "bigint(orders_selected) AS orders_selected",
            "bigint(real_due_orders) AS real_due_orders",
            "outcome",
            "weighted_tardiness",
        )
