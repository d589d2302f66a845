"""The five reports behind the shop-floor dashboard, and the job that refreshes them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import (
    MACHINE_KEY,
    ORDER_KEY,
    SITE_KEY,
    get_current_machines,
)
from shiftloom.operators.combine import union_by_name
from shiftloom.operators.ordered import with_row_number
from shiftloom.operators.selection import latest, top_k
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import MACHINE, SCHEDULE, WORKORDER
from shiftloom.sources.tables import HistorySource
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import intermediate_scope, materialize
from shiftloom.storage.layouts import VersionedStore

RECENT_UPDATES_LIMIT = 25
UPDATES_PER_PAGE = 15


def build_machine_list(machine_history: DataFrame) -> DataFrame:
    """Every machine with its current status and type, and labels for display."""
    return add_machine_labels(get_current_machines(machine_history))


def add_machine_labels(machines: DataFrame) -> DataFrame:
    """The :func:`machine_list` of machines whose current status and type are known."""
    return machines.select(
        *MACHINE_KEY,
        "status",
        "type",
        _replace_first("machine_id", "M-", "").alias("machine_label"),
        F.expr("coalesce(nullif(type, ''), 'unknown type') AS type_label"),
    )


def machine_status_summary(machines: DataFrame) -> DataFrame:
    """The number of each site's machines in each status, given the :func:`machine_list`."""
    return machines.groupBy("site_id", "status").agg(F.expr("count(*) AS cnt"))


def order_status_summary(workorder_history: DataFrame) -> DataFrame:
    """The number of each site's orders in each current status."""
    return count_orders_by_status(latest(workorder_history, ORDER_KEY, ["status"]))


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """The :func:`order_status_summary` of orders whose current status is known."""
    label = _replace_first("status", "_", " ").alias("status_label")
    return orders.groupBy("site_id", "status").agg(label, F.expr("count(*) AS cnt"))


def recent_reschedules(
    schedules: DataFrame, limit: int = RECENT_UPDATES_LIMIT
) -> DataFrame:
    """Each site's newest ``limit`` schedule updates, with the tardy ones flagged."""
    newest_first = ["solved_at DESC", "order_id", "machine_id", "seq"]
    return top_k(schedules, SITE_KEY, newest_first, limit, "recency_rank").selectExpr(
        "site_id",
        "recency_rank",
        "order_id",
        "machine_id",
        "end_minutes",
        "tardy_minutes",
        "tardy_minutes > 0 AS is_tardy",
        "triggered_by",
        "trigger_detail",
        "solved_at",
    )


def compute_plan_totals(schedules: DataFrame) -> DataFrame:
    """The total tardiness and the number of rows of each plan, from a table or a stream."""
    return schedules.groupBy("site_id", "solved_at").agg(
        F.expr("sum(tardy_minutes) AS total_tardy"),
        F.expr("count(*) AS orders_in_batch"),
    )


def compute_tardiness_trend(schedules: DataFrame) -> DataFrame:
    """The :func:`plan_totals`, labelled ``#1``, ``#2``, ... in each site's time order."""
    totals = materialize(compute_plan_totals(schedules))
    ranked = with_row_number(totals, SITE_KEY, ["solved_at"], "position")
    return ranked.selectExpr(*totals.columns, "concat('#', position) AS batch_label")


@dataclass(frozen=True)
class Dashboard:
    """The stored reports. A refresh replaces all five at once, so they always belong together."""

    folder: Folder

    @intermediate_scope()
    def refresh(self, histories: HistorySource) -> None:
        """Recompute the reports from the history tables."""
        spark = self.folder.spark
        schedules = histories.history(SCHEDULE)

        def write(version: Folder) -> None:
            def save(name: str, report: DataFrame) -> DataFrame:
                report.write.parquet((version / name).path)
                return spark.read.schema(report.schema).parquet((version / name).path)

            def save_machine_reports() -> None:
                machines = save(
                    "machine_list", build_machine_list(histories.history(MACHINE))
                )
                save("machine_status_summary", machine_status_summary(machines))

            orders = order_status_summary(histories.history(WORKORDER))
            recent = recent_reschedules(schedules, UPDATES_PER_PAGE)
            run_concurrently(
                spark,
                [
                    save_machine_reports,
                    partial(save, "order_status_summary", orders),
                    partial(save, "recent_reschedules", recent),
                    lambda: save("tardiness_trend", compute_tardiness_trend(schedules)),
                ],
            )

        versions = VersionedStore(self.folder)
        versions.add(write)
        # A reader may still be on the refresh before this one.
        versions.prune(keep=2)

    def report(self, name: str) -> DataFrame:
        """One report of the newest refresh, named like the function that computes it."""
        version = VersionedStore(self.folder).require_latest()
        return self.folder.spark.read.parquet((version / name).path)

    def headlines(self) -> DataFrame:
        """Each site's totals and latest plan, read off the stored reports."""
        figures = union_by_name(
            [
                self.report("machine_status_summary").selectExpr(
                    "site_id", "cnt AS machines"
                ),
                self.report("order_status_summary").selectExpr(
                    "site_id", "cnt AS orders"
                ),
                self.report("tardiness_trend"),
            ]
        )
        return figures.groupBy("site_id").agg(
            F.expr("coalesce(sum(machines), 0) AS machines_tracked"),
            F.expr("coalesce(sum(orders), 0) AS orders_tracked"),
            F.expr("count(solved_at) AS batches"),
            F.expr("max(solved_at) AS latest_solved_at"),
            F.expr("max_by(total_tardy, solved_at) AS latest_total_tardy"),
            F.expr("max_by(orders_in_batch, solved_at) AS latest_orders"),
        )


def _replace_first(text: str, word: str, replacement: str) -> Column:
    return F.array_join(F.split(text, rf"\Q{word}\E", 2), replacement)
