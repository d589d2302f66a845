"""Input data shared by all planners."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.machines import build_machine_summary
from shiftloom.analytics.state import (
    IS_OPEN,
    MACHINES,
    ORDERS,
    SITE_KEY,
    PlantHistory,
    with_due_time,
)
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.plans.durations import (
    MeanRunTimeEstimator,
    RunTimeEstimator,
    with_job_minutes,
)
from shiftloom.session import run_concurrently
from shiftloom.storage.intermediate import materialize


class PlanInputs(NamedTuple):
    """The current state of all sites, backed by materialized data to avoid rescanning history."""

    sites: DataFrame
    """All sites with their latest event time, ``now``."""
    orders: DataFrame
    """Open orders with their priority and due time."""
    machines: DataFrame
    """All machines with their status and job minutes."""

    @classmethod
    def of(
        cls, plant: PlantHistory, estimator: RunTimeEstimator | None = None
    ) -> PlanInputs:
        """Derive the state in one pass over each history, using mean run times by default."""

        def read_machines() -> tuple[DataFrame, RunTimeEstimator]:
            if estimator is not None:
                return materialize(MACHINES.from_history(plant.machines)), estimator
            summary = build_machine_summary(plant.machines)
            return MACHINES.from_events(summary), MeanRunTimeEstimator.from_digest(
                summary
            )

        read_orders = partial(
            materialize, ORDERS.from_history(plant.workorders, plant.materials)
        )
        (machines, resolved_estimator), orders = run_concurrently(
            plant.machines.sparkSession, [read_machines, read_orders]
        )
        return cls.from_state(machines, orders, resolved_estimator)

    @classmethod
    def from_state(
        cls, machines: DataFrame, orders: DataFrame, estimator: RunTimeEstimator
    ) -> PlanInputs:
        """Build the inputs, including each site's ``now``, from stored machine and order state."""
        machine_times = machines.selectExpr("site_id", "report.event_time AS seen_at")
        event_times = union_by_name(
            [machine_times, orders.select("site_id", "seen_at")]
        )
        sites = event_times.groupBy("site_id").agg(F.expr("max(seen_at) AS now"))
        open_orders = ORDERS.current(orders).filter(IS_OPEN).drop("event_time")
        machine_durations = with_job_minutes(
            MACHINES.current(machines).drop("event_time"), estimator
        )
        return cls(
            sites,
            with_due_time(join_lookup(open_orders, sites, SITE_KEY)),
            machine_durations,
        )
