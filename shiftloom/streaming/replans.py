"""Process re-plan triggers: solve, publish and record outcomes with exactly-once semantics."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftloom.operators.combine import union_by_name
from shiftloom.plans.problems import explode_selected_orders
from shiftloom.plans.publishing import Outbox
from shiftloom.plans.solver import with_best_lineup
from shiftloom.retries import JOB_ERRORS, is_data_error, with_retries
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize
from shiftloom.storage.layouts import AppendTable

log = logging.getLogger(__name__)

ProblemBuilder = Callable[[DataFrame], DataFrame]

# More failed sites than this indicates a model or code error rather than bad site data.
MAX_FAILED_SITES = 16

_FIRING_FIELDS = """site_id BIGINT, fired_at TIMESTAMP_NTZ, disruptions BIGINT, triggered_by STRING,
    trigger_detail STRING, outcome STRING"""
_ORDERS_TYPE = "ARRAY<STRUCT<order_id STRING, weight INT, due_minutes INT>>"
_PLANS_SCHEMA = f"""{_FIRING_FIELDS}, orders {_ORDERS_TYPE}, lineup {_ORDERS_TYPE}, weighted_tardiness BIGINT,
    slots ARRAY<STRUCT<end_minutes INT, machine_id STRING, start_minutes INT>>"""


class ReplanSink:
    """Publishes a planner's plans and records an outcome for every trigger."""

    def __init__(self, folder: Folder) -> None:
        self.outbox = Outbox(folder / "outbox")
        self.outcomes = AppendTable(
            folder / "outcomes",
            f"{_FIRING_FIELDS}, orders_published INT, weighted_tardiness BIGINT",
        )
        self._plans = AppendTable(folder / "plans", _PLANS_SCHEMA)

    def answer(
        self, triggers: DataFrame, build_problems: ProblemBuilder, load_id: str
    ) -> None:
        """Idempotently solve the problems for ``triggers``, publish plans and record outcomes.

        A site with a data error gets the outcome ``failed``, and the other sites are still
        planned. Cluster or storage errors are raised once retries are exhausted, so the batch is
        replayed from the checkpoint and no plan is lost.
        """
        if self.outcomes.load_folder(load_id).exists() or triggers.isEmpty():
            return
        if not self._plans.load_folder(load_id).exists():
            with_retries(
                partial(self._solve, triggers, build_problems, load_id), "planning"
            )
        plans = self._plans.read(load_id)
        updates = plans.withColumn("solved_at", F.col("fired_at"))
        self.outbox.publish_plans(updates, load_id).require_complete()
        outcomes = plans.selectExpr(
            *triggers.columns,
            "outcome",
            "coalesce(array_size(lineup), 0) AS orders_published",
            "weighted_tardiness",
        )
        self.outcomes.append(outcomes, load_id, finished_at=time.time())

    def orders(self) -> DataFrame:
        """Return each trigger's selected orders, with their position in its plan, if any."""
        return explode_selected_orders(self._plans.read())

    def _solve(
        self, triggers: DataFrame, build_problems: ProblemBuilder, load_id: str
    ) -> None:
        def solve(subset: DataFrame) -> DataFrame:
            return with_best_lineup(build_problems(subset)).to(
                StructType.fromDDL(_PLANS_SCHEMA)
            )

        try:
            self._plans.append(solve(triggers), load_id)
        except JOB_ERRORS as error:
            if not is_data_error(error):
                raise
            log.exception("planning %s failed; looking for the sites at fault", load_id)
            self._plans.append(_isolate_failed_sites(triggers, solve), load_id)


def _isolate_failed_sites(triggers: DataFrame, solve: ProblemBuilder) -> DataFrame:
    """Bisect by site ID to find sites with data errors, mark them failed and solve the rest."""
    failing_subsets = [triggers]
    results = []
    failed_sites = []
    while failing_subsets:
        subset = failing_subsets.pop()
        min_site_id, max_site_id = subset.selectExpr(
            "min(site_id)", "max(site_id)"
        ).first()
        if min_site_id == max_site_id:
            log.error("planning fails on the data of site %d", max_site_id)
            failed_sites.append(max_site_id)
            if len(failed_sites) > MAX_FAILED_SITES:
                raise RuntimeError(
                    f"planning fails at many sites, such as {failed_sites}"
                )
            results.append(subset.withColumn("outcome", F.lit("failed")))
            continue
        is_upper_half = F.col("site_id") > (min_site_id + max_site_id) // 2
        for half in (subset.filter(is_upper_half), subset.filter(~is_upper_half)):
            try:
                results.append(materialize(solve(half)))
            except JOB_ERRORS as error:
                if not is_data_error(error):
                    raise
                failing_subsets.append(half)
    return union_by_name(results)
