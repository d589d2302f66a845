"""Bootstrap a new deployment: ingest, train, plan, then publish and store the plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shiftloom.analytics.machines import get_completed_runs
from shiftloom.analytics.state import PlantHistory
from shiftloom.models.registry import CYCLE_TIME, ModelRegistry
from shiftloom.models.training import train_breakdown_risk, train_cycle_time
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.publishing import Outbox
from shiftloom.plans.site_plans import SitePlanStore
from shiftloom.rules import DEFAULT_LIMITS, PlanLimits
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import PLANT_FEEDS, SCHEDULE
from shiftloom.sources.tables import MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.history import HistoryStore
from shiftloom.storage.intermediate import materialize
from shiftloom.streaming.ingest import ingest, start_ingest


@dataclass(frozen=True)
class Deployment:
    """The storage locations shared by the jobs of one deployment."""

    folder: Folder

    @property
    def models(self) -> ModelRegistry:
        """The registry of saved models and their training log."""
        return ModelRegistry(self.folder / "models")

    @property
    def plans(self) -> SitePlanStore:
        """The plans from the latest batch solve of all sites."""
        return SitePlanStore(self.folder / "plans")

    @property
    def store_folder(self) -> Folder:
        """The root folder of the history store."""
        return self.folder / "store"

    def store(self, reset: bool = False) -> HistoryStore:
        """Open the history store; see :meth:`HistoryStore.open`."""
        return HistoryStore.open(self.store_folder, reset)


def run_pipeline(
    source: MessageSource, deployment: Deployment, limits: PlanLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Run every stage in order, and return each site's outcome."""
    store = deployment.store()
    ingest(source, store, PLANT_FEEDS)

    plant = PlantHistory(*map(store.history_by_message, PLANT_FEEDS))
    runs = materialize(get_completed_runs(plant.machines))
    trainers = (train_cycle_time, train_breakdown_risk)
    run_concurrently(
        runs.sparkSession, [partial(fn, runs, deployment.models) for fn in trainers]
    )

    inputs = PlanInputs.of(plant, deployment.models.load(CYCLE_TIME))
    solved_plans = deployment.plans.solve(inputs, limits)

    outbox = Outbox(store.folder / "outbox")
    initial_plans = solved_plans.selectExpr(
        "*",
        "now AS solved_at",
        "'initial_plan' AS triggered_by",
        "string(NULL) AS trigger_detail",
    )
    outbox.publish_plans(
        initial_plans, outbox.table.next_load("plan")
    ).require_complete()
    start_ingest(
        outbox.table.stream(), SCHEDULE, store, reader="outbox"
    ).awaitTermination()
    return deployment.plans.outcomes()
