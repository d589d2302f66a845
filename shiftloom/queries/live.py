"""Queries that run the streaming jobs against stored tables.

Message tables are streamed in place. History tables are replayed in arrival order over several
batches, with the job resuming from its checkpoint for each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics.machines import get_completed_runs
from shiftloom.analytics.state import MACHINES, OPERATORS, ORDERS, EntityState
from shiftloom.commissioning import Deployment
from shiftloom.models.registry import CYCLE_TIME, ModelRegistry
from shiftloom.models.training import train_cycle_time
from shiftloom.plans.durations import MeanRunTimeEstimator
from shiftloom.plans.status_board import StatusBoard
from shiftloom.sources.feeds import (
    MACHINE,
    MATERIAL,
    PLANT_FEEDS,
    SCHEDULE,
    WORKORDER,
    Feed,
)
from shiftloom.sources.tables import InputTables
from shiftloom.storage.folders import Folder, create_job_folder
from shiftloom.streaming.current_state import CurrentState, LivePlant
from shiftloom.streaming.ingest import start_ingest
from shiftloom.streaming.machine_events import (
    BreakdownWindows,
    LiveRuns,
    MachineEventDeduplicator,
)
from shiftloom.streaming.order_events import (
    EscalationConfirmations,
    LiveOrderCounts,
    LiveTardinessTrend,
)
from shiftloom.streaming.planner import DisruptionPlanner, WallClockPlanner
from shiftloom.streaming.replay import Replay
from shiftloom.streaming.triggers import TriggerThrottle, DisruptionLog


def upsert_current_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap machine state from history and upsert changes from the feed."""
    return _current_state(spark, data_dir, MACHINES)


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap order state from history and upsert changes from both order feeds."""
    return _current_state(spark, data_dir, ORDERS)


def upsert_current_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap operator state from history and upsert changes from the feed."""
    return _current_state(spark, data_dir, OPERATORS)


def plan_and_report_from_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current-state tables from the feeds, then plan and report from them alone."""
    tables = InputTables(spark, data_dir)
    folder = create_job_folder(spark, "plant")
    plant = LivePlant.with_run_times(folder, tables)
    board = StatusBoard(folder / "board")
    plant.start(tables).awaitTermination()
    board.refresh(*plant.snapshot(), plant.run_times())
    return board.headlines()


def stream_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breakdowns and rush escalations as they arrive on the machine and material feeds."""
    job = DisruptionLog(create_job_folder(spark, "disruptions"))
    job.start(InputTables(spark, data_dir)).awaitTermination()
    return job.read()


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the machine stream."""
    job = MachineEventDeduplicator(create_job_folder(spark, "unique-events"))
    job.start(InputTables(spark, data_dir)).awaitTermination()
    return job.read()


def stream_tardiness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the tardiness trend from the published schedule feed."""
    job = LiveTardinessTrend(create_job_folder(spark, "trend"))
    job.start(InputTables(spark, data_dir)).awaitTermination()
    return job.read()


def stream_machine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update completed runs, correcting for late-arriving events."""
    job = LiveRuns(create_job_folder(spark, "runs"))
    _replay_histories(spark, data_dir, MACHINE).play(job.start)
    return job.read()


def stream_breakdown_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's breakdowns over a one-hour sliding window."""
    job = BreakdownWindows(create_job_folder(spark, "breakdown-windows"))
    _replay_histories(spark, data_dir, MACHINE).play(job.start)
    return job.read()


def stream_order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's order counts as status reports arrive."""
    job = LiveOrderCounts(create_job_folder(spark, "order-counts"))
    _replay_histories(spark, data_dir, WORKORDER).play(job.start)
    return job.read()


def stream_escalation_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rush escalation to the report that confirms it within four hours, if any."""
    job = EscalationConfirmations(create_job_folder(spark, "confirmations"))
    _replay_histories(spark, data_dir, MATERIAL, WORKORDER).play(job.start)
    return job.read()


def stream_cooldown_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle streaming disruptions to at most one trigger per site every 15 seconds."""
    job = TriggerThrottle(create_job_folder(spark, "cooldown"))
    job.start(InputTables(spark, data_dir), flush=True).awaitTermination()
    return job.read()


def reschedule_on_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each re-plan triggered by the messages, publish the plans and return the outcomes."""
    tables = InputTables(spark, data_dir)
    folder = create_job_folder(spark, "planner")
    run_times = LivePlant.with_run_times(folder, tables).run_times()
    planner = DisruptionPlanner(folder, tables, run_times)
    planner.drain(tables)
    return planner.replans.outcomes.read().drop("disruptions")


def reschedule_with_trained_model(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Re-plan using a cycle-time model and return the orders in each plan.

    The model is loaded from ``models``, or trained if no path is given. The plans are published
    and ingested into a schedule history table.
    """
    tables = InputTables(spark, data_dir)
    deployment = Deployment(create_job_folder(spark, "deployment"))
    registry = (
        deployment.models if models is None else ModelRegistry(Folder(spark, models))
    )
    if models is None:
        train_cycle_time(get_completed_runs(tables.history(MACHINE)), registry)
    planner = DisruptionPlanner(
        deployment.folder / "planner", tables, registry.load(CYCLE_TIME)
    )
    planner.drain(tables)
    updates = planner.replans.outbox.table.stream()
    start_ingest(
        updates, SCHEDULE, deployment.store(), reader="planner"
    ).awaitTermination()
    return planner.replans.orders().selectExpr(
        "site_id",
        "fired_at",
        "order_id",
        "triggered_by",
        "weight",
        "due_minutes",
        "machine_id",
        "end_minutes - start_minutes AS job_minutes",
        "end_minutes",
        "tardy_minutes",
    )


def reschedule_on_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a live planner, replay the messages into it and return the outcomes.

    This runs in real time, so it takes at least one cooldown, and ``fired_at`` is wall-clock time.
    """
    tables = InputTables(spark, data_dir)
    run_times = MeanRunTimeEstimator.of(tables.history(MACHINE))
    planner = WallClockPlanner(
        create_job_folder(spark, "live-planner"), tables, run_times
    )
    replay = Replay.of_messages(
        tables, PLANT_FEEDS, create_job_folder(spark, "replay"), batches=2
    )
    planner.start(replay.source).awaitTermination()
    replay.play(planner.start)
    planner.drain(replay.source)
    return planner.replans.outcomes.read()


def _current_state(
    spark: SparkSession, data_dir: str, entity: EntityState
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    job = CurrentState(entity, create_job_folder(spark, "state"), tables)
    job.start(tables).awaitTermination()
    return job.read()


def _replay_histories(spark: SparkSession, data_dir: str, *feeds: Feed) -> Replay:
    tables = InputTables(spark, data_dir)
    return Replay.of_histories(
        tables, feeds, create_job_folder(spark, "replay"), batches=3
    )
