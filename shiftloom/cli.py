"""Command-line interface with one subcommand per job. Jobs share state in a ``--home`` folder."""

from __future__ import annotations

import logging
import signal
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics.dashboard import Dashboard
from shiftloom.analytics.disruptions import COOLDOWN_SECONDS
from shiftloom.analytics.machines import get_completed_runs
from shiftloom.analytics.state import MACHINES, OPERATORS, ORDERS, PlantHistory
from shiftloom.commissioning import Deployment, run_pipeline
from shiftloom.models.boosting import UntrainedModel
from shiftloom.models.registry import CYCLE_TIME
from shiftloom.models.site_models import train_site_models
from shiftloom.models.training import train_breakdown_risk, train_cycle_time
from shiftloom.plans.durations import MeanRunTimeEstimator, RunTimeEstimator
from shiftloom.plans.inputs import PlanInputs
from shiftloom.plans.status_board import StatusBoard
from shiftloom.queries.catalog import QUERIES
from shiftloom.rules import HORIZON_MINUTES, ORDER_CAP, PlanLimits
from shiftloom.session import build_session
from shiftloom.sources.feeds import FEEDS, MACHINE, SCHEDULE, WORKORDER, SchemaIds
from shiftloom.sources.kafka import Kafka
from shiftloom.sources.tables import HistorySource, MessageSource, InputTables
from shiftloom.storage import maintenance
from shiftloom.storage.folders import Folder
from shiftloom.storage.history import HistoryStore
from shiftloom.storage.intermediate import materialize
from shiftloom.streaming import machine_events, order_events, triggers
from shiftloom.streaming.current_state import CurrentState, LivePlant
from shiftloom.streaming.ingest import ingest, start_ingest
from shiftloom.streaming.planner import DisruptionPlanner, WallClockPlanner
from shiftloom.streaming.runtime import await_all

Command = Callable[[SparkSession, Namespace], DataFrame]

_FEEDS = {feed.name: feed for feed in FEEDS}
_TRAINERS = {
    "cycle-time": train_cycle_time,
    "breakdown-risk": train_breakdown_risk,
    "site-cycle-time": train_site_models,
}
_PLANNERS = {"messages": DisruptionPlanner, "wall": WallClockPlanner}
_ENTITY_STATES = {entity.name: entity for entity in (MACHINES, ORDERS, OPERATORS)}
_MESSAGE_STREAM_JOBS = {
    "disruptions": triggers.DisruptionLog,
    "triggers": triggers.TriggerThrottle,
    "unique-machine-events": machine_events.MachineEventDeduplicator,
    "tardiness-trend": order_events.LiveTardinessTrend,
}
_HISTORY_STREAM_JOBS = {
    "runs": machine_events.LiveRuns,
    "breakdown-windows": machine_events.BreakdownWindows,
    "order-counts": order_events.LiveOrderCounts,
    "escalation-confirmations": order_events.EscalationConfirmations,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, then print the first rows of its result or write all of it to ``--out``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shiftloom").setLevel(logging.INFO)
    spark = spark or build_session()
    if getattr(args, "every", None):
        _stop_streams_on_signal(spark)
    result = args.command(spark, args)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Stop streaming queries gracefully on SIGINT or SIGTERM, so the job still returns a result."""

    def stop_streams() -> None:
        # Keep polling: a job that was still catching up will start its live query afterwards.
        while True:
            for query in spark.streams.active:
                query.stop()
            time.sleep(0.2)

    # Use a new thread: the interrupted one is inside a Spark call and cannot make another.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signum, lambda *_: Thread(target=stop_streams, daemon=True).start()
        )


def _run_pipeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the feeds, train both models, plan every site and publish the plans in one run."""
    return run_pipeline(
        _get_message_source(spark, args), _get_deployment(spark, args), _limits(args)
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw feeds into the history store."""
    store = _get_deployment(spark, args).store(reset=args.reset)
    ingest(
        _get_message_source(spark, args),
        store,
        [_FEEDS[name] for name in args.feeds],
        args.every,
    )
    return maintenance.describe_store(store)


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy existing history tables into the store."""
    store = _get_deployment(spark, args).store()
    maintenance.import_histories(store, InputTables(spark, args.tables))
    return maintenance.describe_store(store)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a replayed feed into the store, inserting only the missing events."""
    feed = _FEEDS[args.feed].with_schema_ids(_parse_schema_ids(args))
    store = _get_deployment(spark, args).store()
    return maintenance.merge_replay(
        store, feed, InputTables(spark, args.tables).messages(feed)
    )


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the retention period to the store."""
    store = _open_existing_store(spark, args)
    return maintenance.apply_retention(
        store, maintenance.get_latest_event_time(store), args.days
    )


def _maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expire old rows, compact each day's loads, and summarize the remaining files."""
    return maintenance.run_maintenance(_open_existing_store(spark, args), args.days)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders that the store no longer reads, so an administrator can delete them."""
    paths = maintenance.list_unused_folders(_open_existing_store(spark, args))
    return spark.createDataFrame(zip(paths), "path STRING")


def _reprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode the quarantined messages again, and store those that are now valid."""
    return maintenance.reprocess_quarantine(
        _open_existing_store(spark, args), _parse_schema_ids(args)
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate, log and save a model."""
    registry = _get_deployment(spark, args).models
    runs = materialize(get_completed_runs(_get_histories(spark, args).history(MACHINE)))
    _TRAINERS[args.model](runs, registry)
    return registry.training_runs().orderBy("trained_at", ascending=False)


def _solve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Plan every site from its history."""
    plans = _get_deployment(spark, args).plans
    plant = PlantHistory.of(_get_histories(spark, args))
    plans.solve(PlanInputs.of(plant, _run_times(spark, args)), _limits(args))
    plans.outcomes().show(args.show, truncate=False)
    return plans.orders()


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Re-plan sites as disruptions arrive, publish the plans and load them into history."""
    deployment = _get_deployment(spark, args)
    source = _get_message_source(spark, args)
    name = f"planner-{args.clock}"
    planner = _PLANNERS[args.clock](
        deployment.folder / name,
        _get_histories(spark, args),
        _run_times(spark, args),
        args.cooldown,
        _limits(args),
    )
    queries = [planner.start(source, args.every, args.position)]
    if not args.every:
        await_all(queries)
        planner.drain(source, args.position)
    updates = planner.replans.outbox.table.stream()
    queries.append(
        start_ingest(updates, SCHEDULE, deployment.store(), args.every, reader=name)
    )
    if isinstance(source, Kafka):
        queries.append(
            source.relay(
                updates, SCHEDULE, deployment.folder / name / "relay", args.every
            )
        )
    await_all(queries)
    return planner.replans.outcomes.read()


def _stream_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from raw messages."""
    folder = _get_deployment(spark, args).folder / "live" / args.table
    if args.table in _ENTITY_STATES:
        job = CurrentState(
            _ENTITY_STATES[args.table], folder, _get_histories(spark, args)
        )
    else:
        job = _MESSAGE_STREAM_JOBS[args.table](folder)
    await_all([job.start(_get_message_source(spark, args), args.every)])
    return job.read()


def _stream_plant_state(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the machine and order state used by the status command."""
    plant = LivePlant.with_run_times(
        _get_deployment(spark, args).folder / "plant", _get_histories(spark, args)
    )
    await_all([plant.start(_get_message_source(spark, args), args.every)])
    return plant.plan_inputs(plant.run_times()).sites


def _refresh_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Plan every site and refresh the status reports from stored state, without reading history."""
    home = _get_deployment(spark, args).folder
    plant = LivePlant(home / "plant")
    board = StatusBoard(home / "status")
    board.refresh(*plant.snapshot(), plant.run_times(), _limits(args))
    return board.headlines()


def _stream_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from new history rows."""
    job = _HISTORY_STREAM_JOBS[args.table](
        _get_deployment(spark, args).folder / "live" / args.table
    )
    await_all([job.start(_get_histories(spark, args), args.every)])
    return job.read()


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard's five reports."""
    dashboard = Dashboard(_get_deployment(spark, args).folder / "dashboard")
    dashboard.refresh(_get_histories(spark, args))
    while args.pause is not None:
        time.sleep(args.pause)
        dashboard.refresh(_get_histories(spark, args))
    return dashboard.headlines()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    return QUERIES[args.name](spark, args.tables)


def _get_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    return Deployment(Folder(spark, args.home))


def _get_message_source(spark: SparkSession, args: Namespace) -> MessageSource:
    if args.kafka:
        return Kafka(
            spark, args.kafka, dict(args.topic), schema_ids=_parse_schema_ids(args)
        )
    return InputTables(spark, args.messages, _parse_schema_ids(args))


def _parse_schema_ids(args: Namespace) -> SchemaIds:
    schema_ids: dict[str, dict[int, int]] = {}
    for feed_name, new_id, known_id in args.schema_id:
        schema_ids.setdefault(_FEEDS[feed_name].name, {})[int(new_id)] = int(known_id)
    return schema_ids


def _open_existing_store(spark: SparkSession, args: Namespace) -> HistoryStore:
    return HistoryStore.existing(_get_deployment(spark, args).store_folder)


def _get_histories(spark: SparkSession, args: Namespace) -> HistorySource:
    return (
        InputTables(spark, args.history)
        if args.history
        else _get_deployment(spark, args).store()
    )


def _limits(args: Namespace) -> PlanLimits:
    return PlanLimits(args.horizon, args.order_cap)


def _run_times(spark: SparkSession, args: Namespace) -> RunTimeEstimator:
    if args.run_times == "mean":
        return MeanRunTimeEstimator.of(_get_histories(spark, args).history(MACHINE))
    model = _get_deployment(spark, args).models.load(CYCLE_TIME)
    if isinstance(model, UntrainedModel):
        raise SystemExit("train the cycle-time model first, or pass --run-times mean")
    return model


def _add_home_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--home", required=True, help="shared folder for store, models and plans"
    )


def _add_message_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--messages", metavar="DIR", help="folder of message tables"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--topic", nargs=2, action="append", default=[], metavar=("FEED", "TOPIC")
    )
    _add_schema_id_option(parser)


def _add_schema_id_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema-id",
        nargs=3,
        action="append",
        default=[],
        metavar=("FEED", "ID", "KNOWN_ID"),
        help="read the feed's messages with this registry id like those with the known one",
    )


def _add_history_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history", metavar="DIR", help="history tables to use for the store's"
    )


def _add_tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", metavar="DIR", required=True, help="folder of input tables"
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 seconds'"
    )


def _add_limit_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--horizon", type=int, default=HORIZON_MINUTES, help="minutes to plan"
    )
    parser.add_argument(
        "--order-cap", type=int, default=ORDER_CAP, help="orders per plan"
    )


def _add_planning_options(parser: ArgumentParser) -> None:
    _add_history_option(parser)
    _add_limit_options(parser)
    parser.add_argument("--run-times", choices=["model", "mean"], default="model")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shiftloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_fns: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for add_option in option_fns:
            add_option(command)
        command.add_argument(
            "--out", metavar="DIR", help="write the result to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return command

    add_command(
        "commission",
        _run_pipeline,
        _add_home_option,
        _add_message_options,
        _add_limit_options,
    )

    command = add_command(
        "ingest", _ingest, _add_home_option, _add_message_options, _add_interval_option
    )
    command.add_argument("--feeds", nargs="+", choices=_FEEDS, default=list(_FEEDS))
    command.add_argument(
        "--reset", action="store_true", help="start again from an empty store"
    )

    add_command("import", _import, _add_home_option, _add_tables_option)

    command = add_command(
        "merge", _merge, _add_home_option, _add_tables_option, _add_schema_id_option
    )
    command.add_argument("feed", choices=[MACHINE.name, WORKORDER.name])

    for command in (
        add_command("expire", _expire, _add_home_option),
        add_command("maintain", _maintain, _add_home_option),
    ):
        command.add_argument("--days", type=int, default=maintenance.RETENTION_DAYS)

    add_command("unused", _list_unused_folders, _add_home_option)
    add_command("reprocess", _reprocess, _add_home_option, _add_schema_id_option)

    command = add_command("train", _train, _add_home_option, _add_history_option)
    command.add_argument("model", choices=_TRAINERS)

    add_command("solve", _solve, _add_home_option, _add_planning_options)

    command = add_command(
        "plan",
        _plan,
        _add_home_option,
        _add_message_options,
        _add_planning_options,
        _add_interval_option,
    )
    command.add_argument("--clock", choices=_PLANNERS, default="messages")
    command.add_argument("--position", choices=["earliest", "latest"], default="latest")
    command.add_argument(
        "--cooldown", type=int, default=COOLDOWN_SECONDS, metavar="SECONDS"
    )

    streaming_options = (_add_home_option, _add_history_option, _add_interval_option)
    command = add_command(
        "follow-feeds", _stream_feeds, *streaming_options, _add_message_options
    )
    command.add_argument("table", choices=[*_ENTITY_STATES, *_MESSAGE_STREAM_JOBS])

    command = add_command("follow-history", _stream_history, *streaming_options)
    command.add_argument("table", choices=_HISTORY_STREAM_JOBS)

    add_command(
        "follow-plant", _stream_plant_state, *streaming_options, _add_message_options
    )
    add_command("status", _refresh_status, _add_home_option, _add_limit_options)

    command = add_command(
        "dashboard", _refresh_dashboard, _add_home_option, _add_history_option
    )
    command.add_argument(
        "--pause", type=float, metavar="SECONDS", help="repeat after this pause"
    )

    command = add_command("query", _run_query, _add_tables_option)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    return parser
