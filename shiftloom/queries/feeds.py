"""Queries for feed ingestion, history store maintenance and feed health reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftloom.analytics import feed_health
from shiftloom.operators.combine import union_by_name
from shiftloom.sources.feeds import (
    AVRO_FEEDS,
    FEEDS,
    MACHINE,
    MATERIAL,
    OPERATOR,
    SCHEDULE,
    WORKORDER,
    Feed,
)
from shiftloom.sources.messages import filter_accepted, decode, filter_rejected
from shiftloom.sources.tables import InputTables
from shiftloom.storage import maintenance
from shiftloom.storage.folders import create_job_folder
from shiftloom.storage.history import HistoryStore, get_quarantine_table
from shiftloom.streaming.ingest import ingest
from shiftloom.streaming.replay import Replay

# Maps a second schema registry's IDs to the equivalent known schema IDs, per feed.
SECOND_REGISTRY = {
    "workorder": {70021: 21, 70307: 307},
    "material": {70022: 22},
    "operator": {70023: 23},
    "schedule": {70024: 24},
}


def ingest_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON machine messages into a history table."""
    return _ingest(spark, data_dir, MACHINE)


def ingest_workorder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro work-order messages into a history table."""
    return _ingest(spark, data_dir, WORKORDER)


def ingest_material_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro material events, with their due dates, into a history table."""
    return _ingest(spark, data_dir, MATERIAL)


def ingest_operator_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro operator reports into a history table."""
    return _ingest(spark, data_dir, OPERATOR)


def ingest_schedule_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published schedule messages into the history table used for reporting."""
    return _ingest(spark, data_dir, SCHEDULE)


def rebuild_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from the start of all five feeds and summarize its contents."""
    store = HistoryStore.open(create_job_folder(spark, "store"), reset=True)
    ingest(InputTables(spark, data_dir), store)
    return maintenance.describe_store(store)


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention to a copy of all history tables and report expired rows per day."""
    tables = InputTables(spark, data_dir)
    store = HistoryStore.open(create_job_folder(spark, "store"))
    maintenance.import_histories(store, tables)
    return maintenance.apply_retention(store, maintenance.get_latest_event_time(tables))


def maintain_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and several message batches into a store, then run retention and compaction."""
    tables = InputTables(spark, data_dir)
    store = HistoryStore.open(create_job_folder(spark, "store"))
    maintenance.import_histories(store, tables)
    for source in Replay.of_messages(
        tables, FEEDS, create_job_folder(spark, "replay"), batches=3
    ):
        ingest(source, store)
    return maintenance.run_maintenance(store)


def reprocess_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro feeds, then reprocess messages quarantined for second-registry schema IDs."""
    store = HistoryStore.open(create_job_folder(spark, "store"))
    ingest(InputTables(spark, data_dir), store, AVRO_FEEDS)
    return maintenance.reprocess_quarantine(store, SECOND_REGISTRY)


def dedupe_machine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite machine history, removing duplicates and resends caused by at-least-once delivery."""
    history = InputTables(spark, data_dir).history(MACHINE)
    return maintenance.rewrite_deduplicated(
        history, MACHINE, create_job_folder(spark, "deduped")
    )


def merge_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replayed work-order feed into a copy of history and report each message's outcome."""
    tables = InputTables(spark, data_dir)
    store = HistoryStore.open(create_job_folder(spark, "store"))
    maintenance.import_histories(store, tables, [WORKORDER])
    return maintenance.merge_replay(store, WORKORDER, tables.messages(WORKORDER)).drop(
        "priority"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages from all feeds with their error kind to help debug producers."""
    tables = InputTables(spark, data_dir)
    quarantine = get_quarantine_table(create_job_folder(spark, "rejects"))
    quarantine.append(
        union_by_name(filter_rejected(decode(tables.messages(f), f)) for f in FEEDS),
        "all-feeds",
    )
    return quarantine.read().selectExpr(
        "feed", "msg_id", "site_id", "error_kind", "length(payload) AS payload_bytes"
    )


def align_workorder_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize work-order messages from both schema versions to the newer schema."""
    return filter_accepted(
        decode(InputTables(spark, data_dir).messages(WORKORDER), WORKORDER)
    ).select(
        "msg_id",
        "site_id",
        "schema_id",
        "order_id",
        "status",
        "priority",
        "due_date",
        "event_time",
    )


def schema_version_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Avro schema versions each site uses and when each was first seen."""
    tables = InputTables(spark, data_dir)
    return feed_health.summarize_schema_usage(
        {feed: tables.messages(feed) for feed in AVRO_FEEDS}
    )


def feed_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and out-of-order event counts per feed and day."""
    tables = InputTables(spark, data_dir)
    return feed_health.build_lag_report({feed: tables.history(feed) for feed in FEEDS})


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    store = HistoryStore.open(create_job_folder(spark, "store"))
    ingest(InputTables(spark, data_dir), store, [feed])
    return store.table(feed).read().select("msg_id", "site_id", *feed.columns)
