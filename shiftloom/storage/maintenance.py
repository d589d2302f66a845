"""History store maintenance: imports, retention, compaction, replays and quarantine reprocessing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import timestamp_literal
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import FEEDS, PLANT_FEEDS, Feed, SchemaIds
from shiftloom.sources.messages import filter_accepted, decode, filter_rejected
from shiftloom.sources.tables import HistorySource
from shiftloom.storage.folders import Folder
from shiftloom.storage.history import HistoryStore, partition_by_day
from shiftloom.storage.intermediate import materialize

RETENTION_DAYS = 90

_FEED_DAY = ["feed", "event_date"]


def import_histories(
    store: HistoryStore, source: HistorySource, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Idempotently copy existing history tables into the store without modifying the source."""
    import_tasks = [
        partial(store.import_history, feed, source.history(feed)) for feed in feeds
    ]
    run_concurrently(store.folder.spark, import_tasks)


def describe_store(store: HistoryStore) -> DataFrame:
    """Return the row count, distinct entity count and time range per feed and date."""
    events = _read_all_events(store)
    return events.groupBy("feed", "event_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT site_id, entity_id) AS entities"),
        F.expr("min(event_time) AS first_time"),
        F.expr("max(event_time) AS last_time"),
    )


def get_latest_event_time(history_source: HistorySource) -> datetime | None:
    """Return the latest machine, work-order or material event time across all sites.

    Retention is measured from this time rather than the wall clock, so replayed historical
    events do not expire on arrival.
    """
    event_times = union_by_name(
        history_source.history(feed).select("event_time") for feed in PLANT_FEEDS
    )
    return event_times.selectExpr("max(event_time)").first()[0]


def apply_retention(
    store: HistoryStore, as_of: datetime | None, days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire events more than ``days`` before ``as_of``; return daily kept and dropped counts.

    Each remaining date partition is also compacted into a few sorted files. Replaced and expired
    files are deleted if this process wrote them; :func:`list_unused_folders` lists the rest.
    """
    dropped_counts = _expire_and_compact(store, as_of, days)
    retained_counts = (
        _read_all_events(store).groupBy(_FEED_DAY).agg(F.expr("count(*) AS rows_kept"))
    )
    return retained_counts.join(dropped_counts, _FEED_DAY, "full").fillna(0)


def run_maintenance(store: HistoryStore, days: int = RETENTION_DAYS) -> DataFrame:
    """Like :func:`apply_retention`, but as of the latest event and with daily file statistics."""
    dropped_counts = _expire_and_compact(store, get_latest_event_time(store), days)
    stored_rows = union_by_name(
        store.table(feed)
        .read()
        .selectExpr(
            f"'{feed.name}' AS feed", "event_date", "seq", "_metadata.file_path"
        )
        for feed in FEEDS
    )
    retained_counts = stored_rows.groupBy(_FEED_DAY).agg(
        F.expr("count(*) AS rows_kept"),
        F.expr("count(DISTINCT seq) AS distinct_seqs"),
        F.expr("count(DISTINCT file_path) AS data_files"),
    )
    count_columns = ["rows_kept", "rows_dropped", "distinct_seqs", "data_files"]
    return (
        retained_counts.join(dropped_counts, _FEED_DAY, "full")
        .fillna(0)
        .select(*_FEED_DAY, *count_columns)
    )


def list_unused_folders(store: HistoryStore) -> list[str]:
    """List replaced or expired folders written by earlier processes. The store no longer reads
    them, so they can be deleted once all streaming consumers have caught up."""
    tables = [*map(store.table, FEEDS), store.quarantine]
    return [folder.path for table in tables for folder in table.unused()]


def reprocess_quarantine(store: HistoryStore, schema_ids: SchemaIds) -> DataFrame:
    """Retry decoding quarantined messages and move those that are now valid into history.

    Returns each message's ``first_error`` and either its ``remaining_error`` or the stored
    ``entity_id`` and ``event_time``. Decoded messages are committed together with the new
    quarantine, so the next run completes an interrupted one without writing duplicates.
    """
    spark = store.folder.spark
    quarantine = store.quarantine
    if last_run := quarantine.base_folder():
        _store_recovered(store, last_run)
    parts = quarantine.parts()
    quarantined_messages = quarantine.read_parts(parts).withColumnRenamed(
        "error_kind", "first_error"
    )

    def reprocess_feed(run_folder: Folder, feed: Feed) -> DataFrame:
        messages = quarantined_messages.filter(F.col("feed") == feed.name).drop("feed")
        decoded = decode(messages, feed.with_schema_ids(schema_ids))
        decoded.write.parquet(_reprocessed_path(run_folder, feed))
        return filter_rejected(
            spark.read.schema(decoded.schema).parquet(
                _reprocessed_path(run_folder, feed)
            )
        )

    def write_quarantine(run_folder: Folder) -> None:
        rejected_dfs = run_concurrently(
            spark, [partial(reprocess_feed, run_folder, feed) for feed in FEEDS]
        )
        union_by_name(rejected_dfs).write.parquet(run_folder.path, mode="append")

    return _store_recovered(store, quarantine.replace(parts, write_quarantine))


def deduplicate_events(history: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate status events, keeping the lowest ``seq`` and counting all ``deliveries``."""
    dedup_key = event_dedup_key(feed)
    value_columns = [name for name in feed.history_columns if name not in dedup_key]
    return (
        history.groupBy(dedup_key)
        .agg(
            F.min_by(F.struct(*value_columns), "seq").alias("first"),
            F.expr("count(*) AS deliveries"),
        )
        .select(*dedup_key, "first.*", "deliveries")
        .select(*feed.history_columns, "deliveries")
    )


def rewrite_deduplicated(history: DataFrame, feed: Feed, target: Folder) -> DataFrame:
    """Write :func:`deduplicate_events` output to a new date-partitioned folder and read it back."""
    deduplicated = partition_by_day(deduplicate_events(history, feed), feed)
    deduplicated.write.partitionBy("event_date").parquet(target.path)
    return (
        target.spark.read.schema(deduplicated.schema)
        .parquet(target.path)
        .drop("event_date")
    )


def merge_replay(store: HistoryStore, feed: Feed, messages: DataFrame) -> DataFrame:
    """Insert status events from a replayed feed that are missing from the store.

    Returns the valid messages with an ``action``: ``already_stored``, ``inserted`` for the first
    message of a new event, or ``repeated`` for its duplicates. Invalid messages are quarantined.
    The merge is idempotent for both tables.
    """
    dedup_key = event_dedup_key(feed)
    history = store.history(feed)
    decoded = materialize(decode(messages, feed))
    accepted = filter_accepted(decoded).select("msg_id", "site_id", *feed.columns)
    min_date = accepted.selectExpr(f"date(min({feed.time}))").first()[0]
    existing_keys = (
        history.filter(F.col("event_date") >= F.lit(min_date))
        .select(dedup_key)
        .distinct()
    )
    new_events = accepted.groupBy(dedup_key).agg(F.expr("min(msg_id) AS first_msg_id"))
    new_events = new_events.join(existing_keys, dedup_key, "left_anti")
    action = F.expr("""CASE WHEN first_msg_id IS NULL THEN 'already_stored'
                WHEN first_msg_id = msg_id THEN 'inserted'
                ELSE 'repeated' END AS action""")
    actions = materialize(
        join_lookup(accepted, new_events, dedup_key).select(*accepted.columns, action)
    )

    store.append(
        feed,
        actions.filter("action = 'inserted'"),
        store.table(feed).next_load("merge"),
    )
    quarantine = store.quarantine
    newly_rejected = filter_rejected(decoded).join(
        quarantine.read(), ["feed", "msg_id"], "left_anti"
    )
    quarantine.append(newly_rejected, quarantine.next_load("merge"))
    return actions


def event_dedup_key(feed: Feed) -> list[str]:
    """Return the key columns used to deduplicate machine or work-order events."""
    return ["site_id", feed.key, "status", feed.time]


def _read_all_events(store: HistoryStore) -> DataFrame:
    # Opening a table triggers partition discovery, so open all five concurrently.
    histories = run_concurrently(
        store.folder.spark, (partial(store.history, f) for f in FEEDS)
    )
    return union_by_name(
        history.selectExpr(
            f"'{feed.name}' AS feed",
            "event_date",
            "site_id",
            f"{feed.key} AS entity_id",
            f"{feed.time} AS event_time",
        )
        for feed, history in zip(FEEDS, histories)
    )


def _expire_and_compact(
    store: HistoryStore, as_of: datetime | None, days: int
) -> DataFrame:
    """Expire old events, compact each feed and return ``rows_dropped`` per feed and date."""
    cutoff = datetime.min if as_of is None else as_of - timedelta(days=days)
    expired_events = (
        _read_all_events(store)
        .filter(f"event_date <= DATE '{cutoff.date()}'")
        .filter(F.col("event_time") < timestamp_literal(cutoff))
    )
    dropped_counts = materialize(
        expired_events.groupBy(_FEED_DAY).agg(F.expr("count(*) AS rows_dropped"))
    )
    store.expire_before(cutoff)
    run_concurrently(
        store.folder.spark, (partial(_compact_loads, store, feed) for feed in FEEDS)
    )
    return dropped_counts


def _compact_loads(store: HistoryStore, feed: Feed) -> None:
    """Rewrite only the date partitions that span multiple loads or have partially expired."""
    table, cutoff = store.table(feed), store.cutoff()
    parts = table.parts()
    folders_by_date = defaultdict(list)
    for folder in (folder for part in parts for folder in table.partitions(part)):
        folders_by_date[folder.rpartition("=")[2]].append(folder)
    cutoff_date = str(cutoff.date())
    is_expired = F.col(feed.time) < timestamp_literal(cutoff)
    is_cutoff_applied = (
        table.read_parts(folders_by_date.get(cutoff_date, []))
        .filter(is_expired)
        .isEmpty()
    )

    to_reuse, to_rewrite = [], []
    for date, folders in folders_by_date.items():
        if date >= cutoff_date:
            can_reuse = len(folders) == 1 and (date > cutoff_date or is_cutoff_applied)
            (to_reuse if can_reuse else to_rewrite).extend(folders)
    if len(to_reuse) < sum(map(len, folders_by_date.values())):
        df = partition_by_day(table.read_parts(to_rewrite).filter(~is_expired), feed)
        table.replace(
            parts,
            lambda staging: df.write.partitionBy("event_date").parquet(staging.path),
            to_reuse,
        )


def _reprocessed_path(run_folder: Folder, feed: Feed) -> str:
    return (run_folder / "_retried" / feed.name).path


def _store_recovered(store: HistoryStore, run_folder: Folder) -> DataFrame:
    def append_recovered(feed: Feed) -> DataFrame:
        decoded = run_folder.spark.read.parquet(_reprocessed_path(run_folder, feed))
        store.append(
            feed,
            filter_accepted(decoded),
            f"recovered-{run_folder.name.rpartition('-')[2]}",
        )
        return decoded.selectExpr(
            "feed",
            "msg_id",
            "site_id",
            "first_error",
            "error_kind AS remaining_error",
            f"IF(error_kind IS NULL, {feed.key}, NULL) AS entity_id",
            f"IF(error_kind IS NULL, {feed.time}, NULL) AS event_time",
        )

    return union_by_name(
        run_concurrently(
            run_folder.spark, [partial(append_recovered, feed) for feed in FEEDS]
        )
    )
