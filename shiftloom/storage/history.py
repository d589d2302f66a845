"""History store: a date-partitioned table per feed, a quarantine table and stream checkpoints."""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import timestamp_literal, utc_now
from shiftloom.sources.feeds import MESSAGE_SCHEMA, Feed
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import VersionedStore
from shiftloom.storage.merging import CompactingTable

_IMPORT_LOAD = "import"
_MAX_RETAINED_RANGES = 16


def get_quarantine_table(folder: Folder) -> CompactingTable:
    """Return the table of rejected messages under a job's folder."""
    return CompactingTable(
        folder / "quarantine", f"feed STRING, {MESSAGE_SCHEMA}, error_kind STRING"
    )


@dataclass(frozen=True)
class HistoryStore:
    """One version of the history store. Within a feed, rows with the same ``seq`` are duplicates."""

    folder: Folder

    @classmethod
    def open(cls, root: Folder, reset: bool = False) -> HistoryStore:
        """Open the store under ``root``, creating it if it does not exist.

        ``reset`` creates an empty version whose feeds are re-read from the earliest message.
        The previous version is deleted if this process created it, and left in place otherwise.
        """
        versions = VersionedStore(root)
        current_version = versions.latest()
        if current_version is None or reset:
            current_version = versions.add(Folder.make)
            versions.prune(keep=1)
        return cls(current_version)

    @classmethod
    def existing(cls, root: Folder) -> HistoryStore:
        """Open the store under ``root``, raising ``FileNotFoundError`` if it does not exist."""
        return cls(VersionedStore(root).require_latest())

    @property
    def quarantine(self) -> CompactingTable:
        """The table of rejected messages from all feeds."""
        return get_quarantine_table(self.folder)

    def table(self, feed: Feed) -> CompactingTable:
        """Return the feed's table, with ``event_date`` and ``msg_id`` (null for imported rows)."""
        schema = f"{feed.history_schema}, msg_id BIGINT, event_date DATE"
        return CompactingTable(
            self.folder / f"{feed.name}_history", schema, ("event_date",)
        )

    def read_position(self, query_name: str) -> Folder:
        """Return the checkpoint folder of a query that ingests a feed into the store."""
        return self.folder / "positions" / query_name

    def history(self, feed: Feed) -> DataFrame:
        """Return the unexpired events of ``feed``, using partition pruning to skip expired days."""
        return self._unexpired(self.table(feed).read(), feed).drop("msg_id")

    def history_by_message(self, feed: Feed) -> DataFrame:
        """Like :meth:`history`, but use ``msg_id`` as ``seq`` unless rows were imported.

        For a single-source feed, this ordering is independent of micro-batch boundaries.
        """
        if self.table(feed).has_load(_IMPORT_LOAD):
            return self.history(feed)
        events = self._unexpired(self.table(feed).read(), feed)
        return events.withColumn("seq", F.col("msg_id")).drop("msg_id")

    def history_stream(self, feed: Feed, consumer_folder: Folder) -> DataFrame:
        """Stream the events of ``feed``, excluding those already expired at stream start."""
        events = self.table(feed).stream_once(
            consumer_folder / "first_start" / feed.name
        )
        return self._unexpired(events, feed).drop("msg_id")

    def import_history(self, feed: Feed, events: DataFrame) -> None:
        """Idempotently import an existing history table, preserving its ``seq`` values."""
        if self.table(feed).has_load(_IMPORT_LOAD):
            return
        min_seq, max_seq = events.selectExpr("min(seq)", "max(seq)").first()
        if min_seq is not None:
            if (
                not self.table(feed)
                .read()
                .filter(F.col("seq").between(min_seq, max_seq))
                .isEmpty()
            ):
                raise ValueError(
                    f"the store has given {feed.name} rows numbers of this history"
                )
            self._reserve(feed, min_seq, max_seq)
        self.table(feed).append(
            partition_by_day(events.select(feed.history_columns), feed), _IMPORT_LOAD
        )

    def append(self, feed: Feed, messages: DataFrame, load_name: str) -> None:
        """Append accepted messages to their date partitions, unless the load was already written.

        ``seq`` is assigned in ``msg_id`` order, above every value already stored for the feed.
        """
        if self.table(feed).has_load(load_name):
            return
        min_id, max_id = messages.selectExpr("min(msg_id)", "max(msg_id)").first()
        if min_id is not None:
            seq = F.col("msg_id") + self._reserve(feed, min_id, max_id)
            events = messages.withColumns({"seq": seq, "ingested_at": utc_now()})
            partitioned_events = partition_by_day(
                events.select(*feed.history_columns, "msg_id"), feed
            )
            self.table(feed).append(partitioned_events, load_name)

    def cutoff(self) -> datetime | None:
        """Return the retention cutoff, or None if retention has never been applied."""
        version = VersionedStore(self.folder / "retention").latest()
        return (
            datetime.fromisoformat(version.read_note()["cutoff"]) if version else None
        )

    def expire_before(self, cutoff: datetime) -> None:
        """Hide all events before ``cutoff`` from readers. The cutoff can only advance."""
        current_cutoff = self.cutoff()
        if current_cutoff is None or cutoff > current_cutoff:
            metadata = {"cutoff": cutoff.isoformat()}
            VersionedStore(self.folder / "retention").add(
                lambda staging: staging.write_note(metadata)
            )

    def _unexpired(self, events: DataFrame, feed: Feed) -> DataFrame:
        cutoff = self.cutoff()
        if cutoff is None:
            return events
        if "event_date" in events.columns:
            events = events.filter(f"event_date >= DATE '{cutoff.date()}'")
        return events.filter(F.col(feed.time) >= timestamp_literal(cutoff))

    def _reserve(self, feed: Feed, min_id: int, max_id: int) -> int:
        """Reserve a ``seq`` range for ``min_id`` to ``max_id``; return the offset to add to each ID."""
        ranges = VersionedStore(self.folder / "ranges" / feed.name)
        claim_id = uuid.uuid4().hex
        while True:
            previous = ranges.latest()
            offset = (
                max(0, previous.read_note()["last_seq"] + 1 - min_id) if previous else 0
            )
            reservation = {"last_seq": max_id + offset, "claim": claim_id}
            version = ranges.after(previous)
            # A concurrent writer may commit this version first; read it back to detect the conflict.
            with suppress(OSError):
                version.write_once(partial(Folder.write_note, note=reservation))
            if version.read_note() == reservation:
                ranges.prune(_MAX_RETAINED_RANGES)
                return offset


def partition_by_day(events: DataFrame, feed: Feed) -> DataFrame:
    """Add ``event_date``, rebalance on it and sort within partitions by entity and time.

    Rebalancing writes a low-volume day to one file and splits a high-volume day across tasks.
    """
    return (
        events.withColumn("event_date", F.expr(f"date({feed.time})"))
        .hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "site_id", feed.key, feed.time, "seq")
    )
