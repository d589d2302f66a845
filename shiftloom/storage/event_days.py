"""Event storage for live tables, partitioned to limit the data each micro-batch rescans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.sources.feeds import Feed
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, format_sequence_name

_NUM_BUCKETS = 256


class DailyEventStore:
    """Events partitioned by date and sorted within partitions by entity key hash bucket.

    A late-arriving row requires rereading only its own date, not all later ones. Within a
    partition, Parquet statistics allow skipping the buckets that a batch does not affect.
    """

    def __init__(self, folder: Folder, schema: str, feed: Feed) -> None:
        self._table = AppendTable(
            folder, f"{schema}, bucket INT, event_date DATE", ("event_date",)
        )
        self._entity = ["site_id", feed.key]

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a micro-batch of events and return its stored rows."""
        with_date = events.withColumn("event_date", F.expr("date(event_time)"))
        bucketed = with_date.withColumn("bucket", self._bucket).hint(
            "rebalance", "event_date"
        )
        sorted_events = bucketed.sortWithinPartitions("event_date", "bucket")
        load_name = format_sequence_name("batch", batch_id)
        self._table.append(sorted_events, load_name)
        return self._table.read(load_name).drop("bucket")

    def around(
        self, lookup_keys: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Read a superset of the events matching ``lookup_keys`` on entity and ``event_date``.

        If ``before_batch`` is set, read only events written by earlier batches.
        """
        dates, buckets = lookup_keys.select(
            *map(F.collect_set, ("event_date", self._bucket))
        ).first()
        pruning_filter = F.col("event_date").isin(dates) & F.col("bucket").isin(buckets)
        if before_batch is None:
            stored = self._table.read()
        else:
            cutoff_load = format_sequence_name("batch", before_batch)
            stored = self._table.read_loads(
                load for load in self._table.loads() if load < cutoff_load
            )
        return stored.filter(pruning_filter).drop("bucket")

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._entity), F.lit(_NUM_BUCKETS))
