"""Shared streaming utilities for reading feeds, starting queries and handling micro-batches.

Without a trigger interval, a job processes the available data and stops, which is how backfills
run. With ``every="5 seconds"`` it runs indefinitely. In both modes it resumes from its checkpoint.
All writes are keyed by batch, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftloom.operators.combine import union_by_name
from shiftloom.session import is_local
from shiftloom.sources.feeds import Feed
from shiftloom.sources.messages import decode
from shiftloom.sources.tables import MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import intermediate_scope

StartingPosition = Literal["earliest", "latest"]
BatchHandler = Callable[[DataFrame, int], object]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feeds(
    source: MessageSource,
    feeds: Iterable[Feed],
    folder: Folder,
    position: StartingPosition = "earliest",
    with_ticks: bool = False,
) -> DataFrame:
    """Decode ``feeds`` and union them into one stream for the job that owns ``folder``.

    ``position`` applies only to the job's first start; later runs resume from the checkpoint.
    If ``with_ticks`` is set, every trigger runs a batch, which is empty if no messages arrived.
    """
    if position not in ("earliest", "latest"):
        raise ValueError(
            f"the start position must be 'earliest' or 'latest', not {position!r}"
        )
    skip_backlog = folder / "first_start" if position == "latest" else None
    streams = [
        decode(
            source.message_stream(feed, skip_backlog),
            feed.with_schema_ids(source.schema_ids),
        )
        for feed in feeds
    ]
    if with_ticks:
        ticks = folder.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        # Ticks exist only to trigger a batch, so filter them all out.
        streams.append(ticks.filter("value < 0").select())
    return union_by_name(streams)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late duplicates arrive.

    Each Arrow batch is first deduplicated statelessly to limit skew: the task that owns a hot key
    receives one row per Arrow batch instead of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = indexed.group_by(list(keys)).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def cached(process: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each batch, so that repeated reads do not recompute it."""

    def process_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    return process_cached


def start_query(
    stream: DataFrame,
    process: BatchHandler,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process(batch, batch_id)`` for each micro-batch."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(intermediate_scope()(process)).trigger(
        **trigger
    )
    return writer.start(outputMode="update", checkpointLocation=checkpoint.path)


def start_stateful_query(
    stream: DataFrame,
    process: BatchHandler,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_query`, but for a stateful stream. Each batch contains the updated rows."""

    def evaluate_and_process(batch: DataFrame, batch_id: int) -> None:
        # Force full evaluation: a retried batch must update state even if its output already exists.
        batch.write.format("noop").mode("append").save()
        process(batch, batch_id)

    # A query copies the session config at startup. User-defined settings take precedence.
    conf = stream.sparkSession.conf
    settings = _state_store_settings(stream.sparkSession)
    defaults = {
        name: value for name, value in settings.items() if not conf.get(name, None)
    }
    for name, value in defaults.items():
        conf.set(name, value)
    try:
        return start_query(stream, cached(evaluate_and_process), checkpoint, every)
    finally:
        for name in defaults:
            conf.unset(name)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On failure or interrupt, stop the remaining queries."""
    running: list[StreamingQuery] = []
    try:
        running.extend(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # No watermark is used, so late data is never dropped. Keep the unbounded state on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The state partition count is fixed at first start, so leave room for a cluster to scale out.
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        ),
    }
