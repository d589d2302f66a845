"""Kafka source and sink for feeds. Connecting requires ``spark-sql-kafka`` on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.functions.times import from_epoch_micros
from shiftloom.sources.feeds import Feed, SchemaIds
from shiftloom.storage.folders import Folder

SITE_HEADER = "site_id"

_PARTITION_BITS = 16
_BATCH_MESSAGES_PER_CORE = 2_000_000


@dataclass(frozen=True)
class Kafka:
    """A cluster with one topic per feed, named after the feed unless overridden in ``topics``."""

    spark: SparkSession
    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    default_site_id: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    schema_ids: SchemaIds = field(default_factory=dict)

    def message_stream(
        self, feed: Feed, skip_backlog: Folder | None = None
    ) -> DataFrame:
        """Stream messages from the feed's topic; offsets are tracked in the job's checkpoint."""
        batch_size = (
            self.spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        records = self.spark.readStream.format("kafka").load(
            subscribe=self.topics.get(feed.name, feed.name),
            startingOffsets="earliest" if skip_backlog is None else "latest",
            includeHeaders=True,
            maxOffsetsPerTrigger=batch_size,
            **self._connection,
        )
        return to_messages(records, self.default_site_id)

    def relay(
        self,
        messages: DataFrame,
        feed: Feed,
        checkpoint: Folder,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Write a message stream to the feed's topic with at-least-once delivery."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = to_records(messages).writeStream.trigger(**trigger)
        return writer.start(
            format="kafka",
            topic=self.topics.get(feed.name, feed.name),
            checkpointLocation=checkpoint.path,
            **self._connection,
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_messages(records: DataFrame, default_site_id: int) -> DataFrame:
    """Convert Kafka records to messages. Single-site deployments may omit the site header."""
    site_header_sql = (
        f"get(filter(headers, header -> header.key = '{SITE_HEADER}'), 0).value"
    )
    return records.select(
        F.expr(f"shiftleft(offset, {_PARTITION_BITS}) + partition AS msg_id"),
        F.expr(
            f"coalesce(try_cast(string({site_header_sql}) AS BIGINT), {default_site_id}) AS site_id"
        ),
        from_epoch_micros("unix_micros(timestamp)").alias("received_at"),
        F.expr("string(key) AS msg_key"),
        F.expr("value AS payload"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the site ID in a header."""
    site_header_sql = (
        f"named_struct('key', '{SITE_HEADER}', 'value', binary(string(site_id)))"
    )
    return messages.selectExpr(
        "binary(msg_key) AS key",
        "payload AS value",
        f"array({site_header_sql}) AS headers",
    )
