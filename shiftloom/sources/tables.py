"""Readers for a folder of ``<feed>_history.parquet`` and ``<feed>_messages.parquet`` tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shiftloom.sources.feeds import MESSAGE_SCHEMA, Feed, SchemaIds
from shiftloom.storage.folders import Folder

BATCH_BYTES_SETTING = "spark.shiftloom.batchBytes"
_BATCH_BYTES_PER_CORE = 256 << 20


class HistorySource(Protocol):
    """A source that provides the history table of every feed."""

    def history(self, feed: Feed) -> DataFrame:
        """Return the currently stored events of ``feed``."""

    def history_stream(self, feed: Feed, state_folder: Folder) -> DataFrame:
        """Stream the events of ``feed``, including those appended later.

        The source may persist per-consumer metadata in ``state_folder``.
        """


class MessageSource(Protocol):
    """A streaming source of raw feed messages."""

    schema_ids: SchemaIds

    def message_stream(
        self, feed: Feed, skip_backlog: Folder | None = None
    ) -> DataFrame:
        """Stream ``feed`` from the earliest message, in micro-batches sized for the cluster.

        If ``skip_backlog`` is set, skip messages that existed when the job first started. The
        source may persist its starting offset in that folder.
        """


@dataclass(frozen=True)
class InputTables:
    """The input tables under ``path``; each is one Parquet file or a folder of them.

    Schemas are explicit, so opening a table reads no data.
    """

    spark: SparkSession
    path: str
    schema_ids: SchemaIds = field(default_factory=dict)

    def history(self, feed: Feed) -> DataFrame:
        """Read the currently stored typed events of ``feed``."""
        return self._read(history_table(feed), feed.history_schema)

    def messages(self, feed: Feed) -> DataFrame:
        """Read the raw messages of ``feed``."""
        return self._read(message_table(feed), MESSAGE_SCHEMA)

    def history_stream(self, feed: Feed, state_folder: Folder) -> DataFrame:
        """Stream the events of ``feed``, including files added later."""
        return self._stream(history_table(feed), feed.history_schema)

    def message_stream(
        self, feed: Feed, skip_backlog: Folder | None = None
    ) -> DataFrame:
        """Stream the messages of ``feed``; see :class:`MessageSource`."""
        stream = self._stream(message_table(feed), MESSAGE_SCHEMA)
        if skip_backlog is None:
            return stream
        max_id_df = self.messages(feed).selectExpr("max(msg_id) AS msg_id")
        offset_folder = skip_backlog / feed.name
        offset_folder.write_once(
            lambda staging: staging.write_note(max_id_df.first().asDict())
        )
        last_skipped_id = offset_folder.read_note()["msg_id"]
        return (
            stream
            if last_skipped_id is None
            else stream.filter(f"msg_id > {last_skipped_id}")
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def _stream(self, table: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        default_batch_bytes = (
            self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        )
        batch_bytes = (
            self.spark.conf.get(BATCH_BYTES_SETTING, None) or default_batch_bytes
        )
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{table}}}")


def history_table(feed: Feed) -> str:
    """Return the name of the feed's history table, relative to the table root."""
    return f"{feed.name}_history.parquet"


def message_table(feed: Feed) -> str:
    """Return the name of the feed's message table, relative to the table root."""
    return f"{feed.name}_messages.parquet"
