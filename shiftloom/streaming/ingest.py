"""Ingest raw feeds into the history store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import FEEDS, Feed
from shiftloom.sources.messages import filter_accepted, decode, filter_rejected
from shiftloom.sources.tables import MessageSource
from shiftloom.storage.history import HistoryStore
from shiftloom.storage.layouts import format_sequence_name
from shiftloom.streaming.runtime import await_all, cached, start_query


def start_ingest(
    messages: DataFrame,
    feed: Feed,
    store: HistoryStore,
    every: str | None = None,
    reader: str | None = None,
) -> StreamingQuery:
    """Start a query that appends valid messages to the feed's history and quarantines the rest.

    Late and duplicate events are retained. ``reader`` names the checkpoint, so that a feed can be
    ingested from multiple sources.
    """
    reader = reader or feed.name

    @cached
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = format_sequence_name(reader, batch_id)
        writes = [
            partial(store.append, feed, filter_accepted(batch), load_id),
            partial(store.quarantine.append, filter_rejected(batch), load_id),
        ]
        run_concurrently(batch.sparkSession, writes)

    return start_query(
        decode(messages, feed), write_batch, store.read_position(reader), every
    )


def ingest(
    source: MessageSource,
    store: HistoryStore,
    feeds: Iterable[Feed] = FEEDS,
    every: str | None = None,
) -> None:
    """Ingest feeds concurrently until they are caught up, or indefinitely if ``every`` is set."""
    feeds = [feed.with_schema_ids(source.schema_ids) for feed in feeds]
    await_all(
        start_ingest(source.message_stream(feed), feed, store, every) for feed in feeds
    )
