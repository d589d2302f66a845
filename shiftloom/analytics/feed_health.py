"""Feed health metrics: ingestion lag, out-of-order events and schema version usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions import avro
from shiftloom.functions.times import seconds_between
from shiftloom.operators.combine import union_by_name
from shiftloom.operators.ordered import with_running_max
from shiftloom.sources.feeds import Feed


def build_lag_report(histories: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report ingestion lag and out-of-order event counts per feed and ingestion date.

    An event is out of order if a later event for the same entity arrived before it.
    """
    events = union_by_name(
        history.selectExpr(
            f"'{feed.name}' AS feed",
            "site_id",
            f"{feed.key} AS entity_id",
            "seq",
            f"{feed.time} AS event_time",
            "ingested_at",
        )
        for feed, history in histories.items()
    )
    return (
        with_running_max(
            events, ["site_id", "entity_id", "feed"], ["seq"], newest="event_time"
        )
        .withColumn("lag", seconds_between("event_time", "ingested_at"))
        .groupBy("feed", F.expr("date(ingested_at) AS ingest_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(lag) AS total_lag_seconds"),
            F.expr("max(lag) AS max_lag_seconds"),
            F.expr("count_if(lag < 0) AS future_rows"),
            F.expr("count_if(newest > event_time) AS out_of_order_rows"),
        )
    )


def summarize_schema_usage(messages_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize Avro schema ID usage per feed and site. Unframed payloads count as ID -1."""
    frames = union_by_name(
        messages.select(
            F.lit(feed.name).alias("feed"),
            "site_id",
            "received_at",
            avro.extract_schema_id("payload").alias("frame_id"),
            F.expr(f"length(payload) - {avro.HEADER_BYTES} AS body_size"),
        )
        for feed, messages in messages_by_feed.items()
    )
    return frames.groupBy(
        "feed", "site_id", F.expr("coalesce(frame_id, -1) AS schema_id")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("sum(IF(frame_id IS NULL, 0, body_size)) AS body_bytes"),
        F.expr("min(received_at) AS first_received_at"),
        F.expr("max(received_at) AS last_received_at"),
    )
