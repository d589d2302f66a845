"""Decode raw feed messages into typed events, tagging invalid ones with a rejection reason.

All transformations are narrow, so they support both batch and streaming and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.functions import avro, strict_json
from shiftloom.functions.times import parse_date, parse_time
from shiftloom.sources.feeds import Feed


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages, adding ``feed``, the typed fields and ``error_kind`` (null if valid).

    Errors take precedence in this order: ``empty``, ``bad_frame``, ``unknown_schema``,
    ``bad_body``, ``missing_field``, ``bad_time``. A parseable message keeps its fields even if
    it is rejected; all fields of an unparseable one are null. Avro feeds also get ``schema_id``.
    Only rejected messages keep their ``payload``.
    """
    parse_payloads = _read_avro if feed.avro_versions else _read_json
    parsed, fields, body_error = parse_payloads(messages, feed)
    parsed = parsed.withColumn(feed.time, parse_time(feed.time))
    missing_checks = [
        f"coalesce({feed.key}, '') = ''",
        *(f"{name} IS NULL" for name in feed.required),
    ]
    error_kind = F.coalesce(
        F.expr("IF(coalesce(length(payload), 0) = 0, 'empty', NULL)"),
        body_error,
        F.expr(f"""CASE WHEN {" OR ".join(missing_checks)} THEN 'missing_field'
                     WHEN {feed.time} IS NULL THEN 'bad_time' END"""),
    )
    # The generator blocks predicate pushdown, so each message is decoded only once.
    event = F.inline(F.array(F.struct(*fields, error_kind.alias("error_kind"))))
    decoded = parsed.select(F.lit(feed.name).alias("feed"), *messages.columns, event)
    return decoded.withColumn(
        "payload", F.expr("IF(error_kind IS NULL, NULL, payload)")
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid messages from the output of :func:`decode`."""
    return decoded.filter("error_kind IS NULL").drop("msg_key", "payload", "error_kind")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages from the output of :func:`decode`, with their raw payloads."""
    return decoded.filter("error_kind IS NOT NULL").select(
        "feed", "msg_id", "site_id", "received_at", "msg_key", "payload", "error_kind"
    )


def _read_avro(
    messages: DataFrame, feed: Feed
) -> tuple[DataFrame, list[Column], Column]:
    parsed = avro.decode_records(messages, feed.avro_versions)
    widest_schema = max(feed.avro_versions.values(), key=len)
    if "due_date" in widest_schema:
        parsed = parsed.withColumn("due_date", parse_date("due_date"))
    known_ids = ", ".join(map(str, feed.avro_versions))
    error = F.expr(f"""CASE WHEN schema_id IS NULL THEN 'bad_frame'
                 WHEN schema_id NOT IN ({known_ids}) THEN 'unknown_schema'
                 WHEN NOT is_readable THEN 'bad_body' END""")
    return parsed, [F.col("schema_id"), *map(_null_if_unreadable, widest_schema)], error


def _read_json(
    messages: DataFrame, feed: Feed
) -> tuple[DataFrame, list[Column], Column]:
    numeric_fields = [
        name for name, sql_type in feed.columns.items() if sql_type == "DOUBLE"
    ]
    field_types = {
        name: "VARIANT" if name in numeric_fields else "STRING" for name in feed.columns
    }
    is_well_typed = F.col("is_readable")
    for name in numeric_fields:
        is_well_typed &= (
            strict_json.is_missing_or_null(name)
            | strict_json.variant_to_double(name).isNotNull()
        )
    parsed = strict_json.parse_json_objects(messages, field_types).withColumns(
        {
            "is_well_typed": is_well_typed,
            **{name: strict_json.variant_to_double(name) for name in numeric_fields},
        }
    )
    error = F.expr("IF(is_well_typed, NULL, 'bad_body')")
    return parsed, [_null_if_unreadable(name) for name in feed.columns], error


def _null_if_unreadable(name: str) -> Column:
    return F.expr(f"IF(is_readable, {name}, NULL)").alias(name)
