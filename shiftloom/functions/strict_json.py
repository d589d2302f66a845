"""Strict parsing of payloads that must contain exactly one UTF-8 JSON object."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches parsed values that may contain a number the parser has reformatted.
_MAYBE_REFORMATTED_NUMBER = r'^(?:[\[{]|"?-?(?:\d+\.\d|0$|Infinity))'


def parse_json_objects(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse ``payload``, adding the top-level ``fields`` (name to SQL type) and ``is_readable``.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array, followed by a sentinel holding the payload's hash. The sentinel is parsed
    as the second element only if the payload is exactly one complete object.

    A non-string value in a string field is returned as JSON text, preserving number formatting.
    """
    payload_hash = "string(xxhash64(payload))"
    text = "try_validate_utf8(string(payload))"
    envelope = F.expr(
        f"""concat('{{"_items":[', {text}, ',{{"_seal":"', {payload_hash}, '"}}]}}')"""
    )
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    envelope_schema = f"_items ARRAY<STRUCT<{schema}, _seal STRING>>, _damage STRING"
    record = "get(_parsed._items, 0)"
    sentinel = "get(_parsed._items, 1)"
    is_valid = f"_parsed._damage IS NULL AND {record} IS NOT NULL AND {sentinel}._seal <=> {payload_hash}"
    parsed = messages.withColumn(
        "_parsed", F.from_json(envelope, envelope_schema, _OPTIONS)
    ).selectExpr(
        *messages.columns, f"inline(array({record}))", f"{is_valid} AS is_readable"
    )
    string_fields = [name for name, sql_type in fields.items() if sql_type == "STRING"]
    return parsed.withColumns(
        {name: _extract_raw_field(name) for name in string_fields}
    )


def _extract_raw_field(name: str) -> Column:
    """Restore a field's original number formatting, since the parser turns ``1.10`` into ``1.1``.
    The rare values that may be affected are re-parsed with numbers quoted between markers.
    """
    marker = "concat('#', hex(xxhash64(payload)), '#')"
    replacement = f"""concat('$1"', {marker}, '$2', {marker}, '"')"""
    marked_json = F.expr(
        f"regexp_replace(string(payload), r'{_NEXT_NUMBER}', {replacement})"
    )
    value = F.from_json(marked_json, f"{name} STRING")[name]
    raw_value = F.regexp_replace(
        value, F.expr(f"""concat('"?', {marker}, '"?')"""), F.lit("")
    )
    needs_reparse = F.col("is_readable") & F.col(name).rlike(_MAYBE_REFORMATTED_NUMBER)
    return F.when(needs_reparse, raw_value).otherwise(F.col(name))


def variant_to_double(variant: str) -> Column:
    """Cast a JSON number to a double; return null for anything else, including numeric strings."""
    return F.expr(f"""IF(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)',
               try_cast({variant} AS DOUBLE), NULL)""")


def is_missing_or_null(variant: str) -> Column:
    """Return whether a key is missing or its value is JSON null."""
    return F.expr(f"{variant} IS NULL OR is_variant_null({variant})")
