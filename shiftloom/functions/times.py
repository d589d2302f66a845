"""Arithmetic and parsing for ``timestamp_ntz`` values interpreted as UTC.

Arguments are column names or SQL expressions. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The ISO 8601 formats that producers may send.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = (
    rf"{_DATE_PATTERN}[T ]{_CLOCK_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_CLOCK_PATTERN})?"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def utc_now() -> Column:
    """Return the current UTC timestamp, truncated to seconds."""
    return from_epoch_micros(f"unix_seconds(current_timestamp()) * {MICROS_PER_SECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(_seconds(start, end))


def elapsed_minutes(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    return F.expr(f"floor({_seconds(start, end)} / 60)")


def count_minute_boundaries(start: str, end: str) -> Column:
    """Count minute boundaries crossed: 00:00:59 to 00:01:01 is 1, and 00:00:01 to 00:00:59 is 0."""
    return F.expr(f"floor(({_seconds(start, end)} + second({start})) / 60)")


def add_minutes(timestamp: str, minutes: str) -> Column:
    """Add a whole number of minutes to ``timestamp``."""
    return F.expr(f"({timestamp}) + ({minutes}) * INTERVAL 1 MINUTE")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(_EPOCH, timestamp)


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = f"CAST(({timestamp}) - {_EPOCH} AS DECIMAL(18, 6))"
    return F.expr(f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)")


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(f"{_EPOCH} + ({micros}) * INTERVAL '0.000001' SECOND")


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-mm-dd`` date; return null for any other format or an invalid date."""
    return F.expr(
        rf"IF({text} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({text} AS DATE), NULL)"
    )


def parse_time(text: str) -> Column:
    """Parse an ISO 8601 timestamp to UTC, truncated to seconds; return null if it is invalid.

    A ``T`` or a space separates date and time. A timestamp without an offset is treated as UTC.
    """
    local_ts = f"try_cast(left({text}, 19) AS TIMESTAMP_NTZ)"
    offset = f"make_dt_interval(0, int(substr({text}, -5, 2)), int(right({text}, 2)))"
    # Return null if applying the offset moves the timestamp outside the years 1 to 9999.
    return F.expr(rf"""CASE WHEN {text} RLIKE r'\A{_TIME_PATTERN}\z' THEN
                 CASE IF(endswith({text}, '+00:00'), 'Z', substr({text}, -6, 1))
                     WHEN '+' THEN IF(year({local_ts} - {offset}) < 1, NULL, {local_ts} - {offset})
                     WHEN '-' THEN IF(year({local_ts} + {offset}) > 9999, NULL, {local_ts} + {offset})
                     ELSE {local_ts}
                 END
             END""")


def format_time(timestamp: str) -> Column:
    """Format a timestamp in the wire format, in whole seconds: ``2025-05-12T21:07:03+00:00``."""
    return F.expr(
        f"concat(replace(left(CAST({timestamp} AS STRING), 19), ' ', 'T'), '+00:00')"
    )


def _seconds(start: str, end: str) -> str:
    return f"CAST(({end}) - ({start}) AS BIGINT)"
