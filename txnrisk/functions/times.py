"""Timestamp arithmetic. All values are TIMESTAMP_NTZ in UTC, regardless of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone
and shift timestamps that fall into a daylight-saving gap, so they are avoided here.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Exceeds the span from year 0 to the Unix epoch, so adding it makes any parsed timestamp positive.
BEFORE_ALL_DATES_SECONDS = 800_000 * DAY

_DATE = r"\d{4}-\d\d-\d\d"
_ISO_UTC_PATTERN = rf"^{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?Z?)?)?\z"
_ISO_OFFSET_PATTERN = (
    rf"^{_DATE}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_LOG_TIME_PATTERN = rf"^{_DATE} \d\d:\d\d:\d\d,\d{{3}}\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` whole seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or date-time and convert it to UTC; return null for other input.

    The patterns reject ambiguous input that a plain cast would accept, such as a number read as a
    year or a time of day assigned today's date.
    """
    with_seconds = regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_UTC_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ISO_OFFSET_PATTERN), to_utc_ntz(with_seconds.try_cast("timestamp"))
    )


def parse_log_time(text: Column) -> Column:
    """Parse a Python logging timestamp, such as ``2025-02-03 08:00:01,250``; null if invalid."""
    return when(
        text.rlike(_LOG_TIME_PATTERN),
        translate(text, ",", ".").try_cast("timestamp_ntz"),
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even before 1970."""
    shifted_interval = timestamp - _epoch() + seconds(BEFORE_ALL_DATES_SECONDS)
    return shifted_interval.cast("bigint") - BEFORE_ALL_DATES_SECONDS


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(19, 6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def from_epoch_seconds(unix_seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of ``epoch_seconds``."""
    return timestamp_add("SECOND", unix_seconds, _epoch())


def floor_time(timestamp: Column, window_seconds: int | Column) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of ``window_seconds``."""
    return from_epoch_seconds(
        floor(epoch_seconds(timestamp) / window_seconds) * window_seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")
