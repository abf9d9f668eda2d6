"""UTC date and time helpers. Arithmetic uses epoch values, so it is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Durations in milliseconds, the unit of candle timestamps.
MINUTE_MS = 1000 * MINUTE
HOUR_MS = 1000 * HOUR

# The years 1900 to 9999 in epoch milliseconds.
_CALENDAR_RANGE_MS = (-2_208_988_800_000, 253_402_300_799_999)

_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_poll_timestamp(text: Column) -> Column:
    """Parse a poll timestamp, which always includes an offset. Spark parses ``Z`` twice as fast as ``+00:00``."""
    return replace(text, lit("+00:00"), lit("Z")).try_cast("timestamp")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    with_offset = when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_OFFSET}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_ISO_DATE_TIME}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for invalid dates and other formats."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return try_subtract(value, pmod(value, lit(step)))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an exact number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null on overflow (about 290,000 years from the epoch)."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def partition_date(millis: Column) -> Column:
    """Return the UTC partition date. Out-of-range times are clamped, so use this only for partitioning."""
    min_millis, max_millis = _CALENDAR_RANGE_MS
    clamped = (
        when(millis < min_millis, min_millis)
        .when(millis > max_millis, max_millis)
        .otherwise(millis)
    )
    return utc_date(from_epoch_millis(clamped))
