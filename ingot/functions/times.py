"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    rpad,
    timestamp_add,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

_EPOCH = "timestamp_ntz'1970-01-01'"


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    # A cast is much cheaper, but interprets the value in the session time zone.
    epoch_seconds = (timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)")
    is_utc_session = current_timezone().isin("UTC", "Etc/UTC")
    return when(is_utc_session, timestamp_ntz.cast("timestamp")).otherwise(
        timestamp_seconds(epoch_seconds)
    )


def parse_formatted_timestamp(text: Column, time_format: str) -> Column:
    """Parse a UTC timestamp using a Spark datetime pattern with no time zone; null if invalid."""
    return try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, 86_400).cast("int"))


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Count the whole periods of ``period_seconds`` from the Unix epoch to the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def to_iso_string(timestamp: Column | str) -> Column:
    """Format as ISO 8601 with a ``+00:00`` offset, including six-digit microseconds if nonzero."""
    text = to_utc_ntz(timestamp).cast("string")
    padded = when(length(text) > 19, rpad(text, 26, "0")).otherwise(text)
    return concat(translate(padded, " ", "T"), lit("+00:00"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
