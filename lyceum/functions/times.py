"""Conversions between epoch values, timestamps, UTC dates and strings, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_millis,
    unix_date,
    unix_seconds,
    when,
)

from lyceum.functions.numbers import as_column

# Epoch units, in ticks per second.
SECONDS = 1
MILLIS = 1000

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Start of year 1 and start of year 10000, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def epoch_seconds(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * DAY


def valid_epoch_or_null(ts: Column | str, unit: int) -> Column:
    """Return ``ts`` if it falls within years 1 to 9999, otherwise null."""
    ts = as_column(ts)
    return when(
        ts.between(MIN_EPOCH_SECONDS * unit, MAX_EPOCH_SECONDS_EXCLUSIVE * unit - 1), ts
    )


def epoch_to_timestamp(ts: Column | str, unit: int) -> Column:
    """Convert an epoch value to a timestamp."""
    return timestamp_millis(valid_epoch_or_null(ts, unit) * (MILLIS // unit))


def epoch_to_utc_date(ts: Column | str, unit: int) -> Column:
    """Convert an epoch value to a UTC date."""
    return date_from_unix_date(
        floor(valid_epoch_or_null(ts, unit) / (DAY * unit)).cast("int")
    )


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def date_to_epoch_millis(text: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` string to epoch milliseconds at midnight UTC. Returns null for invalid dates."""
    text = as_column(text)
    parsed_date = when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return unix_date(parsed_date).cast("bigint") * (DAY * MILLIS)
