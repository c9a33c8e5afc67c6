"""Timestamp arithmetic based on the Unix epoch, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
TEN_MINUTES = 600
HOUR = 3600
DAY = 86400


def to_interval_index(timestamp: Column | str, interval_s: Column | int) -> Column:
    """Return the index of the epoch-aligned interval of ``interval_s`` seconds that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / interval_s)


def from_interval_index(index: Column, interval_s: Column | int) -> Column:
    """Return the start timestamp of the interval at ``index``."""
    return timestamp_seconds(index * interval_s)


def floor_time(timestamp: Column | str, interval_s: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval."""
    return from_interval_index(to_interval_index(timestamp, interval_s), interval_s)


def ceil_second(timestamp: Column | str) -> Column:
    """Round ``timestamp`` up to a whole second."""
    return floor_time(
        timestamp_micros(unix_micros(timestamp) + (MICROS_PER_SECOND - 1)), 1
    )


def shifted(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to a whole second first."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(to_interval_index(timestamp, DAY).cast("int"))
