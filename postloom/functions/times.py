"""UTC hour and day helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = date(1970, 1, 1)
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"^(.{16})(?=[Z+-])"


def period_index(timestamp: Column | str, length_us: int) -> Column:
    """Return the index of the ``length_us``-microsecond period containing the timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(length_us)), F.lit(length_us)
    )


def period_start(index: Column, length_us: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index.cast("bigint") * length_us)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return period_start(period_index(timestamp, HOUR_US), HOUR_US)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_US).cast("int"))


def is_on_day(timestamp: str, day: date) -> Column:
    """Return true for timestamps on ``day``, using a range predicate so that Parquet can skip row groups."""
    start_us = (day - _EPOCH).days * DAY_US
    return within(timestamp, start_us, start_us + DAY_US)


def within(timestamp: str, start_us: int, end_us: int) -> Column:
    """Return true for timestamps from ``start_us`` (inclusive) to ``end_us`` (exclusive)."""
    value = F.col(timestamp)
    return (value >= F.timestamp_micros(F.lit(start_us))) & (
        value < F.timestamp_micros(F.lit(end_us))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset. Return null for any other input."""
    with_seconds = F.regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
