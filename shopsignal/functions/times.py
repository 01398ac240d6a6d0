"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    lit,
    octet_length,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert Unix epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit((to_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def format_event_time(dt: datetime) -> str:
    """Format a datetime in the device timestamp format. The resulting strings sort chronologically."""
    return to_utc(dt).replace(tzinfo=None).isoformat(" ", "seconds")


def parse_event_time(text: Column) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string, returning null for other formats and invalid dates.

    Casting is several times faster than pattern-based parsing but accepts more formats, so the length and
    separators are validated first.
    """
    raw_bytes = text.cast("binary")
    is_well_formed = (
        (octet_length(text) == len(_TIMESTAMP_FORMAT))
        & (text >= "0001")
        & substring(raw_bytes, len(_TIMESTAMP_FORMAT), 1).between(b"0", b"9")
    )
    for position, char in enumerate(_TIMESTAMP_FORMAT, start=1):
        if not char.isalpha():
            is_well_formed &= substring(raw_bytes, position, 1) == char.encode()
    # A timestamp_ntz is treated as UTC when converted to Unix time.
    return when(
        is_well_formed,
        timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz"))),
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_seconds`` that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def decay_weight(timestamp: Column, as_of: datetime, half_life_hours: float) -> Column:
    """Return an exponential decay weight: 1 at or after ``as_of``, halving every ``half_life_hours`` of age."""
    age_seconds = greatest(
        seconds_between(timestamp, timestamp_literal(as_of)), lit(0.0)
    )
    return F.pow(0.5, age_seconds / HOUR_SECONDS / half_life_hours)
