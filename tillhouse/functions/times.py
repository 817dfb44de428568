"""Date and time helpers.

Business timestamps are timezone-naive. ``date_trunc``, ``date_format`` and ``unix_micros`` would
convert them through the session time zone and shift values that fall in a daylight-saving gap,
so these functions use only timezone-independent arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    struct,
    substring_index,
    to_csv,
    trunc,
    unix_date,
    when,
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"A period cannot start on {self.start} and end on {self.end}"
            )

    def covers(self, day: Column) -> Column:
        return day.between(date_literal(self.start), date_literal(self.end))


def date_literal(day: date) -> Column:
    """Build a date literal from its ISO string to avoid JVM calendar and time zone conversions."""
    return lit(day.isoformat()).cast("date")


def format_utc(timestamp: datetime | None = None) -> str:
    """Format a timezone-aware datetime (default: now) as ISO 8601 in UTC with microseconds."""
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        raise ValueError("A clock reading needs a time zone")
    return timestamp.astimezone(timezone.utc).isoformat(timespec="microseconds")


def format_instant(instant: Column) -> Column:
    """Format a timezone-aware timestamp column like ``format_utc``, regardless of the session time zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return when(instant.isNotNull(), to_csv(struct(instant), options))


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, rounding down."""
    return floor(interval.cast("decimal(20,6)")).cast("bigint")


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of width ``minutes`` from the Unix epoch."""
    epoch_hours = unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(
        timestamp
    )
    return floor((epoch_hours * 60 + minute(timestamp)) / minutes)
