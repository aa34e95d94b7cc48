"""UTC dates, weeks and durations, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``instant``, from the Unix epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def week_start(instant: Column | str) -> Column:
    """Return the Sunday that starts the UTC week of ``instant``, matching the weekly schedule."""
    day = utc_day(instant)
    return date_sub(day, dayofweek(day) - 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
