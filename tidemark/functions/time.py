"""Time conversions between epoch numbers, timestamps and durations."""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Duration = Union[int, float, dt.timedelta]

MICROS = 1_000_000


def micros(d: Duration) -> int:
    """A duration (seconds as a number, or a timedelta) in whole microseconds."""
    if isinstance(d, dt.timedelta):
        return (d.days * 86400 + d.seconds) * MICROS + d.microseconds
    return int(round(d * MICROS))


def seconds_to_ts(c) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(_col(c))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a UTC timestamp, millisecond precision kept."""
    return F.timestamp_millis(_col(c))


def ts_micros(c) -> Column:
    return F.unix_micros(_col(c))


def micros_to_ts(c) -> Column:
    return F.timestamp_micros(_col(c))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (86400 * MICROS)).cast("int"))


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp in UTC (the library pins the session zone to UTC)."""
    return F.date_format(_col(ts), pattern)


def floor_to(c: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``c`` (works for negatives)."""
    return c - F.pmod(c, F.lit(step))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
