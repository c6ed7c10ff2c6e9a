"""Arithmetic on ``timestamp_ntz`` columns in UTC.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values using the session time
zone, which shifts them around daylight saving transitions. These helpers use interval arithmetic
instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, trunc

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return call_function("div", end - start, lit(unit))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return elapsed(_epoch(), ts, MICROSECOND)


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + lit(MICROSECOND) * micros


def floor_time(ts: Column, interval: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned ``interval``."""
    if interval <= timedelta(0):
        raise ValueError(f"The interval must be positive, not {interval}.")
    return ts - lit(MICROSECOND) * pmod(epoch_micros(ts), lit(interval // MICROSECOND))


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    return trunc(ts.cast("date"), "week")
