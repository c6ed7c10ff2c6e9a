"""Running aggregates that :class:`~barflow.operators.series.Series` can merge across chunks.

All of them ignore nulls and, except for :func:`count`, return null until the first non-null value.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lead, least, lit, struct, when


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over adjacent row ranges can be merged.

    ``aggregate`` must also accept its own partial results. ``merge`` combines the non-null results
    of an earlier and a later range. ``picks`` is "first" or "last" for order-dependent aggregates.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    picks: str | None = None
    includes_own_row: bool = True
    looks_ahead: bool = False

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, includes_own_row=False)

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Return the running aggregate of ``value`` over an ordered ``window``."""
        if self.looks_ahead:
            return lead(value).over(window)
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def total(value: Column) -> RunningAggregate:
    """Return the running sum of ``value``."""
    return RunningAggregate(value, F.sum, operator.add)


def count(condition: Column | None = None) -> RunningAggregate:
    """Return the running count of rows, optionally only those matching ``condition``."""
    return total(lit(1) if condition is None else when(condition, 1).otherwise(0))


def product(value: Column) -> RunningAggregate:
    """Return the running product of ``value``."""
    return RunningAggregate(value, F.product, operator.mul)


def highest(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column) -> RunningAggregate:
    """Return the running minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def first(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` up to the current row."""
    return RunningAggregate(
        value, lambda v: F.first(v, ignorenulls=True), lambda a, _: a, picks="first"
    )


def last(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` up to the current row."""
    return RunningAggregate(
        value, lambda v: F.last(v, ignorenulls=True), lambda _, b: b, picks="last"
    )


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` before the current row."""
    return last(value).before()


def following(*columns: str) -> RunningAggregate:
    """Return the next row's ``columns`` as a struct, or null on the last row."""
    return replace(last(struct(*columns)), picks="first", looks_ahead=True)
