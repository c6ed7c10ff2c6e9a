"""Arithmetic on prices that may be missing, infinite, zero or negative."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Values whose range is within this floating-point tolerance are treated as constant.
EPSILON = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_valid_price(value: Column) -> Column:
    """Check whether ``value`` is a tradable price (finite and positive). Never returns null."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def simple_return(close: Column, previous_close: Column) -> Column:
    """Return the fractional change from ``previous_close``, or null if that price is zero."""
    return try_divide(close, previous_close) - 1


def exceeds(value: Column, other: Column, tolerance: float) -> Column:
    """Check whether ``value`` exceeds ``other`` by more than the relative ``tolerance``."""
    return (value > other) & (value - other > tolerance * F.abs(other))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def varies(value: Column) -> Column:
    """Return an aggregate that checks whether a group's values differ by more than ``EPSILON``."""
    return F.max(value) - F.min(value) > EPSILON
