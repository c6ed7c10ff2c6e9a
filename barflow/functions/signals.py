"""Trading rules as column expressions over precomputed features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from barflow.functions.prices import exceeds
from barflow.functions.words import equals_keyword

# Differences within these relative tolerances are floating-point noise and count as ties. Without
# the first, a constant price of 0.1 would trigger a signal: its 20-bar mean is 0.10000000000000002.
AVERAGE_TOLERANCE = 1e-12
THRESHOLD_TOLERANCE = 1e-9


def threshold_signal(returns: Column, threshold: Column) -> Column:
    """Return ``buy`` above ``threshold``, ``sell`` below ``-threshold``, otherwise ``hold``."""
    return (
        when(exceeds(returns, threshold, THRESHOLD_TOLERANCE), "buy")
        .when(exceeds(-returns, threshold, THRESHOLD_TOLERANCE), "sell")
        .otherwise("hold")
    )


def realised_direction(returns: Column) -> Column:
    """Map positive returns to ``buy``, negative returns to ``sell`` and the rest to ``hold``."""
    return when(returns > 0, "buy").when(returns < 0, "sell").otherwise("hold")


def regime(short_average: Column, long_average: Column) -> Column:
    """Return 1 if the short average is above the long one, -1 if below, and 0 on a tie or null."""
    return (
        when(exceeds(short_average, long_average, AVERAGE_TOLERANCE), 1)
        .when(exceeds(long_average, short_average, AVERAGE_TOLERANCE), -1)
        .otherwise(0)
    )


def regime_signal(current: Column, previous: Column) -> Column:
    """Return ``buy`` on entering regime 1, ``sell`` on entering regime -1, otherwise null."""
    return when(
        current != previous, when(current == 1, "buy").when(current == -1, "sell")
    )


def signal_to_position(signal: Column) -> Column:
    """Map ``buy`` to true and ``sell`` to false, ignoring case. Anything else is null (hold)."""
    return when(equals_keyword(signal, "buy"), True).when(
        equals_keyword(signal, "sell"), False
    )
