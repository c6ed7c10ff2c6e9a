"""Actions and messages derived from sentiment labels and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, pmod, when

from barflow.functions.words import contains_keyword

# Sentiment labels, from most bullish to most bearish. The baseline schedule cycles in this order.
LABELS = (
    "Strongly Bullish",
    "Slightly Bullish",
    "Neutral",
    "Slightly Bearish",
    "Strongly Bearish",
)

# Prefixes for the two lines of a summary message.
SUMMARY_LABEL_PREFIX = "📊 Simulated Sentiment: "
SUMMARY_ACTION_PREFIX = "→ Suggested action: "


def label_to_action(label: Column) -> Column:
    """Return ``BUY`` if the label contains 'Bullish', else ``SELL`` if 'Bearish', else ``HOLD``."""
    return (
        when(label.contains("Bullish"), "BUY")
        .when(label.contains("Bearish"), "SELL")
        .otherwise("HOLD")
    )


def text_to_action(text: Column) -> Column:
    """Return ``BUY`` if the text contains 'buy', else ``SELL`` if 'sell', else ``HOLD``.

    Matching is case-insensitive.
    """
    return (
        when(contains_keyword(text, "buy"), "BUY")
        .when(contains_keyword(text, "sell"), "SELL")
        .otherwise("HOLD")
    )


def format_label_summary(label: Column) -> Column:
    """Format a label and its action as a two-line message. A null label yields null."""
    return concat(
        lit(SUMMARY_LABEL_PREFIX),
        label,
        lit(f"\n{SUMMARY_ACTION_PREFIX}"),
        label_to_action(label),
    )


def scheduled_label(step: Column, labels: Sequence[str] = LABELS) -> Column:
    """Return the label for the zero-based ``step``, cycling through ``labels``."""
    if not labels:
        raise ValueError("A schedule needs at least one label.")
    return get(lit(list(labels)), pmod(step, lit(len(labels))).cast("int"))
