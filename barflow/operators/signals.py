"""Trading signals from moving average crossovers, a volatility threshold or a fixed schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lag, lit, when

from barflow.functions.sentiment import LABELS, label_to_action, scheduled_label
from barflow.functions.signals import (
    realised_direction,
    regime,
    regime_signal,
    threshold_signal,
)
from barflow.operators import running
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW, moving_average_steps
from barflow.operators.scans import Steps, with_prefix_scan
from barflow.operators.series import Series

_EMA_COLUMNS = ("short_ema", "long_ema")


def with_crossover_signals(
    series: Series, short: int = SHORT_WINDOW, long: int = LONG_WINDOW
) -> Series:
    """Add ``short_ma``, ``long_ma``, their ``regime``, ``previous_regime`` and ``signal``.

    The regime is 0 during warm-up and on ties. As a result, the first bar with unequal averages
    emits a signal without an actual crossover, and the regime sequence 1, 0, 1 emits two buys.
    """
    regimes = series.look_back(
        max(short, long),
        *moving_average_steps(short_ma=short, long_ma=long),
        lambda _: {"regime": regime(col("short_ma"), col("long_ma"))},
        lambda window: {"previous_regime": lag("regime", 1, 0).over(window)},
    )
    return regimes.with_columns(
        signal=regime_signal(col("regime"), col("previous_regime"))
    )


def signal_events(signals: Series) -> Series:
    """Return the rows whose ``signal`` is buy or sell."""
    return signals.where(col("signal").isin("buy", "sell"))


def with_threshold_signals(features: Series) -> Series:
    """Add ``signal``, from the current bar's features, and ``actual``, its realised direction.

    The rule compares a return with a standard deviation in price units, so it depends on the price
    level.
    """
    return features.with_columns(
        signal=threshold_signal(col("returns"), col("rolling_std")),
        actual=realised_direction(col("returns")),
    )


def lag_signal(signals: Series) -> Series:
    """Lag ``signal`` by one bar so that it can be traded on. The first bar gets an empty string."""
    return signals.look_back(
        1, lambda window: {"signal": lag("signal", 1, "").over(window)}
    )


def with_periodic_schedule(series: Series, labels: Sequence[str] = LABELS) -> Series:
    """Add a zero-based ``step``, a ``sentiment`` cycling through ``labels``, and its ``action``."""
    return (
        series.running(step=running.count())
        .with_columns(step=col("step") - 1)
        .with_columns(sentiment=scheduled_label(col("step"), labels))
        .with_columns(action=label_to_action(col("sentiment")))
    )


def with_ema_crossover_signals(
    bars: Series, short: int = SHORT_WINDOW, long: int = LONG_WINDOW
) -> Series:
    """Add ``short_ema`` and ``long_ema`` over the full history, and their crossover ``signal``.

    An EMA of span ``n`` is seeded with the first close and uses a smoothing factor of
    ``2 / (n + 1)``. No signal is emitted until both warm-up periods are complete.
    """
    close, prefix = col("close"), col("_earlier")
    step = {"n_bars": lit(1), "first_close": close}
    previous_emas = {}
    current_emas = {}
    for name, span in zip(_EMA_COLUMNS, (short, long)):
        alpha = 2 / (span + 1)
        step |= {f"{name}_kept": lit(1 - alpha), f"{name}_added": alpha * close}
        prefix_ema = (
            prefix[f"{name}_kept"] * prefix["first_close"] + prefix[f"{name}_added"]
        )
        previous_emas[name] = coalesce(prefix_ema, close)
        current_emas[name] = previous_emas[name] + alpha * (close - previous_emas[name])

    def compute_regime(emas: dict[str, Column], n_bars: Column) -> Column:
        return when(n_bars >= max(short, long), regime(*emas.values())).otherwise(0)

    n_previous_bars = coalesce(prefix["n_bars"], lit(0))
    return (
        with_prefix_scan(bars, "_earlier", step, _compose_ema_steps)
        .with_columns(
            **current_emas,
            regime=compute_regime(current_emas, n_previous_bars + 1),
            previous_regime=compute_regime(previous_emas, n_previous_bars),
        )
        .with_columns(signal=regime_signal(col("regime"), col("previous_regime")))
        .drop("_earlier")
    )


def _compose_ema_steps(earlier: Steps, later: Steps) -> Steps:
    """Compose the EMA updates of two adjacent ranges, each an affine map ``kept * x + added``."""
    composed = {
        "n_bars": earlier["n_bars"] + later["n_bars"],
        "first_close": earlier["first_close"],
    }
    for name in _EMA_COLUMNS:
        decay_key = f"{name}_kept"
        offset_key = f"{name}_added"
        composed[decay_key] = later[decay_key] * earlier[decay_key]
        composed[offset_key] = (
            later[decay_key] * earlier[offset_key] + later[offset_key]
        )
    return composed
