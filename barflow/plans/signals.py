"""Jobs that derive signals and actions from prices, labels and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions import sentiment
from barflow.functions import signals as rules
from barflow.operators import charts, features, signals
from barflow.operators.bars import BAR_KEY_COLUMNS, price_series, priced_bars
from barflow.operators.features import FEATURE_WINDOW, LONG_WINDOW, SHORT_WINDOW
from barflow.operators.series import Series
from barflow.sources.store import publish
from barflow.sources.tables import read_table, read_ticks


def _load_features(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> Series:
    return features.compute_rolling_features(
        price_series(read_ticks(spark, data_dir)), window
    )


def threshold_signal(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Return the threshold signal and realised price direction for each complete bar."""
    signal_series = signals.with_threshold_signals(
        _load_features(spark, data_dir, window)
    )
    return signal_series.select(
        *BAR_KEY_COLUMNS, "returns", "rolling_std", "signal", "actual"
    )


def lagged_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag the threshold signal by one complete bar to avoid look-ahead bias."""
    signal_series = signals.with_threshold_signals(_load_features(spark, data_dir))
    return signals.lag_signal(signal_series).select(*BAR_KEY_COLUMNS, "close", "signal")


def realised_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar that has a return with its realised direction (the ground-truth signal)."""
    returns = col("returns")
    series = features.with_returns(price_series(read_ticks(spark, data_dir)))
    actual = rules.realised_direction(returns).alias("actual")
    return series.where(returns.isNotNull()).select(*BAR_KEY_COLUMNS, returns, actual)


def crossover_signals(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compute the short and long moving averages, regime and any crossover signal for each bar."""
    crossovers = signals.with_crossover_signals(
        price_series(read_ticks(spark, data_dir)), short, long
    )
    return crossovers.select(
        *BAR_KEY_COLUMNS, "close", "short_ma", "long_ma", "regime", "signal"
    )


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compute each bar's short and long moving averages, which are null during warm-up."""
    return crossover_signals(spark, data_dir, short, long).drop("regime", "signal")


def ma_regime(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Return each bar's regime: short moving average above (1) or below (-1) the long one."""
    return crossover_signals(spark, data_dir, short, long).select(
        *BAR_KEY_COLUMNS, "regime"
    )


def regime_edges(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Return all regime transitions, including those into a tie or gap, which emit no signal."""
    crossovers = signals.with_crossover_signals(
        price_series(read_ticks(spark, data_dir)), short, long
    )
    transitions = crossovers.where(col("regime") != col("previous_regime"))
    return transitions.select(*BAR_KEY_COLUMNS, "previous_regime", "regime", "signal")


def signal_events(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Return the time and price of moving average crossovers over each symbol's complete bars."""
    crossovers = signals.with_crossover_signals(
        _load_features(spark, data_dir), short, long
    )
    return signals.signal_events(crossovers).select(
        *BAR_KEY_COLUMNS, "close", "short_ma", "long_ma", "signal"
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Return the closes of complete bars with buy and sell markers. Writes ``chart``."""
    crossovers = signals.with_crossover_signals(
        _load_features(spark, data_dir), short, long
    )
    return publish(
        crossovers.select(*BAR_KEY_COLUMNS, "close", *charts.signal_markers()),
        "chart",
        output,
    )


def ema_crossover_signals(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compute full-history short and long EMAs and their crossover signals for each priced bar."""
    crossovers = signals.with_ema_crossover_signals(
        priced_bars(read_ticks(spark, data_dir)), short, long
    )
    return crossovers.select(*BAR_KEY_COLUMNS, "short_ema", "long_ema", "signal")


def periodic_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's complete bars using the repeating five-step schedule."""
    schedule = signals.with_periodic_schedule(_load_features(spark, data_dir))
    return schedule.select(*BAR_KEY_COLUMNS, "step", "sentiment", "action")


def sentiment_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sentiment label of each distinct labelled bar to an action."""
    action = sentiment.label_to_action(col("sentiment")).alias("action")
    labels = read_table(spark, data_dir, "labelled_bars", *BAR_KEY_COLUMNS, "sentiment")
    return labels.distinct().select("*", action)


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sentiment label of each distinct note to an action and a two-line summary."""
    label = col("sentiment")
    labels = read_table(
        spark, data_dir, "market_notes", "note_id", "sentiment"
    ).distinct()
    return labels.withColumns(
        {
            "action": sentiment.label_to_action(label),
            "summary": sentiment.format_label_summary(label),
        }
    )


def text_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a trading action from the full text of each distinct note."""
    action = sentiment.text_to_action(col("body")).alias("action")
    notes = read_table(spark, data_dir, "market_notes")
    return notes.select("note_id", "symbol", action).distinct()
