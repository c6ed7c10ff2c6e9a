"""Jobs that compute returns and rolling statistics from price ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.times import HOUR
from barflow.operators import features
from barflow.operators.bars import BAR_KEY_COLUMNS, price_series, priced_bars
from barflow.operators.features import FEATURE_WINDOW
from barflow.sources.tables import read_table, read_ticks


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple return relative to the previous bar."""
    series = price_series(read_ticks(spark, data_dir))
    return features.with_returns(series).select(*BAR_KEY_COLUMNS, "close", "returns")


def rolling_mean(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Compute the rolling mean over ``window`` closes; null if any are missing."""
    series = price_series(read_ticks(spark, data_dir))
    return features.with_features(series, window).select(
        *BAR_KEY_COLUMNS, "close", "rolling_mean"
    )


def rolling_std(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Compute the rolling standard deviation over ``window`` closes; null if any are missing."""
    series = price_series(read_ticks(spark, data_dir))
    return features.with_features(series, window).select(
        *BAR_KEY_COLUMNS, "close", "rolling_std"
    )


def rolling_features(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Add return, rolling mean and rolling standard deviation, keeping bars that have all three."""
    return features.compute_rolling_features(
        price_series(read_ticks(spark, data_dir)), window
    ).rows


def latest_features(
    spark: SparkSession, data_dir: str, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Return the latest complete feature row for each symbol."""
    series = price_series(read_ticks(spark, data_dir))
    return features.get_latest_features(
        features.compute_rolling_features(series, window)
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, delay: int = 1
) -> DataFrame:
    """Lag features by ``delay`` complete feature rows to avoid look-ahead bias."""
    feature_series = features.compute_rolling_features(
        price_series(read_ticks(spark, data_dir))
    )
    return features.with_point_in_time_features(feature_series, delay).select(
        *BAR_KEY_COLUMNS, "close", "known.*"
    )


def time_window_features(
    spark: SparkSession, data_dir: str, hours: float = 24.0
) -> DataFrame:
    """Compute the rolling count, mean and standard deviation of valid closes over ``hours``."""
    bars = priced_bars(read_ticks(spark, data_dir))
    return features.with_time_window_features(bars, hours * HOUR).drop("close")


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each note to price features, using only ticks published by its posting time."""
    notes = read_table(
        spark, data_dir, "market_notes", "note_id", "symbol", "posted_at"
    )
    return features.join_features_as_of(
        notes, read_table(spark, data_dir, "price_ticks")
    )
