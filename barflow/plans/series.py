"""Jobs that profile, resample and run data quality checks on price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.times import MINUTE
from barflow.operators import bars, charts, quality
from barflow.sources.tables import read_table, read_ticks


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled bars with a missing value in any column."""
    return bars.drop_incomplete(read_table(spark, data_dir, "labelled_bars"))


def series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's row, bar and priced bar counts, and its time range."""
    return bars.summarise_series(read_ticks(spark, data_dir))


def interval_closes(
    spark: SparkSession, data_dir: str, interval_minutes: int = 60
) -> DataFrame:
    """Resample ticks to one close per symbol and non-empty interval, keyed by ``hour_start``."""
    closes = bars.interval_closes(
        read_ticks(spark, data_dir), interval_minutes * MINUTE
    )
    return closes.withColumnRenamed("ts", "hour_start")


def gap_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly closes and forward-fill the gaps."""
    filled_closes = bars.forward_fill_gaps(
        bars.interval_closes(read_ticks(spark, data_dir))
    )
    return filled_closes.withColumnsRenamed({"ts": "hour_start", "age": "stale_hours"})


def recent_history(spark: SparkSession, data_dir: str, n_bars: int = 100) -> DataFrame:
    """Return the latest ``n_bars`` bars per symbol, including those without a valid close."""
    return bars.get_latest_bars(read_ticks(spark, data_dir), n_bars)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price outliers, which would cause false signals and fills."""
    return quality.detect_price_spikes(bars.priced_bars(read_ticks(spark, data_dir)))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order ticks per symbol and publish date."""
    return quality.build_late_tick_report(read_table(spark, data_dir, "price_ticks"))


def chart_downsample(
    spark: SparkSession, data_dir: str, buckets: int = 100
) -> DataFrame:
    """Downsample each price series to at most four points per bucket, preserving highs and lows."""
    return charts.downsample(bars.priced_bars(read_ticks(spark, data_dir)), buckets)
