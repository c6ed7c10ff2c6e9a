"""Data quality checks and aggregations for downloaded candles."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    max_by,
    min_by,
    struct,
    try_divide,
    try_sum,
    when,
)

from barflow.functions.times import HOUR, MILLISECOND, elapsed, floor_time
from barflow.operators import running
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.frames import union_all
from barflow.operators.series import Series
from barflow.session import materialize
from barflow.sources.payloads import deduplicate_downloads

_PRICE_COLUMNS = ("open", "high", "low", "close")
_AMOUNT_COLUMNS = (
    "volume",
    "quote_asset_volume",
    "num_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
)


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)


def audit_candles(candles: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return one row per candle and failed check (``fault``). Null comparisons are not failures."""
    low, high = col("low"), col("high")
    numeric_columns = ("open_time", "close_time", *_PRICE_COLUMNS, *_AMOUNT_COLUMNS)
    checks = {
        "missing_field": _any([col(name).isNull() for name in numeric_columns]),
        "price_range": _any([~col(name).between(low, high) for name in _PRICE_COLUMNS]),
        "bad_price": least(*_PRICE_COLUMNS) <= 0,
        "negative_amount": least(*_AMOUNT_COLUMNS) < 0,
        "taker_excess": (col("taker_buy_base_volume") > col("volume"))
        | (col("taker_buy_quote_volume") > col("quote_asset_volume")),
        # A candle closes on the last millisecond of its interval.
        "bad_length": col("close_time")
        != col("open_time") + (interval // MILLISECOND - 1),
    }
    failures = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return candles.select(
        "symbol", "ts", explode(failures).alias("fault"), "payload_id"
    )


def aggregate_daily_candles(candles: DataFrame) -> DataFrame:
    """Aggregate candles by symbol and day, excluding those with invalid prices or amounts."""
    is_invalid = _any(
        [col(name) <= 0 for name in _PRICE_COLUMNS]
        + [col(name) < 0 for name in ("volume", "quote_asset_volume", "num_trades")]
    )
    return (
        candles.where(~is_invalid)
        .groupBy("symbol", col("ts").cast("date").alias("trade_date"))
        .agg(
            count("*").alias("n_candles"),
            min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            try_sum("num_trades").alias("num_trades"),
            try_divide(F.sum("quote_asset_volume"), F.sum("volume")).alias("vwap"),
        )
    )


def candle_gaps(prices: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return one row per gap between intervals that have a valid close.

    ``missing_hours`` is the gap length in whole hours.
    """
    start = floor_time(col("ts"), interval).alias("gap_end")
    previous_start = lag("gap_end").over(
        Window.partitionBy("symbol").orderBy("gap_end")
    )
    return (
        filter_priced_ticks(prices)
        .select("symbol", start)
        .distinct()
        .select("symbol", (previous_start + interval).alias("gap_start"), "gap_end")
        .where(col("gap_start") < col("gap_end"))
        .withColumn("missing_hours", elapsed(col("gap_start"), col("gap_end"), HOUR))
    )


def find_candle_revisions(downloads: DataFrame) -> DataFrame:
    """Return the version history of each close that changed between downloads.

    Versions are numbered in download order. Each is a run of consecutive payloads with the same
    close, so reverting to an earlier value starts a new version.
    """
    candle_keys = ["symbol", "ts"]
    observations = materialize(
        deduplicate_downloads(downloads, [*candle_keys, "payload_id"])
    )
    # Wrap the close in a struct to distinguish a null close from a missing previous payload.
    close_struct = struct("close")
    version_starts = (
        Series.of(observations, candle_keys, ["payload_id"], has_copies=False)
        .running(
            position=running.count(), previous_value=running.previous(close_struct)
        )
        .overall(n_sightings=running.count())
        .where(~close_struct.eqNullSafe(col("previous_value")))
        .running(version_no=running.count())
    )
    next_version = col("successor")
    versions = version_starts.reversed().running(
        successor=running.previous(struct("payload_id", "position"))
    )
    end_position = coalesce(next_version["position"], col("n_sightings") + 1)
    return versions.where((col("version_no") > 1) | next_version.isNotNull()).select(
        *candle_keys,
        col("version_no").cast("int"),
        "close",
        col("payload_id").alias("first_payload_id"),
        (end_position - col("position")).alias("n_payloads"),
        next_version["payload_id"].alias("replaced_by"),
    )


def reconcile_sources(
    klines: DataFrame,
    quotes: DataFrame,
    instruments: DataFrame,
    tolerance: float = 0.01,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Compare valid kline and quote prices per instrument and ``price_time``.

    A candle is timestamped with its open time, so its close applies one ``interval`` later. Quotes
    are keyed by the instrument's ``asset``.
    """
    kline_prices = (
        filter_priced_ticks(klines)
        .join(instruments, "symbol", "left_semi")
        .withColumn("price_time", col("ts") + interval)
        .select("symbol", "price_time", col("close").alias("kline_close"))
    )
    quote_prices = (
        filter_priced_ticks(quotes)
        .withColumnRenamed("symbol", "asset")
        .join(instruments, "asset")
        .select(
            "symbol", col("ts").alias("price_time"), col("close").alias("quote_close")
        )
    )
    ratio = col("quote_close") / col("kline_close")
    status = (
        when(col("quote_close").isNull(), "kline_only")
        .when(col("kline_close").isNull(), "quote_only")
        .when(ratio.between(1 - tolerance, 1 + tolerance), "agree")
        .otherwise("differ")
    )
    return (
        union_all([kline_prices, quote_prices])
        .groupBy("symbol", "price_time")
        .agg(
            F.max("kline_close").alias("kline_close"),
            F.max("quote_close").alias("quote_close"),
        )
        .withColumns({"ratio": ratio, "status": status})
    )
