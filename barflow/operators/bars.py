"""Convert raw ticks into ordered bars and resample closes to fixed intervals.

Ticks have ``symbol``, ``ts`` and ``close`` columns. An optional ``seq`` column breaks timestamp
ties; if it is absent, the close is the tiebreaker. Rows with the same symbol, timestamp and
tiebreaker are duplicates and are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from barflow.functions.prices import finite_or_null, is_valid_price, simple_return
from barflow.functions.times import DAY, HOUR, MINUTE, elapsed, floor_time
from barflow.operators import running
from barflow.operators.cutting import (
    RowCounts,
    count_rows,
    repartition_by_row_count,
    find_long_series,
)
from barflow.operators.frames import (
    WINDOW_GROUP_LIMIT_THRESHOLD,
    get_latest_rows,
    require_columns,
)
from barflow.operators.series import Series

# The columns that uniquely identify a bar.
BAR_KEY_COLUMNS = ("symbol", "ts", "seq")
_ORDER_COLUMNS = BAR_KEY_COLUMNS[1:]


def _ensure_seq_column(ticks: DataFrame) -> DataFrame:
    """Add ``seq`` if it is missing, as a copy of ``close`` that later steps leave unchanged."""
    require_columns(ticks.columns, "symbol", "ts", "close")
    return ticks if "seq" in ticks.columns else ticks.withColumn("seq", col("close"))


def price_series(ticks: DataFrame, counts: RowCounts | None = None) -> Series:
    """Deduplicate ticks into bars, replacing NaN and infinite closes with null."""
    bars = _ensure_seq_column(ticks).withColumn("close", finite_or_null(col("close")))
    return Series.of(bars, ["symbol"], _ORDER_COLUMNS, counts=counts)


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks whose close is finite and positive."""
    require_columns(ticks.columns, "close")
    return ticks.where(is_valid_price(col("close")))


def priced_bars(ticks: DataFrame, counts: RowCounts | None = None) -> Series:
    """Drop ticks without a finite, positive close and deduplicate the rest into bars."""
    return Series.of(
        filter_priced_ticks(_ensure_seq_column(ticks)),
        ["symbol"],
        _ORDER_COLUMNS,
        counts=counts,
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Infinities and empty strings are kept."""
    return df.dropna(how="any")


def summarise_series(ticks: DataFrame) -> DataFrame:
    """Return each symbol's counts of rows, distinct bars and priced bars, and its time range."""
    bars = (
        _ensure_seq_column(ticks)
        .groupBy(*BAR_KEY_COLUMNS, is_valid_price(col("close")).alias("priced"))
        .count()
    )
    return bars.groupBy("symbol").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_bars"),
        count_if("priced").alias("n_priced"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def get_latest_bars(
    ticks: DataFrame, n: int = 100, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest ``n`` distinct ticks per symbol, ranked by ``recency``.

    If ``symbols`` is given, only those symbols are included.
    """
    df = _ensure_seq_column(ticks)
    if symbols is not None:
        df = df.where(col("symbol").isin(*symbols))
    if n > WINDOW_GROUP_LIMIT_THRESHOLD:
        return tail(Series.of(df, ["symbol"], _ORDER_COLUMNS), n).select(
            *ticks.columns, "recency"
        )
    # Duplicates share a dense rank, so each task can prune by rank before the single shuffle.
    recency_window = Window.partitionBy("symbol").orderBy(*map(desc, _ORDER_COLUMNS))
    latest = df.withColumn("recency", dense_rank().over(recency_window)).where(
        f"recency <= {n}"
    )
    is_duplicate = lag("recency", 1, 0).over(recency_window) == col("recency")
    return (
        latest.withColumn("_copy", is_duplicate)
        .where("NOT _copy")
        .select(*ticks.columns, "recency")
    )


def interval_closes(ticks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return the last valid close per symbol and interval, with ``ts`` set to the interval start.

    Empty intervals are omitted. ``n_ticks`` counts the distinct ticks used. It requires a second
    shuffle, which Spark optimises away if the column is not selected.
    """
    return (
        filter_priced_ticks(_ensure_seq_column(ticks))
        .groupBy("symbol", floor_time(col("ts"), interval).alias("start"))
        .agg(
            max_by("close", struct(*_ORDER_COLUMNS)).alias("close"),
            count_distinct("seq").alias("n_ticks"),
        )
        .withColumnRenamed("start", "ts")
    )


def resample_closes(ticks: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """Resample like :func:`interval_closes` for several ``interval_minutes``, aligned to midnight.

    All interval lengths share one sort: a tick closes an interval when the next tick falls outside
    it. Triggers one job to count the ticks, so that the partition count scales with the input.
    """
    if min(minutes, default=0) < 1:
        raise ValueError(
            f"Intervals must be at least a minute long, not {list(minutes)}."
        )
    partition_keys = ["symbol", "midnight"]
    midnight = col("midnight")
    minute_of_day = elapsed(midnight, col("ts"), MINUTE)
    dated_ticks = filter_priced_ticks(_ensure_seq_column(ticks)).withColumn(
        "midnight", floor_time(col("ts"), DAY)
    )
    counts = count_rows(ticks, ["symbol"])
    if split_plan := find_long_series(ticks, ["symbol"], counts):
        # One day of a skewed symbol could overload a task, so keep only its last tick per slot.
        slot = floor(minute_of_day / gcd(*minutes))
        skewed_ticks = dated_ticks.where(split_plan.is_long).withColumn("slot", slot)
        downsampled = get_latest_rows(
            skewed_ticks, 1, [*partition_keys, "slot"]
        ).select(dated_ticks.columns)
        dated_ticks = dated_ticks.where(~split_plan.is_long).union(downsampled)

    day_window = Window.partitionBy(*partition_keys).orderBy(*_ORDER_COLUMNS)
    length = col("interval_minutes")
    start, next_start = (
        col(name) - col(name) % length for name in ("minute", "next_minute")
    )
    return (
        repartition_by_row_count(dated_ticks, partition_keys, counts.total)
        .withColumn("minute", minute_of_day)
        .withColumn("next_minute", lead("minute").over(day_window))
        .withColumn("ends_day", lead("close").over(day_window).isNull())
        .withColumn("interval_minutes", explode(lit(sorted(set(minutes)))))
        .where(col("ends_day") | (next_start != start))
        .select("symbol", length, (midnight + start * MINUTE).alias("ts"), "close")
    )


def build_hourly_bars(ticks: DataFrame) -> Series:
    """Build bars from hourly closes. The time range bounds their count, so no series is split."""
    return Series.bounded(interval_closes(ticks).drop("n_ticks"), ["symbol"], ["ts"])


def forward_fill_gaps(closes: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Forward-fill :func:`interval_closes`; ``age`` counts intervals since the observed close."""
    next_ts = lead("ts").over(Window.partitionBy("symbol").orderBy("ts"))
    n_missing = coalesce(elapsed(col("ts"), next_ts, interval) - 1, lit(0))
    return (
        closes.withColumn("repeats", n_missing)
        .withColumn("age", explode(sequence(lit(0), "repeats")))
        .select(
            "symbol", (col("ts") + col("age") * interval).alias("ts"), "close", "age"
        )
    )


def compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute the daily close and ``daily_return`` where the previous calendar day has a close."""
    symbol_window = Window.partitionBy("symbol").orderBy("ts")
    daily_return = simple_return(col("close"), lag("close").over(symbol_window))
    return (
        interval_closes(ticks, DAY)
        .select(
            "symbol",
            col("ts").cast("date").alias("trade_date"),
            "close",
            when(lag("ts").over(symbol_window) + DAY == col("ts"), daily_return).alias(
                "daily_return"
            ),
        )
        .where(col("daily_return").isNotNull())
    )


def tail(series: Series, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows of each series, ranked by ``recency`` (1 is the latest)."""
    if n <= WINDOW_GROUP_LIMIT_THRESHOLD:
        return series.each(lambda df: get_latest_rows(df, n, series.keys, series.order))
    latest = (
        series.reversed().running(recency=running.count()).where(col("recency") <= n)
    )
    return latest.with_columns(recency=col("recency").cast("int")).rows
