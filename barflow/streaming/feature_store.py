"""Incrementally maintains a rolling feature table, recomputing rows affected by late ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    when,
)

from barflow.functions.prices import finite_or_null
from barflow.operators.bars import price_series
from barflow.operators.cutting import RowCounts, count_rows
from barflow.operators.features import (
    FEATURE_WINDOW,
    feature_columns,
    has_complete_features,
)
from barflow.operators.frames import union_all
from barflow.session import cached, materialize
from barflow.sources.store import Append, Commit, Upsert, needs_repartition
from barflow.streaming.lookups import (
    filter_by_batch_symbols,
    filter_by_symbol_days,
    get_new_rows,
    with_day,
)

_KEY_COLUMNS = ("day", "symbol", "seq")
_COLUMNS = (
    "day",
    "symbol",
    "ts",
    "seq",
    "returns",
    "rolling_mean",
    "rolling_std",
    "known_at",
)
_LOOKBACK_BARS = FEATURE_WINDOW - 1


def refresh_features(batch: DataFrame, commit: Commit) -> None:
    """Append a batch to the ``ticks`` table and update the affected rows of ``features``.

    Only bars with a new tick in their window are upserted, or deleted if their features become
    incomplete. The ``tick_counts`` table locates the symbols and days that those windows span, so
    a tick costs the same however late it is. The shuffle that sorts a large batch into series also
    deduplicates it, and all three tables are written from its output. A single summary of the
    batch provides all the statistics needed before that shuffle.
    """
    batch = with_day(batch)
    ticks = batch.withColumn("is_new", lit(True))
    counts = None
    if "ticks" in commit.table_names:
        stored_ticks = commit.read("ticks")
        seq_range = array(F.min("seq"), F.max("seq")).alias("seq_range")
        summary = materialize(_count_ticks_per_day(batch, seq_range))
        batch_bounds = summary.select(
            col("trade_date").alias("day"), explode("seq_range").alias("seq")
        )
        ticks = get_new_rows(ticks, stored_ticks, "seq", batch_bounds)
        # Duplicates inflate the counts only on the batch's days, which no distance spans.
        affected_days = materialize(
            _get_affected_days(summary, commit.read("tick_counts"))
        )
        ticks = union_all(
            [ticks, materialize(filter_by_symbol_days(affected_days, stored_ticks))]
        )
        counts = count_rows(affected_days, ["symbol"], weight="n_ticks")
    with cached(_compute_affected_bars(ticks, counts)) as bars:
        repartition = needs_repartition(bars)
        new_ticks = (
            bars.where("is_new")
            .withColumn("close", col("given_close"))
            .select(batch.columns)
        )
        commit.write(
            ticks=Append(new_ticks, repartition),
            tick_counts=Append(_count_ticks_per_day(new_ticks)),
            features=Upsert(
                bars.select(*_COLUMNS),
                _KEY_COLUMNS,
                ~has_complete_features(),
                repartition,
            ),
        )


def _count_ticks_per_day(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    grouped = ticks.groupBy("symbol", col("day").alias("trade_date"))
    return grouped.agg(count("*").alias("count"), *extra_aggs)


def _get_affected_days(new_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return ``n_ticks`` per symbol and day within ``_LOOKBACK_BARS`` ticks of an updated day."""
    # Hash each task's share of the batch's symbols to avoid sorting all historical counts.
    prior_counts = filter_by_batch_symbols(
        new_counts.hint("shuffle_hash"), stored_counts
    )
    all_counts = union_all([new_counts.withColumn("is_new", lit(True)), prior_counts])
    daily_counts = all_counts.groupBy("symbol", col("trade_date").alias("day")).agg(
        F.sum("count").alias("n_ticks"), F.max("is_new").alias("is_new")
    )
    asc_window, desc_window = (
        Window.partitionBy("symbol").orderBy(order("day")) for order in (asc, desc)
    )
    is_new, end = col("is_new"), col("end")
    start = end - col("n_ticks")
    ticks_since_new = start - F.max(when(is_new, end)).over(asc_window)
    ticks_until_new = F.min(when(is_new, start)).over(desc_window) - end
    return (
        daily_counts.withColumn("end", F.sum("n_ticks").over(asc_window))
        .withColumn("distance", least(ticks_since_new, ticks_until_new))
        .where(col("distance") < _LOOKBACK_BARS)
        .select("symbol", "day", "n_ticks")
    )


def _compute_affected_bars(ticks: DataFrame, counts: RowCounts | None) -> DataFrame:
    """Compute features, possibly incomplete, for bars with an ``is_new`` tick in their window."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-_LOOKBACK_BARS, 0)
        return {
            **feature_columns(window),
            "known_at": F.max("published_at").over(frame),
            "is_affected": F.max("is_new").over(frame),
        }

    # price_series nulls out NaN and infinite closes, but ticks are stored with their raw values.
    close = col("close")
    non_finite_close = when(finite_or_null(close).isNull(), close)
    series = price_series(
        ticks.drop("day").withColumn("given_close", non_finite_close), counts
    )
    affected = series.look_back(_LOOKBACK_BARS, build_window_columns).where(
        col("is_affected")
    )
    return with_day(affected.rows).withColumn(
        "given_close", coalesce(close, "given_close")
    )
