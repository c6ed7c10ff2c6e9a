"""Returns and rolling statistics of price series.

Window sizes are in bars unless stated otherwise. Filtering by date before an operator restarts its
warm-up period; filtering afterwards preserves the warm-up but scans the full history.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barflow.functions.prices import is_valid_price, simple_return
from barflow.functions.times import floor_time
from barflow.operators import running
from barflow.operators.asof import OTHER_COL, interleave
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.scans import with_preceding_top_k
from barflow.operators.series import Series, WindowStep

FEATURE_WINDOW = 5
SHORT_WINDOW = 5
LONG_WINDOW = 20

# Moving averages are built from block sums whose sizes are powers of this base.
_BLOCK_BASE = 5


def _validate_window_size(n: int) -> None:
    if n < 1:
        raise ValueError(f"A window needs at least one bar, not {n}.")


def _aggregate_full_window(agg_expr: Column, window_spec: WindowSpec, n: int) -> Column:
    """Aggregate ``n`` bars, returning null for partial frames, which Spark would aggregate too."""
    _validate_window_size(n)
    frame = window_spec.rowsBetween(1 - n, 0)
    return when(count("close").over(frame) == n, agg_expr.over(frame))


def moving_average_steps(**window_sizes: int) -> list[WindowStep]:
    """Build window steps that add one moving average per keyword, null if any close is missing.

    A sliding frame would re-sum the whole window for every bar. Instead, each step sums blocks
    ``_BLOCK_BASE`` times larger than the previous step's, and the digits of the window size in that
    base give the number of blocks of each size to add. The cost is logarithmic in the window size.
    """
    _validate_window_size(min(window_sizes.values()))
    max_window = max(window_sizes.values())

    def step(size: int, window_spec: WindowSpec) -> dict[str, Column]:
        block = col("close" if size == 1 else "_block_sum")
        lagged_block = cache(
            lambda lag: F.lag(block, lag).over(window_spec) if lag else block
        )

        def sum_blocks(start: int, stop: int) -> Column:
            return sum(map(lagged_block, range(start, stop, size)), lit(0.0))

        next_size, columns = size * _BLOCK_BASE, {}
        for name, n in window_sizes.items():
            if n >= size:
                total = sum_blocks(n % size, n % next_size) + (
                    col(name) if size > 1 else 0
                )
                columns[name] = total if n >= next_size else total / n
        if next_size <= max_window:
            columns["_block_sum"] = sum_blocks(0, next_size)
        return columns

    block_sizes = [1]
    while block_sizes[-1] * _BLOCK_BASE <= max_window:
        block_sizes.append(block_sizes[-1] * _BLOCK_BASE)
    return [partial(step, size) for size in block_sizes]


def trailing_std(window_spec: WindowSpec, n: int) -> Column:
    """Return the sample standard deviation of the last ``n`` closes, or null if any is missing."""
    return _aggregate_full_window(stddev_samp("close"), window_spec, n)


def bar_return(window_spec: WindowSpec) -> Column:
    """Return the simple return relative to the previous bar's close."""
    return simple_return(col("close"), F.lag("close").over(window_spec))


def feature_columns(
    window_spec: WindowSpec, window: int = FEATURE_WINDOW
) -> dict[str, Column]:
    """Build the three feature expressions. ``rolling_std`` is computed on prices, not returns."""
    return {
        "returns": bar_return(window_spec),
        "rolling_mean": _aggregate_full_window(F.sum("close"), window_spec, window)
        / window,
        "rolling_std": trailing_std(window_spec, window),
    }


def has_complete_features() -> Column:
    """Return a predicate for rows where all :func:`feature_columns` are non-null."""
    return col("returns").isNotNull() & col("rolling_std").isNotNull()


def with_returns(series: Series) -> Series:
    """Add ``returns``: null on the first bar, if either close is missing, or after a zero close."""
    return series.look_back(1, lambda window_spec: {"returns": bar_return(window_spec)})


def with_features(series: Series, window: int = FEATURE_WINDOW) -> Series:
    """Add :func:`feature_columns`, keeping all bars including the warm-up period."""
    return series.look_back(
        window - 1, lambda window_spec: feature_columns(window_spec, window)
    )


def compute_rolling_features(series: Series, window: int = FEATURE_WINDOW) -> Series:
    """Add :func:`feature_columns` and drop bars with any null feature.

    The first ``window - 1`` bars are dropped, as are any bar with a missing close and the
    ``window - 1`` bars after it. A window of 1 returns no rows, because the sample standard
    deviation of a single close is undefined.
    """
    return with_features(series, window).where(has_complete_features())


def nullify_invalid_prices(series: Series) -> Series:
    """Set invalid closes, including zero and negative ones, to null without dropping their bars."""
    return series.with_columns(close=when(is_valid_price(col("close")), col("close")))


def compute_tradable_features(series: Series, window: int = FEATURE_WINDOW) -> Series:
    """Apply :func:`compute_rolling_features` to all-positive windows only, as backtests require."""
    return compute_rolling_features(nullify_invalid_prices(series), window)


def _snapshot_columns() -> list[Column | str]:
    return [col("returns").alias("latest_return"), "rolling_mean", "rolling_std"]


def get_latest_features(features: Series, *extra_cols: str) -> DataFrame:
    """Return each series' latest :func:`compute_rolling_features` values and ``extra_cols``."""
    latest = features.latest(struct(*features.order, *_snapshot_columns(), *extra_cols))
    return features.aggregate(latest=latest).select(*features.keys, "latest.*")


def with_point_in_time_features(features: Series, delay: int = 1) -> Series:
    """Add a ``known`` struct with the features and ``seq`` lagged by ``delay`` rows."""
    if delay < 0:
        raise ValueError("A negative delay would look into the future.")
    snapshot = struct(col("seq").alias("feature_seq"), *_snapshot_columns())
    return features.look_back(
        delay, lambda spec: {"known": F.lag(snapshot, delay).over(spec)}
    )


def with_time_window_features(bars: Series, duration: timedelta) -> DataFrame:
    """Add ``n_bars``, ``rolling_mean`` and ``rolling_std`` over the ``duration`` up to each ``ts``.

    A sliding range frame would re-aggregate the whole window for every bar, which is quadratic for
    a dense series. Instead, time is bucketed into blocks of one ``duration``, and each bar emits an
    event when it enters the window and when it exits. A window then consists of the block's earlier
    entries and later exits: one forward and one backward running sum, with no subtraction.
    """
    entry_event, exit_event, query_event = 0, 1, 2
    event_type = col("_role")
    events = (
        bars.with_columns(_role=explode(lit([entry_event, exit_event, query_event])))
        .with_columns(
            _at=when(event_type == exit_event, col("ts") + duration).otherwise(
                col("ts")
            )
        )
        .with_columns(_block=floor_time(col("_at"), duration))
        .reordered("_at", "_role", bars.order[-1], within=["_block"])
        # The block's first close is in all of its windows. Shifting by it keeps the sums of
        # squares numerically stable, and exactly zero when the price is constant.
        .running(_anchor=running.first(when(event_type == entry_event, col("close"))))
    )

    def moments(target_type: int) -> dict[str, running.RunningAggregate]:
        offset = when(
            event_type == target_type, col("close") - col("_anchor")
        ).otherwise(0.0)
        return {
            f"_n_{target_type}": running.count(event_type == target_type),
            f"_sum_{target_type}": running.total(offset),
            f"_squares_{target_type}": running.total(offset * offset),
        }

    entry_sums = events.running(**moments(entry_event)).where(event_type != entry_event)
    window_sums = (
        entry_sums.reversed()
        .running(**moments(exit_event))
        .reversed()
        .where(event_type == query_event)
    )
    n, total, sum_squares = (
        col(a) + col(b) for a, b in zip(moments(entry_event), moments(exit_event))
    )
    sum_squared_deviations = greatest(sum_squares - total * total / n, lit(0.0))
    return window_sums.select(
        *bars.columns,
        n.alias("n_bars"),
        (col("_anchor") + total / n).alias("rolling_mean"),
        sqrt(try_divide(sum_squared_deviations, n - 1)).alias("rolling_std"),
    )


def join_features_as_of(
    notes: DataFrame, ticks: DataFrame, window: int = FEATURE_WINDOW
) -> DataFrame:
    """Join each distinct note to features of the latest ticks available as of ``posted_at``.

    A tick becomes available at the later of its ``ts`` and ``published_at``. Ticks are replayed in
    order of availability while tracking the latest ``window`` ticks by ``ts`` and ``seq``.
    """
    known_at = greatest("ts", "published_at").alias("known_at")
    arrivals = filter_priced_ticks(ticks).select(
        "symbol", "ts", "seq", "close", known_at
    )
    merged = interleave(notes, arrivals, ("posted_at", "note_id"), ("known_at", "seq"))
    notes_with_ticks = with_preceding_top_k(merged, "latest", OTHER_COL, window).where(
        col(OTHER_COL).isNull()
    )

    latest_ticks = when(F.size("latest") == window, col("latest"))
    closes = [get(latest_ticks, lag)["close"] for lag in range(window)]
    offsets = [close - closes[0] for close in closes]
    mean_offset = col("mean_offset")
    sum_squared_deviations = sum((offset - mean_offset) ** 2 for offset in offsets)
    return notes_with_ticks.with_columns(mean_offset=sum(offsets) / window).select(
        *notes.columns,
        get(latest_ticks, 0)["seq"].alias("tick_seq"),
        simple_return(closes[0], get(latest_ticks, 1)["close"]).alias("latest_return"),
        (closes[0] + mean_offset).alias("rolling_mean"),
        sqrt(try_divide(sum_squared_deviations, lit(window - 1))).alias("rolling_std"),
    )
