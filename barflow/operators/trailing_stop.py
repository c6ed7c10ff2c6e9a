"""Trailing-stop backtest, where each exit depends on the price path since the last entry.

A trade's exit is determined by its entry alone, so candidate exits for all buy signals are computed
with vectorised operations, and the executed trades are then chained by pointer doubling.

Long series are split into chunks. The only state carried between chunks is the open position's peak
close since entry, if any. Chunks are simulated in parallel, both from cash and from an assumed
peak. A sequential scan of the outcomes then resolves the actual peaks, and the simulation repeats
until they match the assumed ones. This converges in one pass, or two if a stop is triggered across
a chunk boundary, unless such stops cascade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, product, row_number, when
from pyspark.sql.types import StructType

from barflow.functions.signals import signal_to_position
from barflow.operators.cutting import PIECE
from barflow.operators.portfolio import INITIAL_CASH, validate_initial_cash
from barflow.operators.series import CARRY, Series
from barflow.session import materialize

# Relative tolerance: a close must be below the stop price by more than this to trigger the stop.
STOP_TOLERANCE = 1e-12

_COUNT_COLUMNS = ("n_entries", "n_sells", "n_stops")
# Result of simulating a segment (a whole series or a chunk). ``peak`` is 0 if it ends in cash.
_OUTCOME_SCHEMA = "struct<factor: double, n_entries: long, n_sells: long, n_stops: long, peak: double>"
# A carried-over peak matters only if it triggers a stop at ``floor``, the lowest close before the
# segment's own first sell signal or stop.
_SUMMARY_SCHEMA = (
    "assumed_peak double, floor double, last_close double,"
    f" from_cash {_OUTCOME_SCHEMA}, from_market {_OUTCOME_SCHEMA}"
)


def backtest_trailing_stop(
    bars: Series,
    signal_col: str,
    stop_level: float = 0.95,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest ``signal_col`` with a trailing stop at ``stop_level`` times the peak since entry.

    Returns one row per symbol, with counts of entries, signal exits and stop exits.
    """
    validate_initial_cash(initial_cash)
    if not 0 < stop_level <= 1:
        raise ValueError(
            f"The stop level must be above 0 and at most 1, not {stop_level}."
        )
    stop_ratio = stop_level * (1 - STOP_TOLERANCE)
    bars = bars.with_columns(wants=signal_to_position(col(signal_col)))

    unchunked_summaries = _summarise_segments(
        bars, bars.whole.withColumn(CARRY, lit(0.0)), bars.keys, stop_ratio
    )
    accounts = unchunked_summaries.select("symbol", "last_close", "from_cash.*")
    if bars.pieces is not None:
        accounts = accounts.unionByName(_backtest_chunks(bars, stop_ratio))
    in_market = col("peak") > 0
    unit_value = when(in_market, col("last_close")).otherwise(1.0)
    final_value = initial_cash * col("factor") * unit_value
    return accounts.select(
        "symbol",
        *_COUNT_COLUMNS,
        in_market.alias("in_market"),
        final_value.alias("final_value"),
    )


def _backtest_chunks(bars: Series, stop_ratio: float) -> DataFrame:
    def resolve_outcomes(summaries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [*_resolve_chunk_outcomes(summaries.sort_by(PIECE).to_pylist(), stop_ratio)]
        )

    schema = (
        f"symbol string, {PIECE} long, last_close double, {CARRY} double, is_settled boolean,"
        f" outcome {_OUTCOME_SCHEMA}"
    )
    chunked_df = bars.pieces.withColumn(CARRY, lit(0.0))
    while True:
        summaries = _summarise_segments(bars, chunked_df, bars.piece_keys, stop_ratio)
        outcomes = materialize(
            summaries.groupBy("symbol").applyInArrow(resolve_outcomes, schema)
        )
        if outcomes.where(~col("is_settled")).isEmpty():
            break
        chunked_df = bars.with_carry(outcomes.where(col(CARRY) > 0))
    return outcomes.groupBy("symbol").agg(
        max_by("last_close", PIECE).alias("last_close"),
        max_by("outcome.peak", PIECE).alias("peak"),
        product("outcome.factor").alias("factor"),
        *(F.sum(col("outcome")[name]).alias(name) for name in _COUNT_COLUMNS),
    )


def _resolve_chunk_outcomes(summaries: list[dict], stop_ratio: float) -> Iterator[dict]:
    """Scan chunks in order, yielding each one's required starting peak and applicable outcome."""
    peak = 0.0
    for chunk in summaries:
        required_peak = peak if chunk["floor"] < peak * stop_ratio else 0.0
        has_converged = not peak or required_peak == chunk["assumed_peak"]
        outcome = chunk["from_market" if peak else "from_cash"]
        has_exited = outcome["n_sells"] + outcome["n_stops"] > 0
        peak = outcome["peak"] if has_exited else max(outcome["peak"], peak)
        if not has_converged and required_peak and not has_exited:
            # A stop will trigger in this chunk, so the from-cash peak is the best estimate to carry.
            peak = chunk["from_cash"]["peak"]
        yield {
            **{name: chunk[name] for name in ("symbol", PIECE, "last_close")},
            **{
                CARRY: required_peak,
                "is_settled": has_converged,
                "outcome": outcome | {"peak": peak},
            },
        }


def _summarise_segments(
    bars: Series, df: DataFrame, keys: Sequence[str], stop_ratio: float
) -> DataFrame:
    """Return one ``_SUMMARY_SCHEMA`` row per segment of ``df``, grouped by ``keys``."""
    is_first = (row_number().over(bars.window(keys)) == 1).alias("is_first")
    sorted_df = df.select(*keys, "close", "wants", CARRY, is_first).fillna({CARRY: 0.0})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_segments(batches):
            first_rows = batch.filter(batch["is_first"])
            yield pa.record_batch(
                {key: first_rows[key] for key in keys}
                | _simulate_segments(batch, stop_ratio)
            )

    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    return sorted_df.mapInArrow(summarise_partition, schema.toNullable())


def _align_batches_to_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch ends on a segment boundary."""
    buffer = []
    for batch in batches:
        segment_starts = np.flatnonzero(batch["is_first"])
        if buffer and len(segment_starts):
            yield pa.concat_batches([*buffer, batch[: segment_starts[-1]]])
            buffer, batch = [], batch[segment_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _simulate_segments(
    batch: pa.RecordBatch, stop_ratio: float
) -> dict[str, np.ndarray | pa.Array]:
    """Simulate every segment in ``batch`` and return the ``_SUMMARY_SCHEMA`` columns."""
    # Prepend a sentinel bar to each segment to model a carried-over position entered at its peak.
    segment_starts = np.flatnonzero(batch["is_first"])
    assumed_peaks = batch[CARRY].to_numpy()[segment_starts]
    closes = np.append(
        np.insert(batch["close"].to_numpy(), segment_starts, assumed_peaks), -np.inf
    )
    signals = np.insert(
        batch["wants"].cast(pa.int8()).fill_null(-1).to_numpy(), segment_starts, -1
    )
    sentinels = segment_starts + np.arange(len(segment_starts))
    n_bars = len(signals)
    segment_ends = np.append(sentinels[1:], n_bars)
    bar_indices = np.arange(n_bars)
    end_by_bar = np.repeat(segment_ends, segment_ends - sentinels)

    # A position exits at the first sell signal or the first stop implied by any close since entry.
    stop_indices = _find_first_below(closes, bar_indices + 1, closes[:-1] * stop_ratio)
    candidate_exits = np.minimum(
        np.where(signals == 0, bar_indices, stop_indices), end_by_bar
    )
    exit_by_bar = np.minimum.accumulate(candidate_exits[::-1])[::-1]

    entries = np.sort(np.concatenate([sentinels, np.flatnonzero(signals == 1)]))
    exits = exit_by_bar[entries]
    is_buy_entry = signals[entries] == 1
    no_trade = len(entries)
    is_closed = exits < end_by_bar[entries]
    is_sell_exit = is_closed & (np.append(signals, -1)[exits] == 0)

    def find_next_trades(indices: np.ndarray, limits: np.ndarray) -> np.ndarray:
        next_trades = np.searchsorted(entries, indices, side="right")
        return np.where(
            np.append(entries, n_bars)[next_trades] < limits, next_trades, no_trade
        )

    # Pointer doubling: each pass doubles the number of consecutive trades aggregated per entry.
    growth = np.where(is_closed, closes[exits], 1) / np.where(
        is_buy_entry, closes[entries], 1
    )
    open_trade_bars = np.where(is_closed, 0, end_by_bar[entries] - entries)
    factors = np.append(growth, 1)
    sums = np.pad(
        [is_buy_entry, is_sell_exit, is_closed & ~is_sell_exit, open_trade_bars],
        [(0, 0), (0, 1)],
    )
    successors = np.append(find_next_trades(exits, end_by_bar[entries]), no_trade)
    while (successors != no_trade).any():
        factors, sums = factors * factors[successors], sums + sums[:, successors]
        successors = successors[successors]

    def reduce_closes(
        reducer: np.ufunc, starts: np.ndarray, ends: np.ndarray, default: float
    ) -> np.ndarray:
        reduced = reducer.reduceat(closes, np.column_stack([starts, ends]).ravel())[::2]
        return np.where(starts < ends, reduced, default)

    def build_outcomes(first_trades: np.ndarray) -> pa.Array:
        *counts, bars_held = sums[:, first_trades]
        peaks = reduce_closes(np.maximum, segment_ends - bars_held, segment_ends, 0.0)
        return pa.StructArray.from_arrays(
            [factors[first_trades], *counts, peaks], ["factor", *_COUNT_COLUMNS, "peak"]
        )

    return {
        "assumed_peak": assumed_peaks,
        "floor": reduce_closes(
            np.minimum, sentinels + 1, exit_by_bar[sentinels + 1], np.inf
        ),
        "last_close": closes[segment_ends - 1],
        "from_cash": build_outcomes(find_next_trades(sentinels, segment_ends)),
        "from_market": build_outcomes(np.searchsorted(entries, sentinels)),
    }


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each of ``starts`` whose value is below its threshold.

    The last value must be below every threshold. Searches with no match in their starting pair of
    values recurse on the pairwise minima.
    """
    if len(values) % 2:
        values = np.append(values, -np.inf)
    indices = starts.copy()
    unresolved = np.minimum(values[starts], values[starts | 1]) >= thresholds
    if unresolved.any():
        minima = np.minimum(values[::2], values[1::2])
        indices[unresolved] = 2 * _find_first_below(
            minima, starts[unresolved] // 2 + 1, thresholds[unresolved]
        )
    return indices + (values[indices] >= thresholds)
