"""Tests for recurrence-based jobs against sequential reference implementations."""

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from barflow.operators import trailing_stop
from barflow.operators.cutting import PIECE
from barflow.operators.series import CARRY
from barflow.plans import common_sql
from barflow.plans.backtests import trailing_stop_backtest
from barflow.plans.evaluation import hindsight_best_value
from barflow.plans.signals import ema_crossover_signals
from tests.comparison import query_sorted_bars
from tests.rows import at, write_tables


def reference_moving_averages(closes):
    short_ema = long_ema = closes[0]
    prev_regime = 0
    for n, close in enumerate(closes, 1):
        short_ema += 2 / 6 * (close - short_ema)
        long_ema += 2 / 21 * (close - long_ema)
        is_neutral = n < 20 or abs(short_ema - long_ema) <= 1e-12 * long_ema
        regime = 0 if is_neutral else 1 if short_ema > long_ema else -1
        yield short_ema, long_ema, (
            {1: "buy", -1: "sell"}.get(regime) if regime != prev_regime else None
        )
        prev_regime = regime


def reference_best_value(closes):
    cash, units = 1000.0, 0.0
    for close in closes:
        cash, units = max(cash, units * close * 0.999), max(units, cash / close * 0.999)
    return cash


def reference_trailing_stop(closes, instructions):
    cash, units, peak = 1000.0, 0.0, 0.0
    entries = sells = stops = 0
    for close, instruction in zip(closes, instructions):
        action = (instruction or "").lower()
        peak = max(peak, close)
        if not units and action == "buy":
            cash, units, peak, entries = 0.0, cash / close, close, entries + 1
        elif units and action == "sell":
            cash, units, sells = units * close, 0.0, sells + 1
        elif units and close < 0.95 * peak * (1 - 1e-12):
            cash, units, stops = units * close, 0.0, stops + 1
    return entries, sells, stops, units > 0, approx(cash + units * close, rel=1e-9)


def test_ema_crossover_signals_match_reference(spark, odd_dir, both_layouts):
    expected = {
        seq: (approx(short_ema, rel=1e-12), approx(long_ema, rel=1e-12), signal)
        for _, bars in query_sorted_bars(odd_dir, common_sql.bars()).groupby("symbol")
        for seq, (short_ema, long_ema, signal) in zip(
            bars.seq, reference_moving_averages(bars.close.tolist())
        )
    }
    result = ema_crossover_signals(spark, odd_dir).drop("symbol", "ts").collect()
    assert len(result) == len(expected)
    assert {row.seq: row[1:] for row in result} == expected


def test_hindsight_best_value_matches_reference(spark, odd_dir, both_layouts):
    expected = [
        (symbol, len(bars), approx(reference_best_value(bars.close), rel=1e-9))
        for symbol, bars in query_sorted_bars(odd_dir, common_sql.bars()).groupby(
            "symbol"
        )
    ]
    assert sorted(hindsight_best_value(spark, odd_dir).collect()) == expected


def test_trailing_stop_matches_reference(spark, odd_dir, both_layouts):
    all_bars = query_sorted_bars(odd_dir, common_sql.bars("labelled_bars"))
    expected = [
        (symbol, *reference_trailing_stop(bars.close, bars.instruction))
        for symbol, bars in all_bars.groupby("symbol")
    ]
    assert sorted(trailing_stop_backtest(spark, odd_dir).collect()) == expected


def test_trailing_stop_carries_peak_across_chunks(spark, tmp_path, cut_above):
    cut_above(5)
    closes = [90.0] + [100 - n / 20 for n in range(120)]
    bars = [
        (n, "A", at(n), close, None, None if n else "buy")
        for n, close in enumerate(closes)
    ]
    result = trailing_stop_backtest(
        spark, write_tables(tmp_path, labelled_bars=bars)
    ).collect()
    assert result == [("A", 1, 0, 1, False, approx(1000 / 90 * 94.95))]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(90, 104).map(float),
                st.sampled_from([True, False, None, None]),
            ),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_trailing_stop_is_independent_of_chunk_boundaries(chunks):
    stop_ratio = 0.95 * (1 - trailing_stop.STOP_TOLERANCE)
    closes, signals = zip(*(bar for chunk in chunks for bar in chunk))
    is_first = [n == 0 for chunk in chunks for n in range(len(chunk))]
    bars = {
        "close": closes,
        "wants": pa.array(signals, pa.bool_()),
        "is_first": is_first,
    }
    states = [{CARRY: 0.0} for _ in chunks]
    for _ in chunks:
        carry_in = [state[CARRY] for state, chunk in zip(states, chunks) for _ in chunk]
        simulated = trailing_stop._simulate_segments(
            pa.record_batch(bars | {CARRY: carry_in}), stop_ratio
        )
        keys = {"symbol": ["A"] * len(chunks), PIECE: range(len(chunks))}
        states = list(
            trailing_stop._resolve_chunk_outcomes(
                pa.table(simulated | keys).to_pylist(), stop_ratio
            )
        )
        if converged := all(state["is_settled"] for state in states):
            break
    outcomes = pd.DataFrame(state["outcome"] for state in states)
    factor = outcomes.factor.prod()
    peak = outcomes.peak.iloc[-1]
    counts = outcomes[["n_entries", "n_sells", "n_stops"]].sum()

    assert converged
    expected = reference_trailing_stop(
        closes, map({True: "buy", False: "sell"}.get, signals)
    )
    assert (*counts, peak > 0, 1000 * factor * (closes[-1] if peak else 1)) == expected


@pytest.mark.parametrize("stop_level", [0, 1.5])
def test_invalid_stop_level_raises(spark, odd_dir, stop_level):
    with pytest.raises(ValueError, match="stop level"):
        trailing_stop_backtest(spark, odd_dir, stop_level)
