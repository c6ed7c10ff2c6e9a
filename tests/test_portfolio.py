"""Portfolio accounting tests covering hand-computed cases and general invariants."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import to_date
from pytest import approx

from barflow.operators import backtests, signals, sweeps
from barflow.operators.bars import price_series, priced_bars
from barflow.operators.portfolio import ledger
from barflow.operators.series import Series
from barflow.plans.backtests import crossover_sweep, portfolio_ledger
from barflow.plans.backtests_sql import CROSSOVER_SWEEP
from barflow.sources.tables import read_table, read_ticks
from tests.comparison import assert_same_rows, run_sql
from tests.rows import columns, create_hourly_ticks


def test_schedule_backtest_does_not_fill_repeated_actions(spark):
    ticks_df = create_hourly_ticks(spark, [7, 7, 7, 7, 100, 110, 120, 125, 90, 50, 40])
    result = columns(backtests.run_schedule_backtest(price_series(ticks_df)))
    assert result["action"] == ["BUY", "BUY", "HOLD", "SELL", "SELL", "BUY", "BUY"]
    assert result["fill"] == ["buy", None, None, "sell", None, "buy", None]
    assert result["entry_price"] == [100, 100, 100, None, None, 50, 50]
    assert result["units"] == approx([10, 10, 10, 0, 0, 25, 25])
    assert result["portfolio_value"] == approx(
        [1000, 1100, 1200, 1250, 1250, 1250, 1000]
    )


def test_ledger_executes_crossover_signals(spark):
    bars = priced_bars(create_hourly_ticks(spark, [10, 10, 13, 10, 16, 12, 8, 9, 15]))
    result = columns(
        ledger(signals.with_crossover_signals(bars, 2, 3), initial_cash=13)
    )
    assert result["portfolio_value"] == approx([13, 13, 13, 10, 16, 12, 8, 8, 8])


@pytest.mark.parametrize(
    ("scale", "expected_signals", "summary"),
    [
        (1, ["", "buy", "buy", "hold", "sell", "hold"], [3, 2, 2 / 3, 400]),
        (1000, ["", "hold", "hold", "hold", "hold", "hold"], [0, 0, 0, 1000]),
    ],
)
def test_threshold_strategy_depends_on_price_level(
    spark, scale, expected_signals, summary
):
    closes = [scale * close for close in (1, 1, 1, 1, 1.25, 1.6, 1.6, 0.8, 0.64, 0.8)]
    backtest = backtests.threshold_backtest(
        price_series(create_hourly_ticks(spark, closes))
    )
    assert columns(backtest)["signal"] == expected_signals
    assert list(backtest.each(backtests.score_predictions).first())[1:] == approx(
        summary
    )


def test_sell_without_open_position_is_ignored(spark):
    result = columns(
        ledger(priced_bars(create_hourly_ticks(spark, [1, 2], signal=["sell", None])))
    )
    assert (result["fill"], result["cash"]) == ([None, None], [1000, 1000])


@pytest.mark.parametrize("cash", [0, -1, math.nan, math.inf])
def test_rejects_invalid_initial_cash(spark, odd_dir, cash):
    with pytest.raises(ValueError, match="Starting cash"):
        portfolio_ledger(spark, odd_dir, initial_cash=cash)


def test_ledger_raises_on_invalid_price(spark):
    series = price_series(create_hourly_ticks(spark, [1, 0], signal=["buy", "sell"]))
    with pytest.raises(PySparkException, match="Cannot trade at a close of 0.0"):
        ledger(series).rows.collect()


def test_fills_alternate_and_preserve_portfolio_value(spark, odd_dir, both_layouts):
    result = (
        portfolio_ledger(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["ts", "seq"])
    )
    assert ((result.cash > 0) != (result.units > 0)).all()
    assert (result.cash * result.units == 0).all()
    for _, account in result.groupby("symbol"):
        fills = account.fill.dropna().tolist()
        assert fills == [("buy", "sell")[n % 2] for n in range(len(fills))]
        prev_cash = account.cash.shift(fill_value=1000)
        prev_units = account.units.shift(fill_value=0)
        pre_trade_value = prev_cash + prev_units * account.close
        assert account.portfolio_value.tolist() == approx(
            pre_trade_value.tolist(), rel=1e-12
        )


def test_account_state_propagates_across_chunks_without_orders_in_one_pass(
    spark, cut_above, monkeypatch
):
    rng, carry_calls = random.Random(1), []

    def spy_with_carry(series, carries, with_carry=Series.with_carry):
        carry_calls.append(carries)
        return with_carry(series, carries)

    monkeypatch.setattr(Series, "with_carry", spy_with_carry)
    orders = [None] * 30 + rng.choices(["buy", "sell", None], [1, 1, 12], k=370)
    ticks_df = create_hourly_ticks(
        spark, [rng.uniform(1, 2) for _ in orders], signal=orders
    )
    unchunked_df = ledger(priced_bars(ticks_df)).rows
    cut_above(20)
    assert_same_rows(ledger(priced_bars(ticks_df)).rows, unchunked_df)
    assert len(carry_calls) == 1


def test_merged_chunk_summaries_match_unchunked_score(spark, cut_above):
    rng, closes = random.Random(2), [1.0]
    for multiplier in rng.choices([1, 1.1, 0.9], [10, 1, 1], k=400):
        closes.append(closes[-1] * multiplier)
    closes[100:140] = [None] * 40
    ticks_df = create_hourly_ticks(spark, closes)
    unchunked_df = backtests.threshold_backtest(price_series(ticks_df)).each(
        backtests.score_predictions
    )
    assert unchunked_df.first().n_predictions > 20
    cut_above(20)
    assert_same_rows(
        backtests.summarise_threshold_backtest(price_series(ticks_df)), unchunked_df
    )


def test_backtest_report_has_no_look_ahead_bias(spark, odd_dir):
    ticks_df = read_ticks(spark, odd_dir)
    before_cutoff = to_date("ts") < "2024-03-04"
    assert_same_rows(
        backtests.build_backtest_report(price_series(ticks_df)).rows.where(
            before_cutoff
        ),
        backtests.build_backtest_report(
            price_series(ticks_df.where(before_cutoff))
        ).rows,
    )


def test_skipped_configs_include_skip_reason(spark, odd_dir):
    skipped_df = sweeps.skipped_configs(
        read_table(spark, odd_dir, "strategy_configs"), "threshold"
    )
    assert dict(skipped_df.select("config_id", "skip_reason").collect()) == {
        **dict.fromkeys(range(1, 7), "other_strategy"),
        10: "bad_window",
        11: "bad_cash",
        12: "unknown_strategy",
        13: "unknown_strategy",
    }


def test_multi_pass_sweep_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sweeps, "SETTINGS_PER_PASS", 2)
    assert_same_rows(crossover_sweep(spark, odd_dir), run_sql(odd_dir, CROSSOVER_SWEEP))
