"""Tests for the shared-capital backtest, and for the repaint audit and tuning with custom parameters."""

from datetime import date

from pyspark.sql.functions import spark_partition_id
from pytest import approx

from barflow.operators import repaint
from barflow.operators.bars import priced_bars
from barflow.operators.shared_capital import backtest_shared_capital
from barflow.operators.signals import with_crossover_signals
from barflow.plans import backtests, evaluation, evaluation_sql, market
from barflow.plans import common_sql as sql
from barflow.sources.store import Store
from tests.comparison import assert_same_rows, query_sorted_bars, run_sql
from tests.rows import at, create_df, collect_sorted_tuples, write_tables


def reference_shared_account(bars, cash):
    units, closes, holdings, equity_curve = {}, {}, [], []
    for day, day_bars in bars.groupby(bars.ts.dt.date):
        last_bars = day_bars.groupby("symbol").last()
        closes |= last_bars.close.to_dict()
        previously_held, bullish = set(units), last_bars.index[last_bars.regime == 1]
        cash += sum(units.pop(symbol, 0) * closes[symbol] for symbol in last_bars.index)
        units |= {symbol: cash / len(bullish) / closes[symbol] for symbol in bullish}
        cash *= not len(bullish)
        equity = approx(
            cash + sum(n * closes[symbol] for symbol, n in units.items()), rel=1e-9
        )
        equity_curve.append((day, approx(cash, rel=1e-9), len(units), equity))
        for symbol in sorted(previously_held | set(units)):
            status = "rebalanced" if symbol in units else "exited"
            status = "entered" if symbol not in previously_held else status
            status = "frozen" if symbol not in last_bars.index else status
            n_units = approx(units.get(symbol, 0), rel=1e-9)
            holdings.append((day, symbol, closes[symbol], status, n_units, equity))
    return holdings, equity_curve


def test_shared_capital_matches_reference_implementation(spark, sample_dir, tmp_path):
    bars = query_sorted_bars(sample_dir, sql.crossovers(sql.bars()))
    holdings, equity_curve = reference_shared_account(bars, 1000)
    assert {row[3] for row in holdings} == {"entered", "rebalanced", "frozen", "exited"}
    assert (
        collect_sorted_tuples(
            market.shared_capital_backtest(spark, sample_dir, str(tmp_path))
        )
        == holdings
    )
    assert (
        collect_sorted_tuples(Store(spark, str(tmp_path)).read("equity_curve"))
        == equity_curve
    )


def test_shared_capital_holds_cash_when_no_symbol_is_bullish(spark, tmp_path):
    bars = [("A", 0, 1), ("A", 1, 2), ("B", 3, 9), ("A", 4, 1), ("B", 5, 8)]
    ticks = [
        (n, symbol, at(24 * day), close, at(0))
        for n, (symbol, day, close) in enumerate(bars)
    ]
    data_dir = write_tables(tmp_path / "data", price_ticks=ticks)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_tuples(
        market.shared_capital_backtest(spark, data_dir, output_dir, 1, 2, 10)
    ) == [
        (date(2024, 1, 2), "A", 2, "entered", 5, 10),
        (date(2024, 1, 4), "A", 2, "frozen", 5, 10),
        (date(2024, 1, 5), "A", 1, "exited", 0, 5),
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(Store(spark, output_dir).read("equity_curve"))
    ] == [10, 0, 0, 5, 5]


def test_repaint_audit_matches_sql_with_small_branching_factor(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(repaint, "BRANCH_BITS", 3)
    result = evaluation.signal_repaint_audit(spark, tiny_dir, short=2, long=6)
    assert_same_rows(result, run_sql(tiny_dir, evaluation_sql.repaint_audit(2, 6)))


def test_tuning_aligns_intervals_to_midnight_and_reports_selected_config(
    spark, tmp_path
):
    ticks = [(n, "A", at(hour), 2**n, at(0)) for n, hour in enumerate([15, 22, 25])]
    configs = [(1, "crossover", 0, 2, None, 1), (2, "crossover", 1, 2, None, 10)]
    data_dir = write_tables(
        tmp_path / "data", price_ticks=ticks, strategy_configs=configs
    )
    result = backtests.tuned_backtest_report(
        spark, data_dir, str(tmp_path), (1440, 420)
    )
    assert collect_sorted_tuples(result.select("bar_start", "buy_marker")) == [
        (at(14), None),
        (at(21), 2),
        (at(24), None),
    ]
    store = Store(spark, str(tmp_path))
    assert collect_sorted_tuples(store.read("choices")) == [("A", 420, 2, 1, 2, 10, 20)]
    assert collect_sorted_tuples(store.read("skipped_configs").select("config_id")) == [
        (1,)
    ]
    assert store.read("chart").count() == store.read("equity_curve").count() == 3


def test_shared_capital_distributes_symbols_across_partitions(
    spark, both_layouts, rows_per_task
):
    def compute_holdings():
        bars = priced_bars(
            create_df(spark, uniform_ticks + hot_key_ticks, "price_ticks")
        )
        return backtest_shared_capital(with_crossover_signals(bars, 1, 2)).holdings

    uniform_ticks = [
        (n, f"S{n // 4}", at(24 * (n % 4)), 1 + n, at(n)) for n in range(2400)
    ]
    hot_key_ticks = [(n, "BUSY", at(n - 2400), n, at(n)) for n in range(2400, 2490)]
    expected = compute_holdings()
    rows_per_task(80)
    result = compute_holdings()
    partition_ids = result.withColumn("task", spark_partition_id()).toPandas().task
    assert len(partition_ids) == 1804 and partition_ids.value_counts().max() < 160
    assert_same_rows(result, expected)
