"""Test that approximate jobs match exact results within their documented error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc
from pytest import approx

from barflow.operators import bootstrap, market, neighbours
from barflow.plans import common_sql as sql
from barflow.plans.evaluation import trade_bootstrap_interval
from barflow.plans.market import (
    active_symbols_approx,
    nearest_symbol_approx,
    return_quantiles_approx,
)
from tests.comparison import assert_same_rows, run_sql
from tests.rows import create_df, collect_sorted_tuples


def test_return_quantiles_are_within_rank_error(spark, odd_dir, both_layouts):
    exact = run_sql(
        odd_dir,
        f"""SELECT coalesce(sector, 'unknown'), ts::DATE, list(returns ORDER BY returns)
        FROM {sql.rolling_statistics(sql.bars())} LEFT JOIN instruments USING (symbol)
        WHERE returns IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (sector, day): returns
        for sector, day, returns in zip(*exact.to_pydict().values())
    }
    result = return_quantiles_approx(spark, odd_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in result:
        n, sorted_returns = row.n_returns, groups[row.sector, row.trade_date]
        for name, q in market.QUANTILES.items():
            allowed = [
                r
                for rank, r in enumerate(sorted_returns, 1)
                if abs(rank - q * n) <= n / 1000 + 1
            ]
            assert row[name] in allowed


def test_active_symbol_counts_are_exact_at_low_cardinality(spark, odd_dir):
    reference_sql = f"""
        WITH priced AS (SELECT symbol, ts::DATE AS trade_date FROM price_ticks WHERE {sql.HAS_VALID_PRICE})
        SELECT trade_date, count(*) AS n_rows, count(DISTINCT symbol) AS symbols_day, (
            SELECT count(DISTINCT symbol) FROM priced week
            WHERE week.trade_date BETWEEN today.trade_date - 6 AND today.trade_date) AS symbols_week
        FROM priced today GROUP BY trade_date"""
    assert_same_rows(
        active_symbols_approx(spark, odd_dir), run_sql(odd_dir, reference_sql)
    )


def test_high_cardinality_symbol_estimates_are_accurate_and_ignore_duplicates(spark):
    ticks_df = spark.range(300_000).selectExpr(
        "string(id) AS symbol",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 DAY * (id % 3 * 4) AS ts",
        "1D AS close",
    )
    estimates = collect_sorted_tuples(
        market.estimate_active_symbols(ticks_df).drop("n_rows")
    )
    exact_counts = [(100_000, 100_000), (100_000, 200_000), (100_000, 200_000)]
    assert [row[1:] for row in estimates] == [
        approx(counts, rel=0.05) for counts in exact_counts
    ]
    assert (
        collect_sorted_tuples(
            market.estimate_active_symbols(
                ticks_df.union(ticks_df).repartition(5)
            ).drop("n_rows")
        )
        == estimates
    )


def compute_correlation_gaps(result, returns_by_symbol):
    """Validate the reported correlations and return each one's gap to the symbol's best correlation."""
    symbol_index = {symbol: n for n, symbol in enumerate(returns_by_symbol)}
    corr_matrix = np.corrcoef(list(returns_by_symbol.values())) - 9 * np.eye(
        len(symbol_index)
    )
    assert sorted(row[0] for row in result) == sorted(symbol_index)
    for symbol, neighbour, corr in result:
        assert corr == approx(
            corr_matrix[symbol_index[symbol], symbol_index[neighbour]]
        )
    return np.array(
        [corr_matrix[symbol_index[symbol]].max() - corr for symbol, _, corr in result]
    )


def test_nearest_neighbour_search_is_exact_for_small_input(spark, odd_dir):
    eligible_returns_sql = f"""
        WITH returns AS {sql.daily_returns()}
        SELECT symbol, list(daily_return ORDER BY trade_date) FROM returns GROUP BY symbol
        HAVING count(*) = (SELECT count(DISTINCT trade_date) FROM returns)
            AND max(daily_return) - min(daily_return) > 1e-12"""
    returns_by_symbol = dict(
        zip(*run_sql(odd_dir, eligible_returns_sql).to_pydict().values())
    )
    assert (
        compute_correlation_gaps(
            nearest_symbol_approx(spark, odd_dir).collect(), returns_by_symbol
        ).max()
        < 1e-12
    )


def create_returns_df(spark, returns_by_symbol):
    rows = [
        (symbol, date(2024, 1, 1) + timedelta(day), value)
        for symbol, values in returns_by_symbol.items()
        for day, value in enumerate(values)
    ]
    return create_df(spark, rows, "symbol string, trade_date date, daily_return double")


def test_nearest_neighbour_search_is_within_tolerance_with_many_identical_series(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SYMBOLS_PER_STRETCH", 100)
    values = np.random.default_rng(5).normal(0, 0.02, (1500, 20))
    values[:500] = values[0]
    returns_by_symbol = {f"S{n}": returns for n, returns in enumerate(values)}
    returns_df = create_returns_df(spark, returns_by_symbol)
    result = collect_sorted_tuples(neighbours.find_nearest_symbols(returns_df))
    assert (compute_correlation_gaps(result, returns_by_symbol) <= 0.05).mean() >= 0.9
    assert (
        collect_sorted_tuples(
            neighbours.find_nearest_symbols(returns_df.repartition(3))
        )
        == result
    )


def test_single_eligible_symbol_has_no_neighbour(spark):
    returns_df = create_returns_df(
        spark, {"A": [0.1, 0.2], "FLAT": [0.1, 0.1], "SHORT": [0.1]}
    )
    assert neighbours.find_nearest_symbols(returns_df).isEmpty()


def test_crossover_trade_intervals_match_reference_bootstrap(spark, tiny_dir):
    closed_trades_sql = f"""SELECT symbol, list(growth) FROM {sql.trades()} WHERE exit_ts IS NOT NULL
        GROUP BY symbol HAVING count(*) >= 10"""
    growths_by_symbol = dict(
        zip(*run_sql(tiny_dir, closed_trades_sql).to_pydict().values())
    )
    result = trade_bootstrap_interval(spark, tiny_dir).collect()
    assert sorted(row.symbol for row in result) == sorted(growths_by_symbol) != []
    for row in result:
        growths = growths_by_symbol[row.symbol]
        means = (
            np.random.default_rng(0)
            .choice(growths, (50_000, len(growths)))
            .mean(axis=1)
        )
        assert (row.n_trades, row.mean_growth) == (
            len(growths),
            approx(np.mean(growths)),
        )
        assert 0.005 <= (means < row.mean_low).mean() <= 0.06
        assert 0.94 <= (means < row.mean_high).mean() <= 0.995


@pytest.mark.parametrize("block_size", [7, 1024])
def test_blockwise_resampling_matches_standard_bootstrap(
    spark, monkeypatch, cut_above, block_size
):
    monkeypatch.setattr(bootstrap, "TRADES_PER_BLOCK", block_size)
    # All variance is between blocks, and the number of 2s in a resample is binomially distributed.
    rows = [("A", n, 1 + (n >= 70)) for n in range(100)]
    rows += [("SAME", n, 1.5) for n in range(10)] + [
        ("FEW", n, n + 1) for n in range(9)
    ]
    trades_df = create_df(spark, rows, "symbol string, trade_no long, growth double")
    result = collect_sorted_tuples(bootstrap.bootstrap_mean_growth(trades_df))

    binomial_cdf = np.cumsum(
        [math.comb(100, k) * 0.3**k * 0.7 ** (100 - k) for k in range(101)]
    )
    bounds = 1 + np.searchsorted(binomial_cdf, [0.005, 0.06, 0.94, 0.995]) / 100
    (_, n_trades, mean, low, high), constant_growth_row = result
    assert (n_trades, mean, constant_growth_row) == (
        100,
        approx(1.3),
        ("SAME", 10, 1.5, 1.5, 1.5),
    )
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]

    cut_above(20)
    assert (
        collect_sorted_tuples(
            bootstrap.bootstrap_mean_growth(trades_df.orderBy(desc("trade_no")))
        )
        == result
    )
