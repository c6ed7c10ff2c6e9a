"""Test peer correlations and clustering, including peer groups that span multiple blocks."""

import random
from datetime import date, timedelta

import pytest
from pytest import approx

from barflow.operators import correlation
from barflow.operators.components import connected_components
from barflow.plans import market, market_sql
from tests.comparison import assert_same_rows, run_sql
from tests.rows import create_df, collect_sorted_tuples


@pytest.mark.parametrize("job", [market.peer_correlations, market.comoving_clusters])
def test_matches_reference_sql_with_small_blocks(
    spark, sample_dir, monkeypatch, cut_above, job
):
    monkeypatch.setattr(correlation, "SYMBOLS_PER_BLOCK", 3)
    cut_above(10)
    expected = run_sql(sample_dir, getattr(market_sql, job.__name__.upper()))
    assert_same_rows(job(spark, sample_dir), expected)


def test_correlation_uses_only_overlapping_days_despite_extreme_returns(spark):
    small_returns = [1e-9 * (day % 3) for day in range(10)]
    returns_by_symbol = {
        "A": small_returns,
        "HUGE_ELSEWHERE": small_returns + [1e6] * 11,
        "FLAT_WHEN_SHARED": [0.5] * 10 + [None] * 11 + [0.7],
        "NINE_DAYS": small_returns[:9] + [None] * 13 + [0.1],
    }
    rows = [
        (symbol, date(2024, 1, 1) + timedelta(day), value)
        for symbol, values in returns_by_symbol.items()
        for day, value in enumerate(values)
        if value is not None
    ]
    returns_df = create_df(
        spark, rows, "symbol string, trade_date date, daily_return double"
    )
    instruments_df = create_df(
        spark, [(symbol, None, None, 1) for symbol in returns_by_symbol], "instruments"
    )
    pairs_df = correlation.compute_peer_correlations(returns_df, instruments_df)
    assert collect_sorted_tuples(pairs_df) == [
        (1, "A", "HUGE_ELSEWHERE", 10, approx(1))
    ]


def test_connected_components_handles_long_path_cycle_and_self_loop(spark):
    path_nodes = random.Random(2).sample(range(100, 300), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), (1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    components_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(components_df) == [
        (2, 1),
        (3, 1),
        *((node, 100) for node in range(101, 300)),
    ]
