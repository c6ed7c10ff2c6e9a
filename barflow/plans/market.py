"""Jobs for cross-sectional market and portfolio analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import correlation, market, neighbours
from barflow.operators.backtests import run_label_backtest
from barflow.operators.bars import compute_daily_returns, price_series, priced_bars
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.portfolio import INITIAL_CASH
from barflow.operators.shared_capital import backtest_shared_capital
from barflow.operators.signals import with_crossover_signals
from barflow.sources.store import publish
from barflow.sources.tables import read_table, read_ticks


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crossovers and symbols in rising or falling regimes, by sector and day."""
    signals = with_crossover_signals(priced_bars(read_ticks(spark, data_dir)))
    return market.compute_market_breadth(
        signals, read_table(spark, data_dir, "instruments")
    )


def book_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total end-of-day value of all label-driven accounts by sector."""
    bars = read_table(spark, data_dir, "labelled_bars").drop("instruction")
    instruments = read_table(spark, data_dir, "instruments")
    return market.compute_daily_portfolio_value(
        run_label_backtest(price_series(bars)), instruments
    )


def shared_capital_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest a single account rebalanced daily across all symbols in a rising regime.

    Positions in halted symbols are not rebalanced. Writes the result to ``holdings`` and the
    account value to ``equity_curve``, which also covers days with no positions.
    """
    signals = with_crossover_signals(
        priced_bars(read_ticks(spark, data_dir)), short, long
    )
    account = backtest_shared_capital(signals, initial_cash)
    return publish(
        account.holdings, "holdings", output, equity_curve=account.equity_curve
    )


def daily_top_movers(
    spark: SparkSession, data_dir: str, n_places: int = 10
) -> DataFrame:
    """List each day's biggest gainers and losers."""
    return market.get_top_movers(
        compute_daily_returns(read_ticks(spark, data_dir)), n_places
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the median daily return of all symbols."""
    return market.compute_market_beta(
        compute_daily_returns(read_ticks(spark, data_dir))
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated peer symbols, whose backtest results are not independent."""
    instruments = read_table(spark, data_dir, "instruments")
    return correlation.compute_peer_correlations(
        compute_daily_returns(read_ticks(spark, data_dir)), instruments
    )


def comoving_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into connected components of highly correlated peers."""
    instruments = read_table(spark, data_dir, "instruments")
    return correlation.find_comoving_clusters(
        compute_daily_returns(read_ticks(spark, data_dir)), instruments
    )


def nearest_symbol_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's approximate nearest neighbour by daily returns, as a proxy or hedge."""
    return neighbours.find_nearest_symbols(
        compute_daily_returns(read_ticks(spark, data_dir))
    )


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of bar returns by sector and day, for risk limits."""
    instruments = read_table(spark, data_dir, "instruments")
    return market.estimate_return_quantiles(
        priced_bars(read_ticks(spark, data_dir)), instruments
    )


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of priced symbols for each day and its trailing week."""
    return market.estimate_active_symbols(read_ticks(spark, data_dir))
