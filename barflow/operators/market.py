"""Cross-sectional analytics: sector and daily aggregates, and market-relative statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    stddev_pop,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    var_pop,
    when,
    xxhash64,
)

from barflow.functions.prices import varies
from barflow.operators import running
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.features import with_returns
from barflow.operators.series import Series
from barflow.session import materialize

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** HLL_LG_CONFIG_K, with a 0.8% standard error above that.
HLL_LG_CONFIG_K = 14


def _trade_date() -> Column:
    return col("ts").cast("date").alias("trade_date")


def _sector() -> Column:
    return coalesce("sector", lit("unknown")).alias("sector")


def compute_market_breadth(signals: Series, instruments: DataFrame) -> DataFrame:
    """Count crossovers and symbols closing in a rising or falling regime, per sector and day."""
    daily_signals = signals.aggregate(
        _trade_date(),
        regime=signals.latest("regime"),
        n_buys=count_if(col("signal") == "buy"),
        n_sells=count_if(col("signal") == "sell"),
    )
    return (
        daily_signals.join(instruments, "symbol", "left")
        .groupBy(_sector(), "trade_date")
        .agg(
            count("*").alias("n_symbols"),
            count_if(col("regime") == 1).alias("n_rising"),
            count_if(col("regime") == -1).alias("n_falling"),
            F.sum("n_buys").alias("n_buys"),
            F.sum("n_sells").alias("n_sells"),
        )
    )


def compute_daily_portfolio_value(
    backtest: Series, instruments: DataFrame
) -> DataFrame:
    """Aggregate a ledger into account count, invested count and total value per sector and day.

    Account state is forward-filled over days without a bar, up to the last date of any account.
    """
    state = backtest.latest(struct("in_market", "portfolio_value"))
    eod_states = materialize(backtest.aggregate(_trade_date(), state=state))
    max_date = eod_states.select(F.max("trade_date")).scalar()
    next_date = lead("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return (
        eod_states.withColumn("until", date_sub(next_date, 1))
        .withColumn("until", coalesce("until", max_date))
        .join(instruments, "symbol", "left")
        .withColumn("trade_date", explode(sequence("trade_date", "until")))
        .groupBy(_sector(), "trade_date")
        .agg(
            count("*").alias("n_accounts"),
            count_if("state.in_market").alias("n_invested"),
            F.sum("state.portfolio_value").alias("book_value"),
        )
    )


def get_top_movers(returns: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` gainers and losers by daily return, breaking ties by symbol."""
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        desc("move"), "symbol"
    )
    return (
        returns.where(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("move", F.abs(daily_return))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= n)
        .select("trade_date", "side", "place", "symbol", "close", "daily_return")
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the exact median return for each day.

    Spark's ``median`` would buffer all of a day's returns in one task's memory. Ranking them as a
    series avoids this.
    """
    ranked = (
        Series.of(returns, ["trade_date"], ["daily_return", "symbol"], has_copies=False)
        .running(rank=running.count())
        .overall(n=running.count())
    )
    is_median_row = F.abs(2 * col("rank") - col("n") - 1) <= 1
    return ranked.where(is_median_row).aggregate(market_return=avg("daily_return"))


def compute_market_beta(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each symbol's beta and correlation to the market from daily ``returns``."""
    returns = materialize(returns.select("symbol", "trade_date", "daily_return"))
    asset = col("daily_return")
    market = col("market_return")
    covariance = covar_pop(asset, market)
    beta = when(varies(asset), covariance / var_pop(market)).otherwise(0.0)
    correlation = when(
        varies(asset), covariance / (stddev_pop(asset) * stddev_pop(market))
    )
    # Market returns are safe to broadcast: one row per calendar day, regardless of symbol count.
    return (
        returns.join(
            broadcast(materialize(compute_market_returns(returns))), "trade_date"
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            when(varies(market), beta).alias("beta"),
            when(varies(market), correlation).alias("correlation"),
        )
        .where(col("n_days") >= min_days)
    )


def estimate_return_quantiles(bars: Series, instruments: DataFrame) -> DataFrame:
    """Compute the count and approximate ``QUANTILES`` of bar returns per sector and day."""
    returns = with_returns(bars).where(col("returns").isNotNull())
    quantiles = percentile_approx(
        "returns", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        returns.attach(instruments.select("symbol", "sector"))
        .rows.groupBy(_sector(), _trade_date())
        .agg(
            count("*").alias("n_returns"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_symbols(ticks: DataFrame) -> DataFrame:
    """Count priced rows per day and estimate distinct symbols for that day and its trailing week.

    Ticks are scanned once to build daily sketches. Each weekly estimate unions seven of them.
    """
    # Hash the symbol first because sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("symbol"), HLL_LG_CONFIG_K).alias("sketch")
    daily_sketches = (
        filter_priced_ticks(ticks)
        .groupBy(_trade_date())
        .agg(count("*").alias("n_rows"), sketch)
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("trade_date", col("age")).alias("trade_date"))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "symbols_day"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", HLL_LG_CONFIG_K)).alias(
                "symbols_week"
            ),
        )
        .where(col("n_rows").isNotNull())
    )
