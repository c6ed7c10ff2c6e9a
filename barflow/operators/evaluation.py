"""Signal and strategy evaluation: trades, risk, fees, hit rates and the hindsight optimum."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from barflow.functions.prices import EPSILON, ratio_or_zero
from barflow.functions.sentiment import label_to_action
from barflow.functions.signals import realised_direction, threshold_signal
from barflow.functions.times import DAY, HOUR
from barflow.operators import running
from barflow.operators.asof import asof_join
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.features import with_returns
from barflow.operators.portfolio import (
    INITIAL_CASH,
    with_positions,
    validate_initial_cash,
)
from barflow.operators.scans import Steps, reduce_series
from barflow.operators.series import Series

FEE_LEVELS_BPS = (0, 1, 10, 50)
HORIZON_HOURS = (1, 6, 24)


def extract_round_trip_trades(signals: Series) -> DataFrame:
    """Return one row per trade, from a buy to the next sell. Open trades end at the last bar."""
    fill, close = col("fill"), col("close")
    numbered = with_positions(signals).running(
        trade_no=running.count(fill == "buy"), bar_no=running.count()
    )
    entry_price = min_by(close, "bar_no")
    return numbered.where(col("in_market") | col("was_in_market")).aggregate(
        "trade_no",
        entry_ts=F.min("ts"),
        entry_price=entry_price,
        exit_ts=F.max(when(fill == "sell", col("ts"))),
        exit_price=F.max(when(fill == "sell", close)),
        bars_held=count("*") - 1,
        growth=max_by(close, "bar_no") / entry_price,
        lowest_close=F.min(close),
        highest_close=F.max(close),
    )


def summarise_regime_periods(signals: Series) -> DataFrame:
    """Return one row per contiguous period of a moving-average regime, including warm-up."""
    n_changes = running.count(col("regime") != col("previous_regime"))
    return signals.running(n_changes=n_changes).aggregate(
        (col("n_changes") + 1).alias("spell_no"),
        "regime",
        start_ts=F.min("ts"),
        end_ts=F.max("ts"),
        n_bars=count("*"),
        growth=signals.latest("close") / min_by("close", struct(*signals.order)),
    )


def compute_risk_metrics(backtest: Series) -> DataFrame:
    """Compute ``exposure``, ``trough_ratio`` and the per-bar ``sharpe`` ratio for each series."""
    with_peak = with_returns(backtest).running(
        peak=running.highest(col("portfolio_value"))
    )
    strategy_return = col("returns") * col("was_in_market").cast("int")
    volatility = stddev_samp(strategy_return)
    return with_peak.aggregate(
        n_bars=count("*"),
        exposure=avg(col("in_market").cast("int")),
        trough_ratio=F.min(col("portfolio_value") / col("peak")),
        sharpe=when(volatility >= EPSILON, avg(strategy_return) / volatility),
    )


def compute_fee_sensitivity(
    backtest: Series, levels_bps: Sequence[int] = FEE_LEVELS_BPS
) -> DataFrame:
    """Compute ``n_fills``, ``fees_paid`` and ``final_value`` per series and fee level.

    Fees do not affect trade timing. Each fill only reduces the portfolio value by a constant
    factor, so all fee levels can be derived from a single zero-fee backtest.
    """
    is_fill = col("fill").isNotNull()
    value = col("portfolio_value")
    numbered = backtest.running(fill_no=running.count(is_fill))
    n_fills = count_if(is_fill)

    levels = []
    for bps in levels_bps:
        fee = bps / 10_000
        notional = when(is_fill, value * F.pow(1 - fee, col("fill_no") - 1)).otherwise(
            0.0
        )
        levels.append(
            struct(
                lit(bps).alias("fee_bps"),
                n_fills.alias("n_fills"),
                (fee * F.sum(notional)).alias("fees_paid"),
                (numbered.latest(value) * F.pow(1 - fee, n_fills)).alias("final_value"),
            )
        )
    return numbered.aggregate(levels=array(*levels)).select(
        *backtest.keys, inline("levels")
    )


def compute_threshold_confusion_matrix(features: Series) -> DataFrame:
    """Count predicted versus actual directions by ``price_band`` for two rules.

    ``raw`` is the threshold rule. ``scaled`` first divides the standard deviation by the mean
    price to make it dimensionless.
    """
    returns = col("returns")
    rolling_std = col("rolling_std")
    close = col("close")
    predictions = features.running(
        raw=running.previous(threshold_signal(returns, rolling_std)),
        scaled=running.previous(
            threshold_signal(returns, rolling_std / col("rolling_mean"))
        ),
    )
    band = when(close < 1, "low").when(close < 100, "middle").otherwise("high")
    return (
        predictions.where(col("raw").isNotNull())
        .with_columns(price_band=band, actual=realised_direction(returns))
        .select("raw", "scaled", "price_band", "actual")
        .unpivot(["price_band", "actual"], ["raw", "scaled"], "rule_name", "signal")
        .groupBy("rule_name", "price_band", "signal", "actual")
        .agg(count("*").alias("n_bars"))
    )


def compute_forward_returns(
    signals: Series, horizons: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Compute hit counts and mean forward growth per series, signal and horizon in hours.

    Each signal is exploded to its target times within its own series and matched with the last
    close as of each target. Targets after the last bar are skipped.
    """
    if min(horizons) < 1:
        raise ValueError("A horizon must be at least one hour.")
    horizon = col("horizon_hours")
    signal = col("signal")
    hour_offsets = when(signal.isin("buy", "sell"), lit([0, *horizons])).otherwise(
        lit([0])
    )
    with_forward_close = (
        signals.overall(last_ts=running.highest(col("ts")))
        .with_columns(horizon_hours=explode(hour_offsets))
        .with_columns(target=col("ts") + horizon * HOUR)
        .where(col("target") <= col("last_ts"))
        .reordered("target", "horizon_hours", signals.order[-1])
        .running(later_close=running.last(when(horizon == 0, col("close"))))
    )
    growth = col("later_close") / col("close")
    return with_forward_close.where(horizon > 0).aggregate(
        "signal",
        "horizon_hours",
        n_signals=count("*"),
        n_right=count_if(signal == realised_direction(growth - 1)),
        mean_growth=avg(growth),
    )


def compute_channel_hit_rate(
    notes: DataFrame, ticks: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """Compute the directional accuracy of bullish and bearish notes per channel and action.

    Each call is scored by comparing the last close as of its posting time with the last close in
    the following ``horizon``.
    """
    calls = notes.select(
        "note_id",
        "symbol",
        "posted_at",
        coalesce("channel", lit("unknown")).alias("channel"),
        label_to_action(col("sentiment")).alias("action"),
        explode(array("posted_at", col("posted_at") + horizon)).alias("at"),
    ).where(col("action") != "HOLD")
    priced_calls = asof_join(
        calls, filter_priced_ticks(ticks), ("at", "note_id"), ("ts", "seq"), "bar"
    )
    outcomes = priced_calls.aggregate(
        "note_id",
        "channel",
        "action",
        start=F.max(when(col("at") == col("posted_at"), col("bar.close"))),
        end=F.max(when(col("bar.ts") > col("posted_at"), col("bar.close"))),
    )
    price_change = col("end") - col("start")
    n_correct = count_if(
        when(col("action") == "BUY", price_change > 0).otherwise(price_change < 0)
    )
    return outcomes.groupBy("channel", "action").agg(
        count("*").alias("n_calls"),
        count(price_change).alias("n_scored"),
        n_correct.alias("n_correct"),
        ratio_or_zero(n_correct, count(price_change)).alias("accuracy"),
    )


def compute_hindsight_optimum(
    bars: Series, fee: float = 0.001, initial_cash: float = INITIAL_CASH
) -> DataFrame:
    """Compute ``best_value`` per series: the maximum final cash of any all-in, all-out strategy.

    Each trade incurs a proportional ``fee``. Each bar is a 2 x 2 transition matrix of log gains
    between holding cash and holding units. The matrices are composed by max-plus multiplication,
    which selects the best intermediate state.
    """
    validate_initial_cash(initial_cash)
    log_fee_factor = math.log1p(-fee)
    log_close = log("close")
    transition = {
        "n_bars": lit(1),
        "cash_to_cash": lit(0),
        "cash_to_units": log_fee_factor - log_close,
        "units_to_cash": log_fee_factor + log_close,
        "units_to_units": lit(0),
    }
    return reduce_series(bars, transition, _compose_gains).select(
        *bars.keys,
        col("n_bars").cast("long"),
        (initial_cash * exp("cash_to_cash")).alias("best_value"),
    )


def _compose_gains(earlier: Steps, later: Steps) -> Steps:
    composed = {"n_bars": earlier["n_bars"] + later["n_bars"]}
    for start, end in product(("cash", "units"), repeat=2):
        composed[f"{start}_to_{end}"] = np.maximum(
            earlier[f"{start}_to_cash"] + later[f"cash_to_{end}"],
            earlier[f"{start}_to_units"] + later[f"units_to_{end}"],
        )
    return composed
