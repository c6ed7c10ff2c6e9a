"""Jobs that evaluate signal quality and strategy performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.operators import evaluation
from barflow.operators.backtests import crossover_backtest
from barflow.operators.bars import build_hourly_bars, price_series, priced_bars
from barflow.operators.bootstrap import bootstrap_mean_growth
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.features import compute_tradable_features
from barflow.operators.repaint import audit_repainting
from barflow.operators.series import Series
from barflow.operators.signals import with_crossover_signals
from barflow.session import cached
from barflow.sources import payloads
from barflow.sources.store import publish
from barflow.sources.tables import read_table, read_ticks


def _load_crossover_signals(spark: SparkSession, data_dir: str) -> Series:
    return with_crossover_signals(priced_bars(read_ticks(spark, data_dir)))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crossover strategy's trades with their growth factor and best and worst prices."""
    return evaluation.extract_round_trip_trades(
        _load_crossover_signals(spark, data_dir)
    )


def trade_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for mean growth of closed crossover trades per symbol."""
    trades = round_trip_trades(spark, data_dir)
    return bootstrap_mean_growth(trades.where(col("exit_ts").isNotNull()))


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the length and growth of each symbol's rising, falling and neutral periods."""
    return evaluation.summarise_regime_periods(_load_crossover_signals(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's forward returns 1, 6 and 24 hours after its crossover signals."""
    return evaluation.compute_forward_returns(_load_crossover_signals(spark, data_dir))


def strategy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly crossover strategy's exposure, maximum drawdown and Sharpe ratio."""
    return evaluation.compute_risk_metrics(
        crossover_backtest(build_hourly_bars(read_ticks(spark, data_dir)))
    )


def fee_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly crossover strategy's net performance at several fee levels."""
    return evaluation.compute_fee_sensitivity(
        crossover_backtest(build_hourly_bars(read_ticks(spark, data_dir)))
    )


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold rule's confusion matrix by price band."""
    feature_series = compute_tradable_features(
        price_series(read_ticks(spark, data_dir))
    )
    return evaluation.compute_threshold_confusion_matrix(feature_series)


def channel_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each channel's bullish and bearish labels against the next 24 hours' price change."""
    notes = read_table(spark, data_dir, "market_notes")
    return evaluation.compute_channel_hit_rate(notes, read_ticks(spark, data_dir))


def hindsight_best_value(
    spark: SparkSession, data_dir: str, fee: float = 0.001
) -> DataFrame:
    """Compute the hindsight upper bound on the value of any all-in, all-out strategy."""
    return evaluation.compute_hindsight_optimum(
        priced_bars(read_ticks(spark, data_dir)), fee
    )


def signal_repaint_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Detect repainting by comparing live and final crossovers on each download's latest candle.

    Writes the result to ``audit`` and invalid responses to ``rejects``.
    """
    with cached(
        payloads.read_validated_payloads(spark, data_dir, "klines").drop("candles")
    ) as validated:
        audit = audit_repainting(payloads.extract_prices(validated), short, long)
        return publish(audit, "audit", output, rejects=payloads.rejects(validated))
