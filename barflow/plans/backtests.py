"""Jobs that backtest a strategy on every symbol, each with its own all-in, all-out account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions.prices import is_valid_price
from barflow.operators import backtests, charts, portfolio, sweeps, trailing_stop
from barflow.operators.bars import (
    BAR_KEY_COLUMNS,
    resample_closes,
    build_hourly_bars,
    price_series,
    priced_bars,
    tail,
)
from barflow.operators.cutting import repartition_by_row_count
from barflow.operators.features import FEATURE_WINDOW, LONG_WINDOW, SHORT_WINDOW
from barflow.operators.portfolio import INITIAL_CASH
from barflow.session import materialize
from barflow.sources.store import Store, publish
from barflow.sources.tables import read_table, read_ticks


def _read_labelled_bars(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(
        spark, data_dir, "labelled_bars", *BAR_KEY_COLUMNS, "close", column
    )


def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Predict from each bar's features, trade one bar later and score the predictions.

    Writes the result to ``bars``, and each symbol's accuracy and final value to ``summary``.
    """
    series = price_series(read_ticks(spark, data_dir))
    ledger = backtests.threshold_backtest(series, initial_cash=initial_cash)
    prediction_cols = ["close", "returns", "rolling_std", "signal", "actual"]
    with Store(spark, output).commit() as commit:
        commit.write(
            bars=ledger.select(
                *BAR_KEY_COLUMNS, *prediction_cols, "cash", "units", "portfolio_value"
            )
        )
        commit.write(summary=backtests.score_predictions(commit.read("bars")))
        return commit.read("bars")


def directional_accuracy(
    spark: SparkSession,
    data_dir: str,
    window: int = FEATURE_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Summarise the threshold strategy per symbol: prediction counts, accuracy and final value."""
    series = price_series(read_ticks(spark, data_dir))
    return backtests.summarise_threshold_backtest(series, window, initial_cash)


def sentiment_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest the sentiment labels with same-bar execution and write ``equity_curve``."""
    series = price_series(_read_labelled_bars(spark, data_dir, "sentiment"))
    ledger = backtests.run_label_backtest(series, initial_cash=initial_cash)
    curve = ledger.select(
        *BAR_KEY_COLUMNS, "close", "sentiment", "action", "fill", "portfolio_value"
    )
    return publish(curve, "equity_curve", output)


def equity_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest the repeating schedule, a price-independent baseline, and write ``equity_curve``."""
    ledger = backtests.run_schedule_backtest(
        price_series(read_ticks(spark, data_dir)), initial_cash
    )
    curve = ledger.select(
        *BAR_KEY_COLUMNS, "step", "sentiment", "action", "portfolio_value"
    )
    return publish(curve, "equity_curve", output)


def equity_tail(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the last ``n_rows`` of each symbol's equity curve under the repeating schedule."""
    ledger = backtests.run_schedule_backtest(price_series(read_ticks(spark, data_dir)))
    return tail(ledger, n_rows).select(
        *BAR_KEY_COLUMNS, "recency", "action", "portfolio_value"
    )


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill and resulting position state for each labelled bar's instruction."""
    bars = priced_bars(_read_labelled_bars(spark, data_dir, "instruction"))
    return portfolio.with_positions(bars, "instruction").select(
        *BAR_KEY_COLUMNS, "instruction", "fill", "in_market"
    )


def portfolio_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Compute fills, holdings and mark-to-market value from the labelled bars' instructions.

    Writes the result to ``ledger``, and bars without a valid price to ``unpriced_bars``.
    """
    labelled_bars = _read_labelled_bars(spark, data_dir, "instruction")
    ledger = portfolio.ledger(
        priced_bars(labelled_bars), "instruction", initial_cash
    ).select(
        *BAR_KEY_COLUMNS,
        "close",
        "fill",
        "in_market",
        "entry_price",
        "cash",
        "units",
        "portfolio_value",
    )
    unpriced_bars = labelled_bars.where(~is_valid_price(col("close"))).dropDuplicates(
        ["seq"]
    )
    return publish(ledger, "ledger", output, unpriced_bars=unpriced_bars)


def final_value(
    spark: SparkSession, data_dir: str, initial_cash: float = INITIAL_CASH
) -> DataFrame:
    """Return each symbol's final portfolio value after applying the labelled bars' instructions."""
    bars = priced_bars(_read_labelled_bars(spark, data_dir, "instruction"))
    return backtests.get_final_values(
        portfolio.ledger(bars, "instruction", initial_cash)
    )


def trailing_stop_backtest(
    spark: SparkSession,
    data_dir: str,
    stop_level: float = 0.95,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest the labelled bars' instructions, stopping out below ``stop_level`` times the peak."""
    bars = priced_bars(_read_labelled_bars(spark, data_dir, "instruction"))
    return trailing_stop.backtest_trailing_stop(
        bars, "instruction", stop_level, initial_cash
    )


def crossover_backtest(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Backtest moving-average crossovers with same-bar execution against buy-and-hold."""
    bars = backtests.with_buy_and_hold_value(
        priced_bars(read_ticks(spark, data_dir)), initial_cash
    )
    ledger = backtests.crossover_backtest(bars, initial_cash, short, long)
    return ledger.select(
        *BAR_KEY_COLUMNS, "close", "signal", "fill", "portfolio_value", "hold_value"
    )


def note_driven_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade each bar on the action parsed from its symbol's latest note in the last 24 hours."""
    notes = read_table(spark, data_dir, "market_notes")
    ledger = backtests.run_note_backtest(read_ticks(spark, data_dir), notes)
    return ledger.select(*BAR_KEY_COLUMNS, "note_id", "action", "portfolio_value")


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the threshold, crossover, schedule and buy-and-hold strategies for each symbol."""
    return backtests.compare_strategies(price_series(read_ticks(spark, data_dir)))


def crossover_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest every crossover config on every symbol.

    Writes the result to ``results``, and the configs that were not run to ``skipped_configs``.
    """
    configs = read_table(spark, data_dir, "strategy_configs")
    results = sweeps.run_crossover_sweep(
        priced_bars(read_ticks(spark, data_dir)), configs
    )
    skipped = sweeps.skipped_configs(configs, "crossover")
    return publish(results, "results", output, skipped_configs=skipped)


def threshold_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest and score every threshold config on every symbol.

    Writes the result to ``results``, and the configs that were not run to ``skipped_configs``.
    """
    configs = read_table(spark, data_dir, "strategy_configs")
    results = sweeps.run_threshold_sweep(
        price_series(read_ticks(spark, data_dir)), configs
    )
    skipped = sweeps.skipped_configs(configs, "threshold")
    return publish(results, "results", output, skipped_configs=skipped)


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best crossover config per week and evaluate it on the next week."""
    configs = read_table(spark, data_dir, "strategy_configs")
    return sweeps.run_walk_forward(
        build_hourly_bars(read_ticks(spark, data_dir)), configs
    )


def tuned_backtest_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval_minutes: Sequence[int] = (15, 60, 240),
) -> DataFrame:
    """Backtest every crossover config at multiple bar intervals and report each symbol's best run.

    Writes the returned ``report``, its ``chart`` and ``equity_curve``, each symbol's selected
    parameters and final value as ``choices``, and the ``skipped_configs``. Selection is in-sample.
    """
    configs = read_table(spark, data_dir, "strategy_configs")
    closes = materialize(resample_closes(read_ticks(spark, data_dir), interval_minutes))
    n_closes = closes.count()
    with Store(spark, output).commit() as commit:
        commit.write(
            choices=sweeps.select_best_crossover_runs(
                repartition_by_row_count(closes, ["symbol"], n_closes), configs
            ),
            skipped_configs=sweeps.skipped_configs(configs, "crossover"),
        )
        closes_by_series = repartition_by_row_count(
            closes, sweeps.INTERVAL_SERIES, n_closes
        )
        bars = sweeps.backtest_selected_runs(closes_by_series, commit.read("choices"))
        key_cols = [
            "symbol",
            col("ts").alias("bar_start"),
            "interval_minutes",
            "config_id",
        ]
        chart_cols = ["close", "short_ma", "long_ma", *charts.signal_markers()]
        commit.write(report=bars.select(*key_cols, *chart_cols, "portfolio_value"))
        report = commit.read("report")
        commit.write(
            chart=report.drop("portfolio_value"),
            equity_curve=report.select("symbol", "bar_start", "portfolio_value"),
        )
        return report
