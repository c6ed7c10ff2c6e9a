"""End-to-end backtest and sentiment pipelines over stored responses, and run request processing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barflow.operators import backtests, charts, requests
from barflow.operators.bars import get_latest_bars
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.frames import get_latest_rows
from barflow.operators.portfolio import INITIAL_CASH
from barflow.operators.series import Series
from barflow.plans.ingest import load_prices
from barflow.session import cached, materialize
from barflow.sources import payloads
from barflow.sources.store import Commit, Store, publish
from barflow.sources.tables import read_table

EQUITY_TAIL_ROWS = 5


def run(
    spark: SparkSession,
    data_dir: str,
    mode: str,
    source: str | None = None,
    output: str | None = None,
    *,
    symbols: Sequence[str] | None = None,
    bar_limit: int | None = None,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Run a pipeline and return its main table. ``mode`` and ``source`` are case-insensitive.

    Processes the full history of every symbol, unless restricted to ``symbols`` or to the latest
    ``bar_limit`` bars per symbol. Every run writes ``prices``, ``rejects`` and ``bars_loaded``,
    and commits all its tables atomically.

    * ``backtest`` reads ``source`` (quotes by default). It also writes ``report``, ``chart``,
      ``equity_curve`` and ``equity_tail``, using the given moving average windows and initial cash.
    * ``sentiment`` always reads quotes. It also writes ``snapshot`` and ``short_series``, which
      lists the symbols with too few bars for a snapshot.
    """
    mode = mode.lower()
    if mode not in requests.RUN_MODES:
        raise ValueError(
            f"Unknown mode {mode!r}; choose from {', '.join(requests.RUN_MODES)}."
        )
    if source is None or mode == "sentiment":
        source = payloads.DEFAULT_SOURCE
    validated_df = payloads.read_validated_payloads(
        spark, data_dir, source.lower()
    ).drop("candles")
    if symbols is not None:
        validated_df = validated_df.where(col("symbol").isin(*symbols))
    prices = payloads.get_latest_prices(validated_df)
    if bar_limit is not None:
        prices = get_latest_bars(prices, bar_limit).drop("recency")

    with Store(spark, output).commit() as commit:
        with cached(validated_df):
            commit.write(prices=prices, rejects=payloads.rejects(validated_df))
        bars = commit.read("prices").select("symbol", "ts", "close")
        series = Series.of(bars, ["symbol"], ["ts"], has_copies=False)
        if mode == "sentiment":
            return _write_sentiment_snapshot(series, commit)
        return _write_backtest_report(
            backtests.build_backtest_report(series, initial_cash, short, long), commit
        )


def _count_loaded_bars(store: Store) -> DataFrame:
    return store.read("prices").groupBy("symbol").agg(count("*").alias("n_bars"))


def _write_backtest_report(backtest: Series, commit: Commit) -> DataFrame:
    bar_columns = ["symbol", "ts", "close"]
    indicator_columns = [
        "returns",
        "rolling_mean",
        "rolling_std",
        "short_ma",
        "long_ma",
        "signal",
    ]
    commit.write(
        report=backtest.select(
            *bar_columns, *indicator_columns, "action", "portfolio_value"
        ),
        bars_loaded=_count_loaded_bars(commit),
    )
    report = commit.read("report")
    equity_curve = report.select("symbol", "ts", "action", "portfolio_value")
    commit.write(
        chart=report.select(*bar_columns, *charts.signal_markers()),
        equity_curve=equity_curve,
        equity_tail=get_latest_rows(equity_curve, EQUITY_TAIL_ROWS, order=["ts"]),
    )
    return report


def _write_sentiment_snapshot(series: Series, commit: Commit) -> DataFrame:
    commit.write(
        snapshot=backtests.build_sentiment_snapshot(series),
        bars_loaded=_count_loaded_bars(commit),
    )
    snapshot = commit.read("snapshot")
    commit.write(
        short_series=commit.read("bars_loaded").join(snapshot, "symbol", "left_anti")
    )
    return snapshot


def backtest_report_klines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the periodic schedule on klines, reporting features, crossovers and equity."""
    return run(spark, data_dir, "backtest", "klines", output)


def backtest_report_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the periodic schedule on quotes, reporting features, crossovers and equity."""
    return run(spark, data_dir, "backtest", "quotes", output)


def sentiment_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each symbol's latest features, sentiment, action and summary from quote responses."""
    return run(spark, data_dir, "sentiment", output=output)


def requested_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process every request in ``run_requests`` and write ``results``.

    An invalid request gets an error status and does not affect the others.
    """
    prices = materialize(load_prices(spark, data_dir))
    results = requests.process_requests(
        read_table(spark, data_dir, "run_requests"), prices
    )
    return publish(results, "results", output)
