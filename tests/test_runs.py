"""Tests for end-to-end runs, job output tables and the CLI."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow import cli
from barflow.operators.requests import validate_requests
from barflow.plans import backtests, backtests_sql, ingest, ingest_sql, runs, runs_sql
from barflow.plans.catalogue import discover_jobs
from barflow.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    START,
    at,
    columns,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


def execute(spark, data_dir, output_dir, *argv):
    args = cli.parse_arguments([*argv, "--data", data_dir, "--output", str(output_dir)])
    return cli.execute(spark, args), Store(spark, str(output_dir))


def test_backtest_run_writes_all_output_tables(spark, odd_dir, tmp_path):
    report, store = execute(spark, odd_dir, tmp_path, "BackTest", "KLINES")
    report_sql = runs_sql.BACKTEST_REPORT_KLINES
    assert_same_rows(report, run_sql(odd_dir, report_sql))
    queries_by_table = {
        "prices": ingest_sql.KLINE_PRICES,
        "bars_loaded": f"""
            SELECT symbol, count(*) AS n_bars FROM ({ingest_sql.KLINE_PRICES}) GROUP BY symbol""",
        "equity_curve": f"SELECT symbol, ts, action, portfolio_value FROM ({report_sql})",
        "equity_tail": f"""
            SELECT symbol, ts, action, portfolio_value,
                (rank() OVER (PARTITION BY symbol ORDER BY ts DESC))::INT AS recency
            FROM ({report_sql}) QUALIFY recency <= 5""",
        "chart": f"""
            SELECT symbol, ts, close, if(signal = 'buy', close, NULL) AS buy_marker,
                if(signal = 'sell', close, NULL) AS sell_marker
            FROM ({report_sql})""",
        "rejects": f"""
            SELECT DISTINCT * FROM kline_payloads
            JOIN ({ingest_sql.KLINE_REJECTS}) USING (payload_id, symbol)""",
    }
    assert store.table_names == sorted([*queries_by_table, "report"])
    for name, query in queries_by_table.items():
        assert_same_rows(store.read(name), run_sql(odd_dir, query))


def test_run_applies_symbol_filter_and_bar_limit(spark, odd_dir, tmp_path):
    filter_args = ["--symbols", "H", "--bar-limit", "30"]
    report, store = execute(spark, odd_dir, tmp_path, "backtest", *filter_args)
    latest_sql = (
        f"FROM ({ingest_sql.QUOTE_PRICES}) WHERE symbol = 'H' ORDER BY ts DESC LIMIT 30"
    )
    assert_same_rows(store.read("prices"), run_sql(odd_dir, latest_sql))
    assert 0 < report.count() <= 26
    assert report.orderBy("ts").first().portfolio_value == pytest.approx(1000)


def test_sentiment_run_reports_short_series_and_rejects(spark, tmp_path):
    # Both responses are synthetic.
    quote = {"timestamp": "2024-01-01T00:00:00", "quote": {"USD": {"price": 1}}}
    single_quote_body = json.dumps({"data": {"quotes": [quote]}})
    responses = [(1, "SHORT", START, single_quote_body), (2, "BROKEN", START, "<html>")]
    data_dir = write_tables(tmp_path / "data", quote_payloads=responses)
    snapshot, store = execute(
        spark, data_dir, tmp_path / "out", "SENTIMENT", "anything"
    )
    assert snapshot.isEmpty()
    assert collect_sorted_tuples(store.read("short_series")) == [("SHORT", 1)]
    assert collect_sorted_tuples(store.read("rejects").select("symbol", "reason")) == [
        ("BROKEN", "malformed")
    ]


@pytest.mark.parametrize("words", [["forecast", "quotes"], ["backtest", "ticks"]])
def test_unknown_mode_or_source_raises(spark, odd_dir, words):
    with pytest.raises(ValueError, match="Unknown"):
        runs.run(spark, odd_dir, *words)
    with pytest.raises(SystemExit):
        cli.parse_arguments([*words, "--data", "a", "--output", "b"])


@pytest.mark.parametrize(
    "job", [backtests.sentiment_backtest, backtests.portfolio_ledger]
)
def test_missing_close_column_raises(spark, odd_dir, tmp_path, job):
    bars = pq.read_table(f"{odd_dir}/labelled_bars.parquet")
    pq.write_table(bars.drop_columns("close"), tmp_path / "labelled_bars.parquet")
    with pytest.raises(ValueError, match="no column 'close'"):
        job(spark, str(tmp_path))


def test_requests_are_lower_cased_but_not_trimmed_or_normalised(spark):
    inputs = [
        ("BAC\N{KELVIN SIGN}TEST", "Klines"),
        ("ſentiment", None),
        ("backtest", "quotes "),
    ]
    rows = [
        (n, START, mode, source, "A", None) for n, (mode, source) in enumerate(inputs)
    ]
    validated = columns(
        validate_requests(create_df(spark, rows, "run_requests")), "request_id"
    )
    assert validated["fault"] == [None, "bad_mode", "bad_source"]


def test_backtest_source_defaults_to_quotes():
    assert (
        cli.parse_arguments(["backtest", "--data", "a", "--output", "b"]).source
        == "quotes"
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_output_table_defaults_to_job_name(spark, odd_dir, tmp_path):
    _, store = execute(spark, odd_dir, tmp_path, "recent_history", "--n-bars", "2")
    assert store.read("recent_history").select(F.max("recency")).first() == (2,)


@pytest.fixture(scope="module")
def quarter_hours(tmp_path_factory) -> str:
    """Write tables of eight synthetic 15-minute bars and return their directory."""
    closes = [4, 4, 4, 4, 4, 5, 10, 8]
    start_ms = 1_704_067_200_000
    interval_ms = 900_000
    candles = [
        [
            start_ms + n * interval_ms,
            *[close] * 4,
            1,
            start_ms + (n + 1) * interval_ms - 1,
            1,
            1,
            0,
            0,
            0,
        ]
        for n, close in zip([0, 1, 2, 3, 4, 5, 6, 8], closes)
    ]
    return write_tables(
        tmp_path_factory.mktemp("quarter_hours"),
        price_ticks=[
            (n, "A", at(n / 4), close, START) for n, close in enumerate(closes)
        ],
        labelled_bars=[
            (n, "A", at(n / 4), close, None, "buy") for n, close in enumerate(closes)
        ],
        kline_payloads=[(1, "A", START, json.dumps(candles))],
    )


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("moving_averages --short 1 --long 7", "long_ma", [None] * 6 + [5, 39 / 7]),
        ("ma_regime --short 1 --long 2", "regime", [0] * 5 + [1, 1, -1]),
        ("regime_edges --short 1 --long 2", "seq", [5, 7]),
        ("signal_events --short 1 --long 2", "signal", ["buy", "sell"]),
        ("chart_series --short 1 --long 2", "buy_marker", [None, 5, None, None]),
        (
            "crossover_backtest --short 1 --long 2 --initial-cash 5",
            "portfolio_value",
            [5] * 6 + [10, 8],
        ),
        ("backtest klines --short 1 --long 2", "signal", [None, "buy", None, "sell"]),
        ("backtest klines --initial-cash 4", "portfolio_value", [4, 5, 10, 8]),
        ("directional_accuracy --initial-cash 7", "final_value", [7]),
        ("final_value --initial-cash 3", "final_value", [6]),
        ("interval_closes --interval-minutes 30", "close", [4, 4, 5, 8]),
        ("candle_audit --interval-minutes 15", "fault", []),
        ("candle_gaps --interval-minutes 15", "gap_start", [at(1.75)]),
    ],
)
def test_cli_options_are_passed_to_job(
    spark, quarter_hours, tmp_path, command, column, expected
):
    result, _ = execute(spark, quarter_hours, tmp_path, *command.split())
    assert columns(result, result.columns[1])[column] == expected


def test_ingest_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        manifest = ingest.payload_folder_ingest(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_same_rows(manifest, run_sql(odd_dir, ingest_sql.PAYLOAD_FOLDER_INGEST))
    assert_same_rows(store.read("prices"), run_sql(odd_dir, ingest_sql.LOAD_PRICES))
    assert (
        store.read("rejects").count() == manifest.where("status = 'rejected'").count()
    )


def test_threshold_backtest_summary_uses_initial_cash(spark, odd_dir, tmp_path):
    _, store = execute(
        spark, odd_dir, tmp_path, "threshold_backtest", "--initial-cash", "250"
    )
    summary = store.read("summary").withColumn("final_value", 4 * col("final_value"))
    assert_same_rows(summary, run_sql(odd_dir, backtests_sql.DIRECTIONAL_ACCURACY))


def test_ledger_writes_all_skipped_bars_to_unpriced_table(spark, odd_dir, tmp_path):
    ledger_df = backtests.portfolio_ledger(spark, odd_dir, str(tmp_path))
    unpriced_df = Store(spark, str(tmp_path)).read("unpriced_bars")
    assert_same_rows(
        ledger_df.select("seq").union(unpriced_df.select("seq")),
        run_sql(odd_dir, "SELECT DISTINCT seq FROM labelled_bars"),
    )
