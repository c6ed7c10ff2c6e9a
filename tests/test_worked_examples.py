"""Small test cases with hand-calculated results. All API responses and market notes are synthetic."""

import json
import math
from datetime import date

from pytest import approx

from barflow.plans import backtests, evaluation, ingest, market, runs
from tests.rows import START, at, collect_sorted_tuples, write_tables


def ticks(*, step=1, **closes):
    rows = [
        (symbol, at(n * step), c)
        for symbol in closes
        for n, c in enumerate(closes[symbol])
    ]
    return [
        (seq, symbol, ts, close, ts) for seq, (symbol, ts, close) in enumerate(rows)
    ]


def candles(payload_id, closes):
    body = [
        [1_704_067_200_000 + 3_600_000 * h, 0, 0, 0, c, *[0] * 7]
        for h, c in enumerate(closes)
    ]
    return payload_id, "AUSD", START, json.dumps(body)


def quotes(closes):
    records = [
        {"timestamp": at(hour).isoformat(), "quote": {"USD": {"price": close}}}
        for hour, close in enumerate(closes)
    ]
    return 1, "A", START, json.dumps({"data": {"quotes": records}})


# The moving average crossover buys at 20 and sells at the third 1 (window sums: 43 and 193).
ROUND_TRIP_CLOSES = [10] * 19 + [20, 20, 1, 1, 1, 1]


def test_strategy_risk(spark, tmp_path):
    data_dir = write_tables(tmp_path, price_ticks=ticks(A=ROUND_TRIP_CLOSES))
    result = evaluation.strategy_risk(spark, data_dir)
    # 24 returns, all zero except one -0.95, have mean -0.95 / 24 and stddev 0.95 / sqrt(24).
    assert collect_sorted_tuples(result) == [
        ("A", 25, 4 / 25, approx(1 / 20), approx(-1 / math.sqrt(24)))
    ]


def test_fee_sensitivity(spark, tmp_path):
    data_dir = write_tables(tmp_path, price_ticks=ticks(A=ROUND_TRIP_CLOSES))
    zero_fee_row, *_, max_fee_row = collect_sorted_tuples(
        evaluation.fee_sensitivity(spark, data_dir)
    )
    # The buy incurs a fee of 5 and yields 49.75 units. Selling them at 1 incurs a fee of 0.24875.
    assert zero_fee_row == ("A", 0, 2, 0, approx(50))
    assert max_fee_row == ("A", 50, 2, approx(5.24875), approx(49.50125))


def test_walk_forward_selection(spark, tmp_path):
    # Four bars per week. Configs 1 and 3 buy at 2 and sell at the second 4, where config 2 buys.
    prices = ticks(A=[1, 2, 4, 8, 4, 2, 6, 6], step=42)
    windows = [(1, 2), (2, 1), (1, 2)]
    configs = [(n, "crossover", *pair, None, None) for n, pair in enumerate(windows, 1)]
    data_dir = write_tables(tmp_path, price_ticks=prices, strategy_configs=configs)
    result = backtests.walk_forward_selection(spark, data_dir)
    assert collect_sorted_tuples(result) == [("A", date(2024, 1, 8), 1, 4, 0.5)]


def test_market_beta(spark, tmp_path):
    def make_closes(amplitude):
        return [
            math.prod(1 + amplitude * (-1) ** day for day in range(n))
            for n in range(11)
        ]

    prices = ticks(
        FLAT=make_closes(0), MEDIAN=make_closes(0.1), WILD=make_closes(0.3), step=24
    )
    assert collect_sorted_tuples(
        market.market_beta(spark, write_tables(tmp_path, price_ticks=prices))
    ) == [
        ("FLAT", 10, 0, None),
        ("MEDIAN", 10, approx(1), approx(1)),
        ("WILD", 10, approx(3), approx(1)),
    ]


def test_channel_hit_rate(spark, tmp_path):
    # Price moves for bullish calls: 1 to 2, 3 to 2, 2 to 2, no start price, no end price. Bearish: 3 to 2.
    calls = [
        (0, "x", "Bullish"),
        (12, "x", "Bullish"),
        (24, "x", "Bullish"),
        (-1, "x", "Bullish"),
    ]
    calls += [(36, "x", "Bullish"), (13, None, "Bearish"), (0, "x", "Neutral")]
    notes = [(n, "A", at(hour), *call, "") for n, (hour, *call) in enumerate(calls)]
    prices = ticks(A=[1, 3, 2, 2], step=12)
    data_dir = write_tables(tmp_path, price_ticks=prices, market_notes=notes * 2)
    assert collect_sorted_tuples(evaluation.channel_hit_rate(spark, data_dir)) == [
        ("unknown", "SELL", 1, 1, 1, 1),
        ("x", "BUY", 5, 3, 1, 1 / 3),
    ]


def test_candle_revisions(spark, tmp_path):
    payloads = [
        candles(n, [7, close]) for n, close in enumerate([1, "1.0", None, 1], 1)
    ]
    result = ingest.candle_revisions(
        spark, write_tables(tmp_path, kline_payloads=payloads * 2)
    )
    assert collect_sorted_tuples(result) == [
        ("AUSD", at(1), 1, 1, 1, 2, 3),
        ("AUSD", at(1), 2, None, 3, 1, 4),
        ("AUSD", at(1), 3, 1, 4, 1, None),
    ]


def test_source_reconciliation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        kline_payloads=[candles(1, [100, 100, 100])],
        quote_payloads=[quotes([50, 101, 102])],
        instruments=[("AUSD", "A", None, None)],
    )
    assert collect_sorted_tuples(ingest.source_reconciliation(spark, data_dir)) == [
        ("AUSD", at(0), None, 50, None, "quote_only"),
        ("AUSD", at(1), 100, 101, 1.01, "agree"),
        ("AUSD", at(2), 100, 102, 1.02, "differ"),
        ("AUSD", at(3), 100, None, None, "kline_only"),
    ]


def test_requested_runs(spark, tmp_path):
    requests = [
        (1, at(99), "Backtest", "KLINES", "AUSD", None),
        (2, at(6), "backtest", "klines", "AUSD", 6),
        (3, at(99), "sentiment", "klines", "A", None),
        (4, at(99), "backtest", None, "A", 4),
        (5, at(99), "backtest", "ticks", "A", None),
    ]
    data_dir = write_tables(
        tmp_path,
        kline_payloads=[candles(1, [1, 1, 1, 1, 2, 4, 5, 8, 4])],
        quote_payloads=[quotes([1, 1, 1, 2, 3])],
        run_requests=requests,
    )
    # Request 1 buys at 2 and sells at 8. Request 2 keeps the bars closing at 4 and 5, and buys at 4.
    assert collect_sorted_tuples(runs.requested_runs(spark, data_dir)) == [
        (1, "ok", 5, -0.5, "SELL", approx(4000)),
        (2, "ok", 2, 0.25, "BUY", approx(1250)),
        (3, "ok", 1, 0.5, "BUY", None),
        (4, "no_data", 0, None, None, None),
        (5, "bad_source", 0, None, None, None),
    ]
