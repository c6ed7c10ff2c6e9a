"""Generate a small market dataset covering edge cases and data quality issues.

All symbols, prices, notes and malformed responses are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from barflow.functions.sentiment import LABELS

FIRST_DAY = datetime(2024, 2, 26)
DAYS = 16
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

BAD_CLOSES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_LABELS = [None, "", "bullish", " Neutral", "Bearish then Bullish", "Ｂullish"]
INSTRUCTIONS = ["buy", "sell", "BUY", "Sell", "hold", "hold", " buy", "ſell", "", None]
TEXTS = ["Buy now", "bestseller", "sell, then BUY", "b u y", "ＢＵＹ", "wait\nand see"]
WORDLESS_TEXTS = ["?!", " ", None]
DELAYS = [
    *(timedelta(seconds=s) for s in (0, 1, 2, 5, 30, 90, 600, 601, -3, -7200)),
    70 * MINUTE,
]

PEERS = ["PEER1", "PEER2", "peer3", "ＰＥＥＲ", "𝐏EER"]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables. The feed tables contain duplicates and are in random order."""
    rng = random.Random(7)
    prices = _generate_prices(rng)
    feeds = {
        "price_ticks": _generate_ticks(rng, prices),
        "labelled_bars": _generate_labelled_bars(rng, prices),
        "market_notes": _generate_notes(rng, prices),
        "kline_payloads": _generate_payloads(
            rng, ["HOT", "PEER1", "UNLISTED"], _generate_kline_body, _BAD_KLINES
        ),
        "quote_payloads": _generate_payloads(
            rng, ["H", "P", "STRAY"], _generate_quote_body, _BAD_QUOTES
        ),
    }
    for rows in feeds.values():
        rows += rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * 50
        rng.shuffle(rows)
    return feeds | {
        "instruments": _INSTRUMENTS,
        "run_requests": _generate_requests(rng),
        "strategy_configs": _CONFIGS,
    }


def _generate_prices(rng: random.Random) -> list[tuple[str, datetime, float | None]]:
    def sample_timestamps(
        n: int, start_day: int = 0, end_day: int = DAYS
    ) -> list[datetime]:
        slots = range(start_day * 144, end_day * 144)
        return [FIRST_DAY + 10 * MINUTE * rng.choice(slots) for _ in range(n)]

    def generate_random_walk(
        symbol: str, timestamps: list[datetime], price: float, volatility: float
    ) -> list[tuple]:
        rows = []
        for ts in sorted(timestamps):
            price *= math.exp(rng.gauss(0, volatility)) if rng.random() < 0.9 else 1
            anomaly_draw = rng.random()
            close = (
                rng.choice(BAD_CLOSES)
                if anomaly_draw < 0.03
                else price * (8 if anomaly_draw < 0.04 else 1)
            )
            rows.append((symbol, ts, close))
        return rows

    tied_timestamps = [FIRST_DAY + 100 * HOUR] * 120
    dst_gap_timestamps = [
        datetime(2024, 3, 10, 2, minute, 0, 250) for minute in range(0, 60, 5)
    ]
    rows = [
        *generate_random_walk(
            "HOT",
            sample_timestamps(400) + tied_timestamps + dst_gap_timestamps,
            0.9,
            0.02,
        ),
        *generate_random_walk("PENNY", sample_timestamps(120), 0.002, 0.05),
        *generate_random_walk("DEAR", sample_timestamps(120), 30_000, 1e-5),
        *generate_random_walk(
            "HALTED", sample_timestamps(40, 0, 5) + sample_timestamps(40, 14), 50, 0.02
        ),
        *generate_random_walk("UNLISTED", sample_timestamps(60), 1, 0.2),
        *generate_random_walk("", sample_timestamps(30), 5, 0.02),
        *generate_random_walk("SHORT", sample_timestamps(3), 5, 0.02),
        *[("FLAT", ts, 0.1) for ts in sample_timestamps(120)],
        *[("BROKEN", ts, rng.choice(BAD_CLOSES)) for ts in sample_timestamps(25)],
    ]
    peer_base_prices = [math.exp(rng.gauss(0, 0.05)) for _ in range(DAYS)]
    for n, symbol in enumerate(PEERS):
        for day, base_price in enumerate(peer_base_prices):
            if (n, day) != (1, 4):
                close = (n + 1) * base_price * math.exp(rng.gauss(0, 0.008 * n))
                rows.append((symbol, FIRST_DAY + timedelta(days=day, hours=12), close))
    return rows


def _generate_ticks(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    def sample_delay() -> timedelta:
        return rng.choice(DELAYS) if rng.random() < 0.96 else HOUR * rng.randrange(200)

    published_rows = sorted(
        ((*price, price[1] + sample_delay()) for price in prices),
        key=lambda row: row[3],
    )
    return [(3 * n - 500, *row) for n, row in enumerate(published_rows)]


def _generate_labelled_bars(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    return [
        (
            seq,
            symbol,
            ts,
            close,
            rng.choice([*LABELS, *EDGE_CASE_LABELS]),
            rng.choice(INSTRUCTIONS),
        )
        for seq, symbol, ts, close, _ in _generate_ticks(rng, prices)
    ]


def _generate_notes(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    rows = []
    for note_id in range(300):
        symbol, ts, _ = rng.choice(prices)
        rows.append(
            (
                note_id,
                rng.choice([symbol] * 6 + [symbol.lower(), None]),
                ts - HOUR * rng.choice([0, 0, 0.25, 1, 24, 30]),
                rng.choice(["desk", "wire", "unknown", None]),
                rng.choice([*LABELS, *EDGE_CASE_LABELS]),
                rng.choice([*TEXTS, *WORDLESS_TEXTS, "nothing new. " * 3000 + "sell"]),
            )
        )
    return rows


def _generate_payloads(
    rng: random.Random, symbols: list[str], make_body, bad_bodies: list
) -> list[tuple]:
    bodies = list(bad_bodies)
    for _ in range(40):
        start_hour = rng.randrange(200, 340)
        hours = [*range(start_hour, start_hour + rng.randrange(1, 30)), start_hour, 314]
        closes = [
            (
                rng.choice([None, "NaN", "Infinity", 0, "-1", "11"])
                if rng.random() < 0.06
                else rng.choice([str, float])(round(10 + math.sin(hour / 5), 4))
            )
            for hour in hours
        ]
        body = make_body(
            rng, [(FIRST_DAY + HOUR * h, close) for h, close in zip(hours, closes)]
        )
        bodies.append(json.dumps(body, indent=rng.choice([None, 1])))
    rng.shuffle(bodies)
    return [
        (
            n,
            rng.choice([symbols[0]] * 3 + symbols),
            FIRST_DAY + HOUR * rng.randrange(400),
            body,
        )
        for n, body in enumerate(bodies)
    ]


def _generate_kline_body(rng: random.Random, prices: list[tuple]) -> list:
    candles = []
    for ts, close in prices:
        open_time_ms = (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        candle = [
            open_time_ms,
            "10",
            "12",
            8,
            close,
            "5",
            open_time_ms + 3_599_999,
            "50",
            7,
            "2",
            "20.5",
            "0",
        ]
        if rng.random() < 0.2:
            field_index = rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 10, 11])
            candle[field_index] = rng.choice([None, "-", "-3", 0, "99", 7.5, "NaN"])
        candles.append(candle)
    return candles


def _generate_quote_body(rng: random.Random, prices: list[tuple]) -> dict:
    quotes = []
    for ts, price in prices:
        tz_suffix, offset_hours = rng.choice(
            [("", 0), ("Z", 0), (".000Z", 0), ("+02:00", 2), ("-03:30", -3.5)]
        )
        iso_timestamp = (ts + HOUR * offset_hours).isoformat() + tz_suffix
        quotes.append(
            {"timestamp": iso_timestamp, "quote": {"EUR": 1, "USD": {"price": price}}}
        )
    return {"status": {"note": 'fine "ü"   📈'}, "data": {"quotes": quotes}}


def _generate_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            FIRST_DAY + HOUR * rng.randrange(190, 380),
            rng.choice(
                ["backtest"] * 5 + ["BackTest", "SENTIMENT", " backtest", "", None]
            ),
            *rng.choice(
                [("klines", "HOT"), ("KLINES", "PEER1"), ("quotes", "H"), (None, "P")]
                * 3
                + [("ticks", "H"), ("", "H"), ("klines", "hot"), ("quotes", None)]
            ),
            rng.choice([None, None, -(2**31), -1, 0, 4, 5, 6, 7, 8, 9, 24, 2**31 - 1]),
        )
        for request_id in range(200)
    ]


_BAD_KLINES = [
    None,
    "",
    "<html>\n</html>",
    '[[1709000000000,"1"',
    "[]",
    '{"code": -7, "msg": "bitte \\"sp\\u00e4ter\\""}',
    '{"code": 0, "msg": "queued"}',
    "[[1709000000000, 1, 2]]",
    '[["soon", 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]]',
    '[[1709000000000, 1, 1, 1, "n/a", 1, 1, 1, 1, 1, 1, 1]]',
]

_BAD_QUOTES = [
    None,
    " \r\n",
    '{"data": {"quotes": [',
    '{"data": {"quotes": []}}',
    '{"data": {"quotes": null}}',
    '{"data": {"quotes": [{"timestamp": "2024-02-30T00:00:00", "quote": {"USD": {"price": 1}}}]}}',
    '{"data": {"quotes": [{"timestamp": "2024-03-01T00:00:00", "quote": {"usd": {"price": 1}}}]}}',
]

_INSTRUMENTS = [
    ("HOT", "H", "large", 1),
    ("PENNY", None, "small", 1),
    ("DEAR", "H", None, None),
    ("HALTED", "X", "small", None),
    ("FLAT", "F", "unknown", 1),
    ("", "", "", 2),
    ("NEVER", "N", "small", 1),
    *((symbol, "P", "large", 1) for symbol in PEERS),
]

_CONFIGS = [
    (1, "crossover", None, None, None, None),
    (2, "crossover", 5, 20, 0, 250.0),
    (3, "crossover", 1, 3, None, 1000.0),
    (4, "crossover", 40, 2, None, 1000.0),
    (5, "crossover", 0, 3, None, 1000.0),
    (6, "crossover", 2, 3, None, math.nan),
    (7, "threshold", 0, None, None, None),
    (8, "threshold", None, None, 2, 5.0),
    (9, "threshold", None, None, 30, 1000.0),
    (10, "threshold", None, None, 1, 1000.0),
    (11, "threshold", None, None, 3, math.inf),
    (12, "Crossover", 2, 3, 3, 1000.0),
    (13, None, 2, 3, 3, -1.0),
]
