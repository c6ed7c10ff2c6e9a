"""Tests for payload decoding and validation. All response bodies, valid or not, are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from barflow.sources import landing, payloads
from barflow.sources.klines import check_klines, decode_candles
from barflow.sources.quotes import check_quotes
from tests.comparison import assert_same_rows
from tests.rows import START, at, columns, create_df, collect_sorted_tuples


def create_payloads_df(spark, bodies):
    return create_df(
        spark,
        [(n, "A", START, body) for n, body in enumerate(bodies)],
        "kline_payloads",
    )


def candle(time="1704067200000", close='"101.5"', trades="7", last='"0"'):
    return f'[{time},"100","102",99,{close},"10",1704070799999,"1005",{trades},"4","402",{last}]'


def quote(time='"2024-01-01T00:00:00.000Z"', dollars='{"price":101.5}'):
    return f'{{"timestamp":{time},"quote":{{"USD":{dollars}}}}}'


def quotes(*elements):
    return f'{{"data":{{"quotes":[{",".join(elements)}]}}}}'


INVALID_JSON = [
    None,
    "",
    " ",
    "<html>",
    "[1,]",
    "{'a':1}",
    "[NaN]",
    "[01]",
    "[] x",
    "[]]}",
    "[],[]",
]
# Bodies that would become valid JSON if the parser wrapped them in its own brackets.
INVALID_JSON += [
    prefix + suffix.replace("*", prefix)
    for prefix in ("1", f"[{candle()}]", quotes(quote()))
    for suffix in (
        '],"x":[1',
        '],"x":[',
        '],"x":[]}}',
        ']},"entries":{"x":[*',
        '],"values":[*',
    )
]


def test_kline_rejection_reasons(spark):
    bodies_by_reason = {
        "malformed": [*INVALID_JSON, f"[{candle()}", '{"code":1} x'],
        "api_error": [
            '{"code":-1}',
            '{"code":"0"}',
            '{"code":true}',
            '{"a":1,"a":2,"code":[0]}',
        ],
        "bad_shape": [
            *(
                "null",
                "7",
                '"[]"',
                "{}",
                '{"Code":1}',
                '[{"code":1}]',
                "[[]]",
                candle(),
            ),
            *(
                f'{{"code":{code}}}'
                for code in ("null", "false", "0", "0.0", '""', "[]", "{}")
            ),
            *(
                f"[{candle('null')},{other}]"
                for other in ("null", "1", '""', candle(last="0,0"))
            ),
        ],
        "bad_time": [
            f"[{candle(close='true')},{candle(time)}]"
            for time in (
                "null",
                "-1",
                "253402300800000",
                "1.5",
                "1e3",
                '"1.0"',
                '""',
                "true",
            )
        ],
        "bad_price": [
            f"[{candle()},{candle(close=close)}]"
            for close in '""  "n/a"  "1.5d"  "0x1p3"  "1,5"  "null"  true  [1]  {}'.split()
        ],
        None: [
            " [ ]\n",
            *(f"[{candle(time)}]" for time in ("0", '"253402300799999"')),
            *(
                f"[{candle(close=c)}]"
                for c in ("null", '"NaN"', '"-Infinity"', '"1E-3"', "1e999")
            ),
        ],
    }
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    bodies = [body for body, _ in cases]
    reasons = columns(check_klines(create_payloads_df(spark, bodies)), "payload_id")[
        "reason"
    ]
    assert list(zip(bodies, reasons)) == cases


def test_last_candle_field_preserves_original_text(spark):
    raw_values = [
        "0.10",
        "1e3",
        "-0",
        "1E+2",
        "7",
        '"2.50]"',
        r'"a\"1.0"',
        "null",
        "[1]",
    ]
    bodies = [f"[{candle(last=last)} ]" for last in raw_values]
    bodies.append(f"[{','.join(candle(last=last) for last in raw_values)}]")
    decoded_df = decode_candles(check_klines(create_payloads_df(spark, bodies)))
    expected = [*raw_values[:5], "2.50]", 'a"1.0', None, "[1]"]
    assert columns(decoded_df, "payload_id", "position")["ignore"] == expected * 2


def test_decodes_api_error_code_and_message(spark):
    bodies = [
        '{"code":-1121,"msg":"sp\\u00e4ter \\"x\\""}',
        '{"code":"E7"}',
        '{"code":0,"msg":"ok"}',
    ]
    rejects = columns(
        payloads.rejects(check_klines(create_payloads_df(spark, bodies))), "payload_id"
    )
    assert rejects["error_code"] == ["-1121", "E7", None]
    assert rejects["message"] == ['später "x"', None, None]
    assert rejects["body"] == bodies


def test_invalid_field_values_become_null(spark):
    candles = [
        candle(close="1.25", trades='"8"', last="0"),
        candle(close='"Infinity"', trades="7.0", last="null"),
        candle(close='"-0.5"', trades=str(2**63), last='"a b"'),
    ]
    validated_df = check_klines(create_payloads_df(spark, [f"[{','.join(candles)}]"]))
    decoded_df = decode_candles(validated_df).select(
        "position", "close", "num_trades", "ignore"
    )
    assert collect_sorted_tuples(decoded_df) == [
        (0, 1.25, 8, "0"),
        (1, None, None, None),
        (2, -0.5, None, "a b"),
    ]


def test_quote_rejection_reasons(spark):
    bad_times = [
        "2024-02-30T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01",
    ]
    bad_times += [
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00+0200",
        "2024-01-01T00:00:00\n",
    ]
    bad_times += [5, None]
    bodies_by_error = {
        ("malformed", None): [
            *INVALID_JSON,
            quotes(quote()) + "]}",
            '{"data":{"x":01,"quotes":[]}}',
        ],
        ("no_quotes", None): [
            *("null", "{}", '{"data":7}', '{"Data":{"quotes":[]}}', f"[{quotes()}]"),
            *(
                f'{{"data":{{"quotes":{value}}}}}'
                for value in ("null", '"[]"', '""', quote())
            ),
        ],
        ("bad_time", 1): [
            *(
                quotes(quote(dollars="{}"), quote(json.dumps(time)))
                for time in bad_times
            ),
            *(
                quotes(quote(), other)
                for other in ("null", "7", "[]", "{}", json.dumps(quote()))
            ),
        ],
        ("bad_price", 1): [
            quotes(quote(), quote(dollars=dollars), quote(dollars="{}"))
            for dollars in '{}  null  7  []  {"Price":1}  {"price":"x"}  {"price":true}'.split()
        ],
        (None, None): [
            quotes(),
            *(
                quotes(quote(dollars=f'{{"price":{p},"x":[]}}'))
                for p in ("null", '"NaN"', '"2"')
            ),
        ],
    }
    cases = [
        (body, *error) for error, bodies in bodies_by_error.items() for body in bodies
    ]
    bodies = [body for body, *_ in cases]
    validated = columns(check_quotes(create_payloads_df(spark, bodies)), "payload_id")
    assert list(zip(bodies, validated["reason"], validated["quote_no"])) == cases


def test_quote_timestamps_are_converted_to_utc(spark):
    times = [
        "2024-03-10T02:30:00",
        "2024-03-10T04:30:01.25+02:00",
        "2024-03-09T23:00:02-03:30",
    ]
    body = quotes(*(quote(json.dumps(time)) for time in times))
    assert columns(
        payloads.load_prices(create_payloads_df(spark, [body]), "quotes"), "ts"
    )["ts"] == [
        datetime(2024, 3, 10, 2, 30, 0),
        datetime(2024, 3, 10, 2, 30, 1, 250_000),
        datetime(2024, 3, 10, 2, 30, 2),
    ]


def test_deduplication_prefers_latest_valid_payload_even_with_null_close(spark):
    next_hour = "1704070800000"
    bodies = [
        f"[{candle()},{candle(next_hour)}]",
        f"[{candle(next_hour, '5')},{candle(next_hour, 'null')}]",
        f"[{candle(close='9')},{candle('-1')}]",
    ]
    prices = payloads.load_prices(create_payloads_df(spark, bodies), "klines")
    assert collect_sorted_tuples(prices) == [
        ("A", at(0), 101.5, 0),
        ("A", at(1), None, 1),
    ]


def test_strict_mode_raises_on_invalid_payload(spark):
    with pytest.raises(PySparkException, match="Payload 1 is rejected: no_quotes"):
        payloads.load_prices(
            create_payloads_df(spark, [quotes(), "{}"]), "quotes", strict=True
        ).collect()


def test_unknown_source_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown source 'ticks'"):
        payloads.load_prices(create_payloads_df(spark, []), "ticks")
    with pytest.raises(ValueError, match="Unknown source 'ticks'"):
        landing.read_landing(spark, str(tmp_path), "ticks")


def test_payloads_round_trip_through_landing_directory(spark, tmp_path):
    bodies = [None, "", " ", 'a "b"\\', "a\nb\r\nc\r", " \u0085\x00 ü 📈", "null"]
    stored_at = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    rows = [(n, "", stored_at, body) for n, body in enumerate(bodies)]
    payloads_df = create_df(spark, rows * 2, "kline_payloads")
    landing.write_landing(payloads_df, str(tmp_path), "klines")
    assert_same_rows(landing.read_landing(spark, str(tmp_path), "klines"), payloads_df)
