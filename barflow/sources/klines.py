"""Decoder for kline (candlestick) responses: JSON arrays of twelve-element candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode,
    size,
    to_json,
    transform,
    when,
    zip_with,
)

from barflow.functions.parsing import (
    is_json,
    is_numeric,
    parse_finite,
    parse_json,
    quote_numbers,
)
from barflow.functions.times import from_epoch_micros
from barflow.operators.frames import evaluate_once, make_struct

# Candle field names and data types, in the order the source sends them.
CANDLE_FIELDS = {
    "open_time": "long",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "close_time": "long",
    "quote_asset_volume": "double",
    "num_trades": "long",
    "taker_buy_base_volume": "double",
    "taker_buy_quote_volume": "double",
    "ignore": "string",
}

# The last millisecond of the year 9999.
MAX_OPEN_TIME_MS = 253_402_300_799_999

_CANDLES_SCHEMA = "array<array<string>>"

# JSON values of "code" that do not indicate an error.
_NO_ERROR_CODES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def _get_raw_field(candle: Column, name: str) -> Column:
    return get(candle, list(CANDLE_FIELDS).index(name))


def _parse_field(candle: Column, name: str) -> Column:
    raw_value = _get_raw_field(candle, name)
    data_type = CANDLE_FIELDS[name]
    return (
        parse_finite(raw_value)
        if data_type == "double"
        else raw_value.try_cast(data_type)
    )


def _start(open_time_ms: Column) -> Column:
    return from_epoch_micros(open_time_ms * 1000)


def _parse_candle(candle: Column) -> Column:
    """Parse the required candle fields once, for both validation and the price table."""
    return make_struct(
        has_shape=candle.isNotNull() & (size(candle) == len(CANDLE_FIELDS)),
        open_time=_parse_field(candle, "open_time"),
        close=_parse_field(candle, "close"),
        close_text=_get_raw_field(candle, "close"),
    )


def _has_invalid_time(reading: Column) -> Column:
    return ~coalesce(reading["open_time"].between(0, MAX_OPEN_TIME_MS), lit(False))


def _has_invalid_price(reading: Column) -> Column:
    raw_close = reading["close_text"]
    return reading["close"].isNull() & raw_close.isNotNull() & ~is_numeric(raw_close)


def _restore_raw_last_fields(candles: Column, body: Column) -> Column:
    """Restore each candle's raw last field, since the JSON parser reformats unquoted decimals."""

    def restore_last_field(candle: Column, raw_candle: Column) -> Column:
        n_fields = len(CANDLE_FIELDS)
        restored = concat(
            F.slice(candle, 1, n_fields - 1), F.slice(raw_candle, n_fields, 1)
        )
        return when(is_numeric(candle[n_fields - 1]), restored).otherwise(candle)

    restored_candles = zip_with(
        candles, parse_json(quote_numbers(body), _CANDLES_SCHEMA), restore_last_field
    )
    return when(body.rlike(r"[.eE-]\+?\d++\s*+\]"), restored_candles).otherwise(candles)


def check_klines(payloads: DataFrame) -> DataFrame:
    """Parse and validate each response, rejecting it entirely if any candle is invalid.

    Rejected responses get a ``reason``, plus ``error_code`` and ``message`` for API errors.
    Accepted responses get ``candles`` as strings, (ts, close) ``prices`` and a null ``body``.
    """
    body = col("body")
    candles = col("candles")
    reason = col("reason")
    error = parse_json(body, "struct<code: variant, msg: string>")
    parse_failure_reason = (
        when(~is_json(body), "malformed")
        .when(~to_json(error["code"]).isin(*_NO_ERROR_CODES), "api_error")
        .otherwise("bad_shape")
    )
    parsed_df = evaluate_once(payloads, candles=parse_json(body, _CANDLES_SCHEMA))
    validated_df = evaluate_once(
        evaluate_once(parsed_df, readings=transform(candles, _parse_candle)),
        reason=when(candles.isNull(), parse_failure_reason)
        .when(exists("readings", lambda reading: ~reading["has_shape"]), "bad_shape")
        .when(exists("readings", _has_invalid_time), "bad_time")
        .when(exists("readings", _has_invalid_price), "bad_price"),
    )
    prices = transform(
        "readings", lambda r: make_struct(ts=_start(r["open_time"]), close=r["close"])
    )
    return validated_df.withColumns(
        {
            "body": when(reason.isNotNull(), body),
            "error_code": when(reason == "api_error", error["code"].cast("string")),
            "message": when(reason == "api_error", error["msg"]),
            "candles": when(reason.isNull(), _restore_raw_last_fields(candles, body)),
            "prices": when(reason.isNull(), prices),
        }
    ).drop("readings")


def decode_candles(validated_df: DataFrame) -> DataFrame:
    """Explode the responses accepted by :func:`check_klines` into one typed row per candle.

    ``position`` is the candle's index in its response and ``ts`` is its open time. Numeric fields
    that cannot be parsed as a finite value of their type become null.
    """
    candle = col("candle")
    return validated_df.select(
        "payload_id", "symbol", posexplode("candles").alias("position", "candle")
    ).select(
        "payload_id",
        "symbol",
        "position",
        _start(_parse_field(candle, "open_time")).alias("ts"),
        *(_parse_field(candle, name).alias(name) for name in CANDLE_FIELDS),
    )
