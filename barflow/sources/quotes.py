"""Decoder for quote responses: timestamped USD prices under ``data.quotes``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    map_contains_key,
    nullif,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from barflow.functions.parsing import (
    is_json,
    is_numeric,
    parse_finite,
    parse_iso_time,
    parse_json,
)
from barflow.operators.frames import evaluate_once

# USD is parsed as a map to distinguish a null price from a missing key.
_QUOTE_SCHEMA = "struct<timestamp: string, quote: struct<USD: map<string, string>>>"


def _parse_quotes_array(body: Column, element_type: str) -> Column:
    envelope = parse_json(body, f"struct<data: struct<quotes: array<{element_type}>>>")
    return envelope["data"]["quotes"]


def _parse_quote(quote: Column) -> Column:
    usd_fields = quote["quote"]["USD"]
    price = try_element_at(usd_fields, lit("price"))
    has_price = map_contains_key(usd_fields, "price") & (
        price.isNull() | is_numeric(price)
    )
    return struct(
        parse_iso_time(quote["timestamp"]).alias("ts"),
        parse_finite(price).alias("close"),
        coalesce(has_price, lit(False)).alias("has_price"),
    )


def _parse_malformed_quote(quote: Column) -> Column:
    """Parse a variant of any JSON type. This slower fallback is only needed to locate errors."""
    usd_fields = try_variant_get(quote, "$.quote.USD", "map<string, string>")
    return _parse_quote(
        struct(
            try_variant_get(quote, "$.timestamp", "string").alias("timestamp"),
            struct(usd_fields.alias("USD")).alias("quote"),
        )
    )


def _first_true_index(flags: Column) -> Column:
    """Return the zero-based index of the first true flag, or null if there is none."""
    return (nullif(array_position(flags, True), lit(0)) - 1).cast("int")


def check_quotes(payloads: DataFrame) -> DataFrame:
    """Parse and validate each response, rejecting it entirely if any quote is invalid.

    Rejected responses get a ``reason``, plus ``quote_no`` if a specific quote failed validation.
    Accepted responses get (ts, close) ``prices`` and a null ``body``.
    """
    body, quotes = col("body"), col("quotes")
    parsed_df = evaluate_once(
        payloads,
        quotes=coalesce(
            transform(_parse_quotes_array(body, _QUOTE_SCHEMA), _parse_quote),
            transform(_parse_quotes_array(body, "variant"), _parse_malformed_quote),
        ),
    )
    invalid_time_index = _first_true_index(
        transform(quotes, lambda quote: quote["ts"].isNull())
    )
    invalid_price_index = _first_true_index(
        transform(quotes, lambda quote: ~quote["has_price"])
    )
    validated_df = evaluate_once(
        parsed_df,
        reason=when(
            quotes.isNull(), when(is_json(body), "no_quotes").otherwise("malformed")
        )
        .when(invalid_time_index.isNotNull(), "bad_time")
        .when(invalid_price_index.isNotNull(), "bad_price"),
        quote_no=coalesce(invalid_time_index, invalid_price_index),
    )
    prices = transform(quotes, lambda quote: quote.dropFields("has_price"))
    is_valid = col("reason").isNull()
    output_columns = {"body": when(~is_valid, body), "prices": when(is_valid, prices)}
    return validated_df.withColumns(output_columns).drop("quotes")
