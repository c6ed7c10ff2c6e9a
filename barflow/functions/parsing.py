"""Strict parsers for JSON, numbers and timestamps. Malformed input yields null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    sha2,
    size,
    transform,
    unix_micros,
    when,
)

from barflow.functions.times import from_epoch_micros

# Spark's casts also accept forms such as 1.5d, 0x1p3 or a bare date, which are valid in no source.
_DECIMAL = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# The JSON reader renders a number that overflows a double as a quoted "Infinity".
_NON_FINITE = r'(?i)\A\s*([+-]?(nan|inf|infinity)|"-?infinity")\s*\z'
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d:\d\d)"
_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_single_json_value(text: Column, schema: str) -> Column:
    """Parse ``text`` into a one-element array, or null unless it is exactly one JSON value.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an envelope that
    must be parsed in full. The keys before and after the text are its own digest, which it cannot
    contain, so input that closes the envelope or opens another is always detected.
    """

    def parse_wrapped(text: Column, digest: Column) -> Column:
        prefix = lit('{"entries":{"')
        suffix = lit('":[]}}')
        wrapped = concat(prefix, digest, lit('":['), text, lit('],"'), digest, suffix)
        envelope_schema = f"entries map<string, array<{schema}>>, corrupt string"
        return _evaluate_once(
            from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS),
            lambda parsed: extract_values(parsed, digest),
        )

    def extract_values(envelope: Column, digest: Column) -> Column:
        values = get(map_values(envelope["entries"]), 0)
        keys_match = map_keys(envelope["entries"]) == array(digest, digest)
        return when(
            keys_match & envelope["corrupt"].isNull() & (size(values) == 1), values
        )

    return _evaluate_once(
        text,
        lambda text: _evaluate_once(
            sha2(text, 256), lambda digest: parse_wrapped(text, digest)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def quote_numbers(json: Column) -> Column:
    """Quote every number in valid ``json`` so that parsing preserves its original text."""
    return regexp_replace(json, _JSON_STRING_OR_NUMBER, '"$1$2"')


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as JSON, returning null unless the entire string matches ``schema``."""
    return _parse_single_json_value(text, schema)[0]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never returns null."""
    return _parse_single_json_value(text, "string").isNotNull()


def is_numeric(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, NaN or an infinity."""
    return text.rlike(_DECIMAL) | text.rlike(_NON_FINITE)


def parse_finite(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if it is malformed or overflows."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as a UTC ``timestamp_ntz``. A missing offset defaults to UTC."""
    with_offset = when(text.rlike(rf"{_ISO_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z"))
    )
    return from_epoch_micros(unix_micros(with_offset.try_cast("timestamp_ltz")))
