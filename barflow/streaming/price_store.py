"""Upserts downloaded payloads into price and candle tables, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from barflow.operators.frames import union_all
from barflow.session import cached, materialize
from barflow.sources import payloads
from barflow.sources.klines import check_klines, decode_candles
from barflow.sources.store import Append, Commit, Tables, Upsert
from barflow.streaming.lookups import get_distinct_new_rows, get_column_bounds, with_day

_PRICE_KEY = ("day", "source_name", "symbol", "ts")
_CANDLE_KEY = ("day", "symbol", "ts")
_CANDLE_VALUES = ("payload_id", "open", "high", "low", "close", "volume")


def upsert_prices(batch: DataFrame, commit: Commit) -> None:
    """Merge payloads from any ``source_name`` into the ``prices`` and ``rejects`` tables.

    The highest ``payload_id`` determines the price, regardless of arrival order. The ``payloads``
    table tracks ingested payloads so that redelivered ones are not counted twice.
    """
    source = col("source_name")
    by_source = {name: batch.where(source == name) for name in payloads.DECODERS}
    unknown_source_rows = batch.where(~source.isin(*by_source)).withColumn(
        "reason", lit("unknown_source")
    )
    validated = union_all([payloads.validate_sources(by_source), unknown_source_rows])
    payload_key = ["source_name", "payload_id"]
    ingested_keys = commit.read("payloads", batch.select(*payload_key).schema)
    new_payloads = materialize(
        get_distinct_new_rows(validated, ingested_keys, "payload_id", "source_name")
    )

    raw_prices = with_day(
        payloads.extract_prices(new_payloads, "source_name", "stored_at")
    )
    prices = (
        payloads.deduplicate_downloads(raw_prices, (*_PRICE_KEY, "payload_id"))
        .withColumn("n_payloads", lit(1))
        .withColumnRenamed("stored_at", "first_stored_at")
    )
    if "prices" in commit.table_names:
        prices = prices.unionByName(
            _read_matching_rows(commit, "prices", raw_prices, _PRICE_KEY)
        )
    merged = prices.groupBy(*_PRICE_KEY).agg(
        max_by("close", "payload_id").alias("close"),
        F.max("payload_id").alias("payload_id"),
        F.sum("n_payloads").alias("n_payloads"),
        F.min("first_stored_at").alias("first_stored_at"),
    )
    commit.write(
        prices=Upsert(merged, _PRICE_KEY),
        rejects=Append(new_payloads.where(col("reason").isNotNull()).drop("prices")),
        payloads=Append(new_payloads.select(*payload_key)),
    )


def upsert_candles(batch: DataFrame, commit: Commit) -> None:
    """Merge candle payloads into the ``candles`` and ``rejects`` tables.

    A candle is fully replaced by one with a higher ``payload_id``, regardless of arrival order.
    """
    with cached(check_klines(batch).drop("prices")) as validated:
        decoded = with_day(decode_candles(validated))
        candidates = decoded.select(*_CANDLE_KEY, *_CANDLE_VALUES, "position")
        if "candles" in commit.table_names:
            stored = _read_matching_rows(commit, "candles", decoded, _CANDLE_KEY)
            candidates = candidates.unionByName(stored, allowMissingColumns=True)
        commit.write(
            candles=Upsert(
                payloads.deduplicate_downloads(candidates, _CANDLE_KEY), _CANDLE_KEY
            ),
            rejects=Upsert(payloads.rejects(validated), ["payload_id"]),
        )


def _read_matching_rows(
    store: Tables, name: str, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the rows of table ``name`` whose ``key`` matches an ``incoming`` row."""
    pruned = store.read(name).where(
        col("day").between(*get_column_bounds(incoming, "day"))
    )
    return pruned.join(incoming.select(*key).distinct(), list(key), "left_semi")
