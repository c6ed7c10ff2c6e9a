"""Repainting audit: compare the live and final signals of each download's latest candle.

A download's live series is never fully rebuilt. Its signal depends only on the last few candles
available at fetch time, found by searching a tree of time ranges, and their closes as of that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from barflow.operators import running
from barflow.operators.asof import asof_join
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.frames import get_latest_rows
from barflow.operators.series import Series
from barflow.operators.signals import with_crossover_signals
from barflow.operators.skew import salted_join
from barflow.session import materialize
from barflow.sources.payloads import deduplicate_downloads

# Each node of the range tree has up to 2 ** BRANCH_BITS children.
BRANCH_BITS = 10

_COMPARED = ("close", "regime", "signal")


def audit_repainting(
    downloads: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW
) -> DataFrame:
    """Return each payload's latest ``ts``, that bar's live and final values, and the ``outcome``.

    The live series uses the symbol's payloads up to and including this one; the final series uses
    all of them.
    """
    observations = materialize(
        deduplicate_downloads(downloads, ["symbol", "ts", "payload_id"])
    )
    candles = observations.groupBy("symbol", "ts").agg(
        max_by("close", "payload_id").alias("close"),
        F.min("payload_id").alias("known_since"),
    )
    series = Series.of(materialize(candles), ["symbol"], ["ts"], has_copies=False)
    final = materialize(
        with_crossover_signals(series, short, long).running(node=running.count()).rows
    )

    latest_candles = observations.groupBy("payload_id", "symbol").agg(
        F.max("ts").alias("ts")
    )
    candle_key = struct("symbol", "ts").alias("candle")
    final_signals = final.select(
        candle_key,
        col("node").alias("position"),
        *_prefixed_comparison_columns("final"),
    )
    payloads = materialize(
        salted_join(
            latest_candles.select("*", candle_key),
            final_signals,
            "candle",
            "payload_id",
        )
    )

    known_candles = _find_latest_known_candles(payloads, final, max(short, long) + 1)
    versions = observations.join(
        final.select("symbol", "ts", "node"), ["symbol", "ts"]
    ).drop("ts")
    order = ("payload_id", "node")
    join_keys = ["symbol", "node"]
    asof_candles = asof_join(
        materialize(known_candles),
        materialize(versions),
        order,
        order,
        "version",
        on=join_keys,
    )
    windows = Series.bounded(
        asof_candles.select(*order, "position", "version.close"), order[:1], order[1:]
    )
    live = with_crossover_signals(windows, short, long).where(
        col("node") == col("position")
    )

    joined = payloads.join(
        live.select("payload_id", *_prefixed_comparison_columns("live")), "payload_id"
    )
    comparison_cols = [
        f"{prefix}_{name}" for prefix in ("live", "final") for name in _COMPARED
    ]
    return joined.select(
        "payload_id",
        "symbol",
        "ts",
        *comparison_cols,
        _classify_outcome().alias("outcome"),
    )


def _prefixed_comparison_columns(prefix: str) -> list[Column]:
    return [col(name).alias(f"{prefix}_{name}") for name in _COMPARED]


def _classify_outcome() -> Column:
    live = col("live_signal")
    final = col("final_signal")
    return (
        when(live.isNull() & final.isNull(), "quiet")
        .when(final.isNull(), "withdrawn")
        .when(live.isNull(), "missed")
        .when(live == final, "confirmed")
        .otherwise("reversed")
    )


def _find_latest_known_candles(
    payloads: DataFrame, candles: DataFrame, n: int
) -> DataFrame:
    """Find the ``node`` of the last ``n`` candles available to each payload, up to its position.

    A range contains an available candle if its ``known_since`` is at most the payload's ID. At each
    tree level, the last ``n`` such ranges therefore cover all the required candles.
    """
    max_node = candles.select(F.max("node")).first()[0] or 1
    frontier = payloads.select(
        "payload_id", "symbol", "position", lit(0).cast("long").alias("node")
    )
    for shift in reversed(range(0, max_node.bit_length(), BRANCH_BITS)):
        ranges = candles.groupBy("symbol", shiftright("node", shift).alias("node")).agg(
            F.min("known_since").alias("known_since")
        )
        parent_key = struct(
            "symbol", shiftright("node", BRANCH_BITS).alias("node")
        ).alias("parent")
        children = collect_list(struct("node", "known_since")).alias("children")
        parents = materialize(
            frontier.withColumn("parent", struct("symbol", "node")).drop("node")
        )
        joined = salted_join(
            parents, ranges.groupBy(parent_key).agg(children), "parent", "payload_id"
        )
        candidates = joined.select(
            "payload_id", "symbol", "position", inline("children")
        ).where(
            (col("known_since") <= col("payload_id"))
            & (col("node") <= shiftright("position", shift))
        )
        frontier = get_latest_rows(candidates, n, ["payload_id"], ["node"]).select(
            frontier.columns
        )
    return frontier
