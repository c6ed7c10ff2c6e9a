"""Streaming tick jobs whose results are independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from barflow.functions.prices import is_valid_price
from barflow.functions.times import floor_time
from barflow.operators.bars import BAR_KEY_COLUMNS, get_latest_bars, filter_priced_ticks
from barflow.operators.features import (
    FEATURE_WINDOW,
    get_latest_features,
    compute_rolling_features,
)
from barflow.operators.frames import union_all
from barflow.operators.quality import is_late
from barflow.operators.series import Series
from barflow.operators.signals import with_threshold_signals
from barflow.session import cached
from barflow.sources.store import Append, Commit, Tables, Upsert
from barflow.streaming import recent_bars
from barflow.streaming.lookups import get_distinct_new_rows, get_column_bounds, with_day

ROUTES = ("clean", "late", "bad_price")
SESSION_GAP = timedelta(hours=6)

_ROUTED_SCHEMA = "seq long, symbol string, ts timestamp_ntz, close double, route string"


def route_ticks(batch: DataFrame, commit: Commit) -> None:
    """Append each tick to one of the ``ROUTES`` tables, skipping ticks already in any of them."""
    has_invalid_price = ~is_valid_price(col("close"))
    route = (
        when(has_invalid_price, "bad_price").when(is_late(), "late").otherwise("clean")
    )
    routed_ticks = batch.select("seq", "symbol", "ts", "close", route.alias("route"))
    with cached(
        get_distinct_new_rows(routed_ticks, read_routed_ticks(commit), "seq")
    ) as new_ticks:
        commit.write(
            **{name: Append(new_ticks.where(col("route") == name)) for name in ROUTES}
        )


def read_routed_ticks(store: Tables) -> DataFrame:
    """Return all ticks written by :func:`route_ticks`."""
    return union_all(store.read(name, _ROUTED_SCHEMA) for name in ROUTES)


def update_signals(batch: DataFrame, commit: Commit) -> None:
    """Upsert each symbol's latest features and threshold signal into the ``signals`` table.

    State holds only the bars in the latest feature window, as older ticks cannot affect the result.
    """
    ticks = filter_priced_ticks(batch).select(*BAR_KEY_COLUMNS, "close")
    candidates = ticks.unionByName(recent_bars.recall(commit, ticks))
    with cached(get_latest_bars(candidates, FEATURE_WINDOW)) as latest_bars:
        features = compute_rolling_features(
            Series.bounded(latest_bars, ["symbol"], ["ts", "seq"])
        )
        commit.write(
            signals=Upsert(
                get_latest_features(with_threshold_signals(features), "signal"),
                ["symbol"],
            ),
            recent_bars=recent_bars.build_upsert(latest_bars),
        )


def update_sessions(batch: DataFrame, commit: Commit) -> None:
    """Update ``sessions``, which groups each symbol's ticks that are at most ``SESSION_GAP`` apart.

    New ticks are pre-aggregated into one span per symbol and ``SESSION_GAP``-sized time bucket,
    since a session cannot split within a bucket. Spans are then merged with nearby stored sessions,
    so a late tick can bridge two sessions. The ``counted`` table prevents double-counting
    duplicates. Sessions are partitioned by end date, so a batch never reads older partitions.
    """
    ticks = filter_priced_ticks(batch).select("seq", "symbol", "ts")
    with cached(
        get_distinct_new_rows(ticks, commit.read("counted", "seq long"), "seq")
    ) as new_ticks:
        spans = (
            new_ticks.groupBy(
                "symbol", floor_time(col("ts"), SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("ts").alias("session_start"),
                F.max("ts").alias("session_end"),
                count("*").alias("n_ticks"),
            )
            .drop("slot")
        )
        min_ts, _ = get_column_bounds(new_ticks, "ts")
        affected_sessions = (
            commit.read("sessions", with_day(spans, "session_end").schema)
            .where(col("day") >= (min_ts - SESSION_GAP).cast("date"))
            .join(
                new_ticks.groupBy("symbol").agg(F.min("ts").alias("first_new")),
                "symbol",
            )
            .where(col("session_end") + SESSION_GAP >= col("first_new"))
        )
        merged_sessions = with_day(
            _merge_spans(spans.union(affected_sessions.select(spans.columns))),
            "session_end",
        )
        key_columns = ["day", "symbol", "session_start"]
        changes = union_all([merged_sessions, affected_sessions.select(*key_columns)])
        commit.write(
            sessions=Upsert(changes, key_columns, deletes=col("n_ticks").isNull()),
            counted=Append(new_ticks.select("seq")),
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and nearby spans. The time range bounds the span count per symbol."""
    symbol_window = Window.partitionBy("symbol").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap", col("session_start") > max_previous_end + SESSION_GAP
        )
        .withColumn("session_no", count_if("follows_gap").over(symbol_window))
        .groupBy("symbol", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_ticks").alias("n_ticks"),
        )
        .drop("session_no")
    )
