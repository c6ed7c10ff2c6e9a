"""Incremental jobs that update a stored table and return it once all input is processed.

Rerun a job with the same ``output`` to resume after an interruption or to process new data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.bars import BAR_KEY_COLUMNS
from barflow.sources.payloads import PAYLOAD_TABLES, union_sources
from barflow.sources.store import Store
from barflow.sources.tables import stream_table
from barflow.streaming import (
    accounts,
    feature_store,
    note_fills,
    ordered,
    price_store,
    ticks,
    weekly_backtest,
)
from barflow.streaming.replay import DEFAULT_BATCHES, Replay
from barflow.streaming.runner import process_available


def price_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert downloads from both sources into a single price table in arrival order."""
    replay = Replay(Store(spark, output), data_dir, n_batches)
    responses = union_sources(
        {source: replay.read(name) for source, name in PAYLOAD_TABLES.items()}
    )
    replay.apply(
        responses, "stored_at", ["payload_id", "source_name"], price_store.upsert_prices
    )
    return replay.store.read("prices").drop("day")


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Refresh the rolling feature table as ticks are published, including late-arriving ticks."""
    replay = Replay(Store(spark, output), data_dir, n_batches)
    price_ticks = replay.read("price_ticks")
    replay.apply(price_ticks, "published_at", ["seq"], feature_store.refresh_features)
    return replay.store.read("features").drop("day")


def backtest_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    until: str = "9999-12-31",
) -> DataFrame:
    """Resume the crossover backtest week by week from stored state, without replaying history.

    Weeks after the one containing ``until`` are deferred to a later run.
    """
    replay = Replay(Store(spark, output), data_dir)
    with replay.take_in(
        replay.read("price_ticks", *BAR_KEY_COLUMNS, "close"), ["seq"]
    ) as (new_ticks, commit):
        weekly_backtest.add_ticks(new_ticks, commit)
    weekly_backtest.trade_due_weeks(replay.store, date.fromisoformat(until))
    return weekly_backtest.read_weekly_results(replay.store)


def stream_candle_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert candles from a stream of responses, keeping the latest download of each candle."""
    store = Store(spark, output)
    process_available(
        stream_table(spark, data_dir, "kline_payloads"),
        store,
        price_store.upsert_candles,
    )
    return store.read("candles").drop("day")


def stream_tick_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the tick stream and route each tick to the clean, late or bad-price table."""
    store = Store(spark, output)
    process_available(
        stream_table(spark, data_dir, "price_ticks"), store, ticks.route_ticks
    )
    return ticks.read_routed_ticks(store)


def stream_latest_signal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each symbol's latest features and threshold signal from the tick stream."""
    store = Store(spark, output)
    process_available(
        stream_table(spark, data_dir, "price_ticks"), store, ticks.update_signals
    )
    return store.read("signals")


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise each symbol's ticks to identify trading halts and feed outages."""
    store = Store(spark, output)
    process_available(
        stream_table(spark, data_dir, "price_ticks"), store, ticks.update_sessions
    )
    return store.read("sessions").drop("day")


def stream_note_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each buy or sell note with the first price at which it could have been filled."""
    store = Store(spark, output)
    events = note_fills.union_notes_and_ticks(
        stream_table(spark, data_dir, "market_notes"),
        stream_table(spark, data_dir, "price_ticks"),
    )
    process_available(events, store, note_fills.update_fills)
    return store.read("fills").drop("day")


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build hourly bars from the tick stream, finalising each ten minutes after its hour ends.

    The ``bars`` table stores finalised bars. The result also includes a snapshot of open bars.
    """
    replay = Replay(Store(spark, output), data_dir, n_batches)
    replay.stream(
        replay.read("price_ticks"), "published_at", ["seq"], ordered.close_hours
    )
    return ordered.get_current_bars(replay.store)


def stream_crossover_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit exactly one alert for each moving average crossover in the tick stream.

    The ``alerts`` table stores finalised alerts, which later ticks cannot change. The result
    also includes provisional alerts from the last ten minutes.
    """
    replay = Replay(Store(spark, output), data_dir, n_batches)
    replay.stream(
        replay.read("price_ticks"), "published_at", ["seq"], ordered.raise_alerts
    )
    return ordered.get_current_alerts(replay.store)


def stream_paper_portfolio(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain one paper account per symbol, trading on sentiment labels as bars arrive."""
    replay = Replay(Store(spark, output), data_dir, n_batches)
    labelled_bars = replay.read("labelled_bars", *BAR_KEY_COLUMNS, "close", "sentiment")
    replay.stream(labelled_bars, "seq", ["seq"], accounts.trade_labels)
    return replay.store.read("accounts").select(
        "symbol",
        "n_bars",
        "n_stale",
        "n_fills",
        "last_ts",
        "cash",
        "units",
        "portfolio_value",
    )
