"""The ``recent_bars`` table: each symbol's last few bars, kept as window state across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from barflow.sources.store import Tables, Upsert
from barflow.streaming.lookups import filter_by_batch_symbols

BARS_SCHEMA = "bars array<struct<ts: timestamp_ntz, seq: long, close: double>>"


def recall(store: Tables, ticks: DataFrame) -> DataFrame:
    """Load the stored bars for the symbols in ``ticks``."""
    stored = filter_by_batch_symbols(
        ticks, store.read("recent_bars", f"symbol string, {BARS_SCHEMA}")
    )
    return stored.select("symbol", inline("bars"))


def pack_bars(bars: DataFrame) -> DataFrame:
    """Collect each symbol's ``bars``, which should be few, into one ``BARS_SCHEMA`` array."""
    return bars.groupBy("symbol").agg(
        collect_list(struct("ts", "seq", "close")).alias("bars")
    )


def build_upsert(bars: DataFrame) -> Upsert:
    """Build an upsert that replaces each symbol's stored bars with ``bars`` (a few per symbol)."""
    return Upsert(pack_bars(bars), ["symbol"])
