"""Jobs that emit each result once, after the watermark has passed it.

Ticks must arrive in ``published_at`` order. The watermark is the latest ``published_at`` of any
on-time tick minus ``ALLOWED_DELAY``. Future ticks cannot have been published before that tick, so
everything before the watermark is final. Ticks are buffered in the ``waiting`` table until then.
Late ticks go to the ``late`` table, as do out-of-order ticks for an already finalized period.

The end of a run does not advance the watermark, so the next run resumes as if uninterrupted.
Provisional results from the buffered ticks are added only at read time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lead,
    max_by,
    min_by,
    struct,
)

from barflow.functions.times import HOUR, MICROSECOND, epoch_micros, floor_time
from barflow.operators.bars import (
    BAR_KEY_COLUMNS,
    priced_bars,
    filter_priced_ticks,
    tail,
)
from barflow.operators.cutting import count_rows, repartition_by_row_count
from barflow.operators.features import LONG_WINDOW
from barflow.operators.quality import ALLOWED_DELAY, is_late
from barflow.operators.series import Series
from barflow.operators.signals import with_crossover_signals, signal_events
from barflow.session import materialize
from barflow.sources.store import Append, Commit, Tables, Upsert
from barflow.streaming import recent_bars

_MIN_WATERMARK = -(2**63)
_HOUR_MICROS = HOUR // MICROSECOND
_ALERT_COLUMNS = (*BAR_KEY_COLUMNS, "close", "short_ma", "long_ma", "signal")


def close_hours(batch: DataFrame, commit: Commit) -> None:
    """Append OHLC bars to the ``bars`` table for each hour that the watermark has passed.

    A tick is late if it is published ``ALLOWED_DELAY`` or more after the end of its hour.
    """
    hour_end = floor_time(col("ts"), HOUR) + HOUR
    late_condition = col("published_at") >= hour_end + ALLOWED_DELAY
    prev_watermark, watermark = _advance_watermark(batch.where(~late_condition), commit)
    on_time_ticks, late_upsert = _split_late_ticks(
        batch, late_condition | (epoch_micros(hour_end) <= prev_watermark)
    )
    if (
        "bars" in commit.table_names
        and prev_watermark // _HOUR_MICROS == watermark // _HOUR_MICROS
    ):
        commit.write(waiting=Append(on_time_ticks), late=late_upsert)
        return

    ticks = commit.read("waiting", on_time_ticks.schema).union(on_time_ticks)
    is_final = epoch_micros(hour_end) <= watermark
    commit.write(
        bars=Append(_aggregate_hourly_bars(ticks.where(is_final))),
        waiting=ticks.where(~is_final),
        late=late_upsert,
    )


def get_current_bars(store: Tables) -> DataFrame:
    """Return the finalized bars from :func:`close_hours` plus provisional bars for open hours."""
    return store.read("bars").union(_aggregate_hourly_bars(store.read("waiting")))


def raise_alerts(batch: DataFrame, commit: Commit) -> None:
    """Append the crossovers in newly finalized bars to the ``alerts`` table.

    The batch is scanned three times: for a per-symbol summary, for the pending and late ticks, and
    for a single pass over the finalized bars that finds both the alerts and the bars kept as state.
    """
    max_published_at = F.max("published_at").alias("published_at")
    summary = materialize(
        _summarize_by_symbol(batch.where(~is_late()), max_published_at)
    )
    prev_watermark, watermark = _advance_watermark(summary, commit)
    event_time = epoch_micros(col("ts"))
    late_condition = is_late() | (event_time < prev_watermark)
    is_final = event_time < watermark
    on_time_ticks, _ = _split_late_ticks(batch, late_condition)
    pending_ticks, late_upsert = _split_late_ticks(
        materialize(batch.where(late_condition | ~is_final)), late_condition
    )
    buffered_ticks = commit.read("waiting", on_time_ticks.schema)

    tick_counts = (
        _summarize_by_symbol(buffered_ticks)
        .union(summary.drop("published_at"))
        .where(is_final)
    )
    bars = _prepend_recent_bars(
        commit, buffered_ticks.union(on_time_ticks).where(is_final), tick_counts
    )
    # This also flags the end of every chunk of a long series, but still leaves few candidate rows.
    flagged = with_crossover_signals(bars).within_pieces(
        lambda window: {"near_end": lead("close", LONG_WINDOW).over(window).isNull()}
    )
    is_candidate = col("near_end") | col("signal").isNotNull()
    candidates = materialize(
        flagged.where(is_candidate).select(*_ALERT_COLUMNS, "near_end")
    )
    tail_rows = repartition_by_row_count(
        candidates.where("near_end"), bars.keys, bars.n_rows
    )
    signal_series, tail_series = (
        Series.bounded(df, bars.keys, bars.order) for df in (candidates, tail_rows)
    )
    commit.write(
        alerts=Append(_get_crossover_alerts(signal_series, since=prev_watermark)),
        recent_bars=recent_bars.build_upsert(tail(tail_series, LONG_WINDOW)),
        waiting=buffered_ticks.where(~is_final).union(pending_ticks),
        late=late_upsert,
    )


def get_current_alerts(store: Tables) -> DataFrame:
    """Return the alerts from :func:`raise_alerts` plus provisional alerts for buffered ticks."""
    ticks = store.read("waiting")
    provisional = with_crossover_signals(
        _prepend_recent_bars(store, ticks, _summarize_by_symbol(ticks))
    )
    return store.read("alerts").union(
        _get_crossover_alerts(provisional, since=store.progress["settled_until"])
    )


def _aggregate_hourly_bars(ticks: DataFrame) -> DataFrame:
    sort_key = struct("ts", "seq")
    return ticks.groupBy("symbol", floor_time(col("ts"), HOUR).alias("hour_start")).agg(
        min_by("close", sort_key).alias("open"),
        F.max("close").alias("high"),
        F.min("close").alias("low"),
        max_by("close", sort_key).alias("close"),
        count_distinct("seq").alias("n_ticks"),
    )


def _summarize_by_symbol(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest ``ts``, the tick count ``n_ticks`` and any ``extra_aggs`` per symbol."""
    tick_count = count("*").alias("n_ticks")
    return ticks.groupBy("symbol").agg(F.min("ts").alias("ts"), tick_count, *extra_aggs)


def _prepend_recent_bars(
    store: Tables, ticks: DataFrame, tick_counts: DataFrame
) -> Series:
    """Prepend each symbol's stored recent bars to ``ticks``.

    ``tick_counts`` is a :func:`_summarize_by_symbol` result that covers ``ticks``.
    """
    history = materialize(recent_bars.recall(store, tick_counts))
    counts = count_rows(
        tick_counts.union(_summarize_by_symbol(history)), ["symbol"], weight="n_ticks"
    )
    return priced_bars(ticks.unionByName(history), counts)


def _get_crossover_alerts(signal_series: Series, since: int) -> DataFrame:
    return (
        signal_events(signal_series)
        .where(epoch_micros(col("ts")) >= since)
        .select(*_ALERT_COLUMNS)
    )


def _advance_watermark(on_time_ticks: DataFrame, commit: Commit) -> tuple[int, int]:
    """Advance the watermark and return its previous and new values in epoch microseconds."""
    prev_watermark = watermark = commit.progress.get("settled_until", _MIN_WATERMARK)
    if (
        max_published_at := on_time_ticks.select(
            epoch_micros(F.max("published_at"))
        ).first()[0]
    ) is not None:
        watermark = max(prev_watermark, max_published_at - ALLOWED_DELAY // MICROSECOND)
    commit.progress["settled_until"] = watermark
    return prev_watermark, watermark


def _split_late_ticks(
    batch: DataFrame, late_condition: Column
) -> tuple[DataFrame, Upsert]:
    """Split the batch's priced ticks into on-time ticks and an upsert of the late ones."""
    priced_ticks = filter_priced_ticks(batch)
    late_upsert = Upsert(
        priced_ticks.where(late_condition).dropDuplicates(["seq"]), ["seq"]
    )
    return (
        priced_ticks.where(~late_condition).select(*BAR_KEY_COLUMNS, "close"),
        late_upsert,
    )
