"""Matches buy and sell notes to the next priced tick, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from barflow.functions.sentiment import text_to_action
from barflow.functions.times import HOUR, floor_time
from barflow.operators.asof import asof_join
from barflow.operators.bars import filter_priced_ticks
from barflow.operators.frames import union_all
from barflow.session import materialize
from barflow.sources.store import Append, Commit, Upsert
from barflow.streaming.lookups import get_column_bounds, with_day

# Maximum time between a note and the subsequent tick that fills it.
FILL_WINDOW = HOUR

_NOTE_KEY = ("day", "note_id")
_NOTE_COLUMNS = ("day", "note_id", "symbol", "posted_at", "action")
_TICK_COLUMNS = ("day", "symbol", "ts", "seq", "close")
_FILL_COLUMNS = {"fill_seq": "seq", "fill_ts": "ts", "fill_price": "close"}


def union_notes_and_ticks(notes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union buy and sell notes with priced ticks, since a job reads a single input stream."""
    classified_notes = with_day(notes, "posted_at").withColumn(
        "action", text_to_action(col("body"))
    )
    return union_all(
        [
            classified_notes.where(col("action") != "HOLD").select(*_NOTE_COLUMNS),
            with_day(filter_priced_ticks(ticks)).select(*_TICK_COLUMNS),
        ]
    )


def update_fills(batch: DataFrame, commit: Commit) -> None:
    """Merge a batch from :func:`union_notes_and_ticks` into the ``fills`` and ``ticks`` tables.

    New notes are matched against new ticks and stored ticks close in time. Stored notes close to
    a new tick are rematched against the new ticks and their existing fill.
    """
    notes = new_notes = batch.where(col("note_id").isNotNull()).select(*_NOTE_COLUMNS)
    ticks = new_ticks = batch.where(col("seq").isNotNull()).select(*_TICK_COLUMNS)
    if "fills" in commit.table_names:
        affected_fills = _filter_by_time_buckets(
            commit.read("fills"), "posted_at", new_ticks, "ts", direction=-1
        )
        candidate_ticks = _filter_by_time_buckets(
            commit.read("ticks"), "ts", new_notes, "posted_at", direction=1
        )
        fill_ticks = (
            affected_fills.withColumnsRenamed(_FILL_COLUMNS)
            .select(*_TICK_COLUMNS)
            .dropna()
        )
        notes = union_all([new_notes, affected_fills.select(*_NOTE_COLUMNS)])
        ticks = union_all([new_ticks, candidate_ticks, fill_ticks])

    matched = asof_join(
        notes,
        ticks.drop("day"),
        ("posted_at", "note_id"),
        ("ts", "seq"),
        "tick",
        after=True,
    )
    fill = when(col("tick.ts") <= col("posted_at") + FILL_WINDOW, col("tick"))
    fill_columns = [fill[field].alias(name) for name, field in _FILL_COLUMNS.items()]
    commit.write(
        fills=Upsert(matched.select(*_NOTE_COLUMNS, *fill_columns), _NOTE_KEY),
        ticks=Append(new_ticks),
    )


def _filter_by_time_buckets(
    stored: DataFrame,
    stored_time_col: str,
    incoming: DataFrame,
    incoming_time_col: str,
    direction: int,
) -> DataFrame:
    """Filter ``stored`` to rows matching an ``incoming`` row's symbol and time bucket.

    The adjacent bucket in ``direction`` is included too. Buckets are ``FILL_WINDOW`` long, so rows
    further away cannot match.
    """
    bucket = floor_time(col(incoming_time_col), FILL_WINDOW)
    candidate_buckets = explode(array(bucket, bucket + direction * FILL_WINDOW))
    symbol_buckets = with_day(
        incoming.select("symbol", candidate_buckets.alias("slot")), "slot"
    )
    return materialize(
        stored.where(col("day").between(*get_column_bounds(symbol_buckets, "day")))
        .withColumn("slot", floor_time(col(stored_time_col), FILL_WINDOW))
        .join(
            symbol_buckets.select("symbol", "slot").distinct(),
            ["symbol", "slot"],
            "left_semi",
        )
        .drop("slot")
    )
