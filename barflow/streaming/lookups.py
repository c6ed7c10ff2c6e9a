"""Helpers for reading only the part of a growing table that is relevant to a batch.

Lookups by time use partition pruning on the ``day`` column. Lookups by sequence number rely on
Parquet statistics for data skipping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit

# Maximum number of (symbol, day) pairs to broadcast in a lookup; the rest use a shuffle join.
BROADCAST_PAIRS = 500_000


def with_day(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add a ``day`` column with the date of ``time_col``."""
    return df.withColumn("day", col(time_col).cast("date"))


def get_column_bounds(batch: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals, which are null for an empty batch."""
    return _get_bounds_by_column(batch, [name])[name]


def _get_bounds_by_column(
    batch: DataFrame, names: Sequence[str]
) -> dict[str, tuple[Column, Column]]:
    """Compute :func:`get_column_bounds` for several columns in a single scan."""
    bound_exprs = [
        array(F.min(name), F.max(name)).cast("array<string>") for name in names
    ]
    return {
        name: tuple(lit(bound).cast(batch.schema[name].dataType) for bound in bounds)
        for name, bounds in zip(names, batch.select(bound_exprs).first())
    }


def filter_by_batch_symbols(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored``, which should have few rows per symbol, to the symbols in ``batch``."""
    return stored.join(batch.select("symbol").distinct(), "symbol", "left_semi")


def filter_by_symbol_days(symbol_days: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``stored`` to the (symbol, day) pairs in ``symbol_days``, reading only those days.

    The lookback of a few sparse symbols can extend to any day. To avoid shuffling the history for
    them, the days with the fewest requested symbols are filtered with a broadcast join.
    """
    day, join_keys = col("day"), ["symbol", "day"]
    broadcast_days, shuffle_days, n_pairs = [], [], 0
    for date, count in sorted(
        symbol_days.groupBy(day).count().collect(), key=lambda row: row[1]
    ):
        n_pairs += count
        (broadcast_days if n_pairs <= BROADCAST_PAIRS else shuffle_days).append(date)
    broadcast_pairs = broadcast(
        symbol_days.where(day.isin(broadcast_days)).select(*join_keys)
    )
    matched = stored.where(day.isin(broadcast_days)).join(
        broadcast_pairs, join_keys, "left_semi"
    )
    if shuffle_days:
        matched = matched.unionByName(
            stored.where(day.isin(shuffle_days)).join(
                symbol_days, join_keys, "left_semi"
            )
        )
    return matched


def get_distinct_new_rows(
    batch: DataFrame, stored: DataFrame, number: str, *extra_keys: str
) -> DataFrame:
    """Deduplicate ``batch`` on ``number`` and ``extra_keys``, and drop keys already in ``stored``.

    Sequence numbers roughly follow arrival order, so only a narrow range of ``stored`` is read.
    """
    key = [number, *extra_keys]
    pruned = _prune_to_batch_range(batch, stored, number)
    return batch.dropDuplicates(key).join(pruned.select(*key), key, "left_anti")


def get_new_rows(
    batch: DataFrame,
    stored: DataFrame,
    number: str,
    batch_bounds: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`get_distinct_new_rows`, but without deduplicating the batch.

    This avoids shuffling rows outside the range of ``stored``. To save a scan of the batch, pass
    ``batch_bounds``: a few rows containing its min and max ``number`` and ``day``.
    """
    stored_keys = _prune_to_batch_range(
        batch if batch_bounds is None else batch_bounds, stored, number
    ).select(number)
    in_stored_range = col(number).between(*get_column_bounds(stored_keys, number))
    unmatched = batch.where(in_stored_range).join(stored_keys, number, "left_anti")
    return batch.where(~coalesce(in_stored_range, lit(False))).unionByName(unmatched)


def _prune_to_batch_range(
    batch: DataFrame, stored: DataFrame, number: str
) -> DataFrame:
    names = [name for name in (number, "day") if name in stored.columns]
    for name, bounds in _get_bounds_by_column(batch, names).items():
        stored = stored.where(col(name).between(*bounds))
    return stored
