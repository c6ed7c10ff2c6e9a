"""As-of joins: match each row with the nearest row in time from another table.

Both tables are unioned into one series per key, and the match is a running aggregate over it. This
is linear in the input size, whereas a time-range join would be quadratic for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from barflow.operators import running
from barflow.operators.frames import union_all
from barflow.operators.series import Series

OTHER_COL = "_other"


def interleave(
    left: DataFrame,
    right: DataFrame,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    *,
    on: Sequence[str] = ("symbol",),
) -> Series:
    """Union two tables into one series per key, nesting ``right`` rows in the ``OTHER_COL`` struct.

    Each order names a time column and an integer tiebreaker column. Rows of one table with the same
    join keys, time and tiebreaker are treated as duplicates. At equal times, ``right`` rows sort
    first. As in a regular join, null keys never match.
    """

    def sort_keys(order: tuple[str, str], first: bool) -> list[Column]:
        time_col, tiebreaker_col = order
        return [
            col(time_col).alias("_time"),
            lit(not first).alias("_second"),
            col(tiebreaker_col).cast("long").alias("_tie"),
        ]

    payload = struct(*(name for name in right.columns if name not in on)).alias(
        OTHER_COL
    )
    merged = union_all(
        [
            left.select("*", *sort_keys(left_order, first=False)),
            right.dropna(subset=list(on)).select(
                *on, payload, *sort_keys(right_order, first=True)
            ),
        ]
    )
    return Series.of(merged, on, ["_time", "_second", "_tie"])


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    output_col: str,
    *,
    on: Sequence[str] = ("symbol",),
    after: bool = False,
) -> Series:
    """Join each deduplicated ``left`` row to the latest ``right`` row at or before its time.

    With ``after``, match the first strictly later ``right`` row instead. The match is added as the
    struct ``output_col``, which is null for unmatched rows. The result is a series in the order of
    ``left``; see :func:`interleave`.
    """
    merged = interleave(left, right, left_order, right_order, on=on)
    nearest = {output_col: running.last(col(OTHER_COL))}
    if after:
        matched = merged.reversed().running(**nearest).reversed()
    else:
        matched = merged.running(**nearest)
    return matched.where(col(OTHER_COL).isNull()).drop(OTHER_COL)
