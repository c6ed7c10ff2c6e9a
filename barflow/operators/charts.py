"""Prepare data for plotting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    inline,
    min_by,
    struct,
    when,
)

from barflow.functions.times import MICROSECOND, elapsed
from barflow.operators import running
from barflow.operators.series import Series


def signal_markers() -> list[Column]:
    """Return ``buy_marker`` and ``sell_marker``: the close where ``signal`` matches, else null."""
    return [
        when(col("signal") == side, col("close")).alias(f"{side}_marker")
        for side in ("buy", "sell")
    ]


def downsample(bars: Series, n_buckets: int = 100) -> DataFrame:
    """Keep the first, last, min and max bars in each of ``n_buckets`` time buckets per series.

    At that pixel width, the line chart looks the same as with the full series (Jugel et al., "M4",
    2014). Ties for the min or max close go to the earliest bar.
    """
    with_bounds = bars.overall(
        start=running.lowest(col("ts")), end=running.highest(col("ts"))
    )

    def micros_since_start(column_name: str) -> Column:
        return elapsed(col("start"), col(column_name), MICROSECOND)

    # Use decimal arithmetic because the product can overflow 64 bits.
    scaled_offset = micros_since_start("ts").cast("decimal(19)") * n_buckets
    bucket = call_function("div", scaled_offset, micros_since_start("end") + 1).cast(
        "int"
    )
    bar = struct(*bars.order, "close")
    extrema = [min_by(bar, struct(sign * col("close"), bar)) for sign in (1, -1)]
    selected_bars = array_distinct(array(F.min(bar), F.max(bar), *extrema))
    per_bucket = with_bounds.aggregate(bucket.alias("bucket"), chosen=selected_bars)
    return per_bucket.select(*bars.keys, "bucket", inline("chosen"))
