"""Data quality checks for the price feed: spikes and duplicate, late or out-of-order ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    sort_array,
    struct,
    to_date,
    when,
)

from barflow.functions.times import MICROSECOND, elapsed
from barflow.operators import running
from barflow.operators.series import Series

# Maximum delay between a tick's event time and its publication before it counts as late.
ALLOWED_DELAY = timedelta(minutes=10)


def is_late() -> Column:
    """Return a predicate for ticks published more than ``ALLOWED_DELAY`` after their ``ts``."""
    return col("published_at") > col("ts") + ALLOWED_DELAY


def detect_price_spikes(
    bars: Series, factor: float = 1.25, neighbours: int = 2
) -> DataFrame:
    """Return bars whose close deviates from the centred rolling median by more than ``factor``.

    The median covers the bar and ``neighbours`` bars on each side. Bars without a full window are
    skipped.
    """
    lookback = 2 * neighbours

    def centred_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        closes = [F.lag("close", lag).over(window_spec) for lag in range(lookback + 1)]
        median = sort_array(array(*closes))[neighbours]
        return {
            "centre": F.lag(struct(*bars.order, "close"), neighbours).over(window_spec),
            "local_median": when(closes[-1].isNotNull(), median),
        }

    close = col("close")
    median = col("local_median")
    direction = when(close > factor * median, "up").when(
        median > factor * close, "down"
    )
    return (
        bars.look_back(lookback, centred_window_columns)
        .select(*bars.keys, "centre.*", "local_median")
        .withColumn("direction", direction)
        .where(col("direction").isNotNull())
    )


def build_late_tick_report(ticks: DataFrame) -> DataFrame:
    """Report tick counts and the maximum delay per symbol and publication date.

    Counts cover distinct, duplicate, late and out-of-order ticks. A tick is out of order if another
    tick for the same symbol has a lower ``seq`` but a later ``ts``.
    """
    dated_ticks = ticks.select(
        "symbol",
        "seq",
        "ts",
        "published_at",
        to_date("published_at").alias("publish_date"),
    )
    arrivals = Series.of(dated_ticks, ["symbol"], ["seq"]).running(
        newest=running.highest(col("ts"))
    )
    report = arrivals.aggregate(
        "publish_date",
        n_ticks=count("*"),
        n_late=count_if(is_late()),
        n_out_of_order=count_if(col("ts") < col("newest")),
        max_delay_us=F.max(elapsed(col("ts"), col("published_at"), MICROSECOND)),
    )
    group_keys = ["symbol", "publish_date"]
    return report.join(dated_ticks.groupBy(*group_keys).count(), group_keys).select(
        *group_keys,
        "n_ticks",
        (col("count") - col("n_ticks")).alias("n_repeats"),
        "n_late",
        "n_out_of_order",
        "max_delay_us",
    )
