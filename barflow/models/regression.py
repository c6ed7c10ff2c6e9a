"""Per-series AR(1) model: a least-squares regression of each return on the previous return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from barflow.functions.prices import EPSILON, varies
from barflow.operators.features import bar_return
from barflow.operators.series import Series


def fit_next_return(bars: Series, min_examples: int = 20) -> DataFrame:
    """Fit each series and return its ``intercept``, ``slope`` and ``forecast_close``.

    Series with constant lagged returns or fewer than ``min_examples`` examples are dropped.
    """
    x, y = col("previous_return"), col("returns")
    lagged = bars.look_back(
        2,
        lambda window: {"returns": bar_return(window)},
        lambda window: {"previous_return": lag(y).over(window)},
    )
    fitted = lagged.where(x.isNotNull()).aggregate(
        n_examples=count("*"),
        varies=varies(x),
        intercept=_zero_if_negligible(regr_intercept(y, x)),
        slope=_zero_if_negligible(regr_slope(y, x)),
        last=bars.latest(struct("close", y)),
    )
    next_return = col("intercept") + col("slope") * col("last.returns")
    return fitted.where(col("varies") & (col("n_examples") >= min_examples)).select(
        *bars.keys,
        "n_examples",
        "intercept",
        "slope",
        (col("last.close") * (1 + next_return)).alias("forecast_close"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
