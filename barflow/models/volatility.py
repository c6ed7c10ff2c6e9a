"""A GARCH(1, 1) model of each symbol's hourly volatility, with variance targeting.

With ``V`` the mean squared log return, each variance is ``(1 - alpha - beta) * V`` plus ``alpha``
times the previous squared return plus ``beta`` times the previous variance. A symbol has at most
one return per calendar hour, so each fit is a small task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, log

from barflow.operators import running
from barflow.operators.series import Series

# Values are in hundredths. Search a coarse (alpha, beta) grid, then refine around the best pair.
_COARSE_STEP = 5
_MAX_PERSISTENCE = 99

_SCHEMA = "symbol string, n_returns long, alpha double, beta double, loss double, next_volatility double"


def fit_volatility(hourly: Series, min_returns: int = 50) -> DataFrame:
    """Fit a model per symbol and return its parameters and one-step volatility forecast.

    Symbols with a constant price or fewer than ``min_returns`` returns are dropped.
    ``loss`` is the mean of ``ln(variance) + return ** 2 / variance``, the Gaussian deviance.
    """
    close = col("close")
    squared_return = col("square")
    returns = (
        hourly.look_back(
            1, lambda window: {"square": log(close / lag(close).over(window)) ** 2}
        )
        .where(squared_return.isNotNull())
        .overall(n_returns=running.count(), largest=running.highest(squared_return))
        .where((col("n_returns") >= min_returns) & (col("largest") > 0))
    )
    return (
        returns.select("symbol", "ts", squared_return)
        .groupBy("symbol")
        .applyInArrow(_fit_symbol, _SCHEMA)
    )


def _fit_symbol(returns: pa.Table) -> pa.Table:
    squared_returns = returns.sort_by("ts")["square"].to_numpy()
    coarse_grid = np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP)
    offsets = np.arange(1 - _COARSE_STEP, _COARSE_STEP)
    alpha, beta, _, _ = _grid_search(squared_returns, coarse_grid, coarse_grid)
    alpha, beta, loss, next_variance = _grid_search(
        squared_returns, alpha + offsets, beta + offsets
    )
    return pa.table(
        {
            "symbol": returns["symbol"][:1],
            "n_returns": [len(squared_returns)],
            "alpha": [alpha / 100],
            "beta": [beta / 100],
            "loss": [loss],
            "next_volatility": [np.sqrt(next_variance)],
        }
    )


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[int, int, float, float]:
    """Evaluate all valid pairs at once; return the best pair, its loss and its next variance."""
    alpha, beta = (grid.ravel() for grid in np.meshgrid(alphas, betas))
    is_valid = (alpha >= 0) & (beta >= 0) & (alpha + beta <= _MAX_PERSISTENCE)
    alpha, beta = alpha[is_valid], beta[is_valid]

    target_var = squared_returns.mean()
    decay = beta / 100
    variances = np.full((len(squared_returns) + 1, len(alpha)), target_var)
    variances[1:] = (
        (100 - alpha - beta) * target_var + np.outer(squared_returns, alpha)
    ) / 100
    for previous, current in zip(variances, variances[1:]):
        current += decay * previous

    losses = (np.log(variances[:-1]) + squared_returns[:, None] / variances[:-1]).mean(
        axis=0
    )
    best_index = losses.argmin()
    return (
        alpha[best_index],
        beta[best_index],
        losses[best_index],
        variances[-1, best_index],
    )
