"""Bootstrap confidence intervals for the mean growth of each symbol's trades.

A symbol's trades are resampled in blocks, so no task has to hold all of them. The result is
equivalent to the standard bootstrap: shared seeds let the blocks allocate each resample's draws
consistently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sort_array, xxhash64

from barflow.operators import running
from barflow.operators.series import Series
from barflow.session import materialize, get_shuffle_partitions

TRADES_PER_BLOCK = 1024


def bootstrap_mean_growth(
    trades: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    min_trades: int = 10,
) -> DataFrame:
    """Compute ``mean_growth`` and its confidence interval (``mean_low``, ``mean_high``) per symbol.

    ``trades`` must have ``symbol``, ``trade_no`` and ``growth`` columns. Symbols with fewer than
    ``min_trades`` trades are omitted. Sampling is deterministic for a given set of trades.
    """
    block_size = TRADES_PER_BLOCK
    materialized_trades = materialize(trades.select("symbol", "trade_no", "growth"))
    blocks = (
        Series.of(materialized_trades, ["symbol"], ["trade_no"], has_copies=False)
        .running(position=running.count())
        .overall(n_trades=running.count())
        .where(col("n_trades") >= min_trades)
        .with_columns(block=floor((col("position") - 1) / block_size))
        .with_columns(seed=xxhash64("symbol"))
    )

    def resample_block(block: pa.Table) -> pa.Table:
        first_row = block.slice(0, 1).to_pylist()[0]
        growth = np.sort(block["growth"].to_numpy())
        offset = first_row["block"] * block_size
        seed = first_row["seed"] % 2**64
        draw_counts = _sample_block_draw_counts(
            offset, block_size, first_row["n_trades"], seed, n_resamples
        )
        samples = np.random.default_rng([seed, 0, offset]).choice(
            growth, draw_counts.sum()
        )
        sums = np.bincount(
            np.repeat(np.arange(n_resamples), draw_counts), samples, n_resamples
        )
        return pa.table(
            [[first_row["symbol"]], [len(growth)], [growth.sum()], [sums]],
            names=["symbol", "n", "total", "sums"],
        )

    # Resampling is compute-heavy for its input size, so set the partition count explicitly.
    per_block = (
        blocks.rows.repartition(
            get_shuffle_partitions(trades.sparkSession), "symbol", "block"
        )
        .groupBy("symbol", "block")
        .applyInArrow(
            resample_block, "symbol string, n long, total double, sums array<double>"
        )
    )
    per_symbol = per_block.groupBy("symbol").agg(
        F.sum("n").alias("n_trades"),
        F.sum("total").alias("total"),
        # Sum the blocks' arrays element-wise to avoid exploding to one row per resample.
        sort_array(vector_to_array(Summarizer.sum(array_to_vector("sums")))).alias(
            "sums"
        ),
    )
    tail_size = int((n_resamples - 1) * (1 - confidence) / 2)
    n_trades, sums = col("n_trades"), col("sums")
    return per_symbol.select(
        "symbol",
        n_trades,
        (col("total") / n_trades).alias("mean_growth"),
        (sums[tail_size] / n_trades).alias("mean_low"),
        (sums[n_resamples - 1 - tail_size] / n_trades).alias("mean_high"),
    )


def _sample_block_draw_counts(
    first: int, size: int, n_trades: int, seed: int, n_resamples: int
) -> np.ndarray:
    """Sample how many of each resample's ``n_trades`` draws fall in the block at offset ``first``.

    Bisects the range of trades down to the block, splitting the draws binomially at each level.
    Within a symbol, a split's seed depends only on its range, so all blocks in that range compute
    the same split.
    """
    start, end = 0, n_trades
    draw_counts = np.full(n_resamples, n_trades)
    while end - start > size:
        n_blocks = -((start - end) // size)
        middle = start + n_blocks // 2 * size
        rng = np.random.default_rng([seed, end, start])
        lower_counts = rng.binomial(draw_counts, (middle - start) / (end - start))
        if first < middle:
            draw_counts, end = lower_counts, middle
        else:
            draw_counts = draw_counts - lower_counts
            start = middle
    return draw_counts
