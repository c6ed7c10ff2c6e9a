"""Approximate nearest-neighbour search over symbols, by correlation of daily returns.

Return histories are centred and normalised to unit vectors, so their dot product equals their
correlation. The vectors are sorted by a locality-sensitive hash (LSH) built from random
projections, which places similar vectors close together. Each ordering is split into buckets, and
all pairs within a bucket are compared. Bucket size is fixed, so a large cluster of similar symbols
cannot overload a task.

The number of orderings needed depends on the data. Exact results are therefore computed for a small
sample of symbols, and orderings are added until the sample reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    floor,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barflow.functions.prices import varies
from barflow.operators import running
from barflow.operators.frames import create_empty_df
from barflow.operators.series import Series
from barflow.session import materialize, get_shuffle_partitions

SYMBOLS_PER_STRETCH = 2048
ORDERS_PER_PASS = 8
PANEL_SIZE = 512

# An LSH key has _KEY_DIGITS digits, each the index of the nearest of _DIRECTIONS random directions.
_KEY_DIGITS = 8
_DIRECTIONS = 64

_MATCH_SCHEMA = "symbol string, neighbour string, correlation double"


def find_nearest_symbols(
    returns: DataFrame, tolerance: float = 0.05, recall: float = 0.97
) -> DataFrame:
    """Find each symbol's approximate nearest ``neighbour`` and their correlation.

    Only symbols with non-constant ``returns`` covering every day are eligible. The search stops
    once a ``recall`` fraction of the sample is within ``tolerance`` of its exact best correlation.
    If only one symbol is eligible, it has no neighbour and the result is empty.
    """
    if tolerance <= 0 or recall > 1:
        raise ValueError(
            "The search needs a positive tolerance and a recall of at most 1."
        )
    histories = materialize(
        _collect_complete_histories(materialize(returns.drop("close")))
    )
    n_symbols = histories.count()
    ground_truth = materialize(_compute_exact_sample_correlations(histories))
    is_within_tolerance = col("correlation") >= col("attainable") - tolerance
    best_matches = create_empty_df(histories.sparkSession, _MATCH_SCHEMA)
    for first_seed in count(step=ORDERS_PER_PASS):
        matches = _search_approx_neighbours(
            histories, n_symbols, range(first_seed, first_seed + ORDERS_PER_PASS)
        )
        best_matches = materialize(
            _select_best_matches(best_matches.unionByName(matches))
        )
        sample = best_matches.join(ground_truth, "symbol")
        n_hits, n_sampled = sample.select(
            count_if(is_within_tolerance), F.count("*")
        ).first()
        if n_hits >= recall * n_sampled:
            return best_matches


def _collect_complete_histories(returns: DataFrame) -> DataFrame:
    """Collect each eligible symbol's daily returns into a date-ordered ``history`` array."""
    daily_return = col("daily_return")
    n_days = returns.select(count_distinct("trade_date")).scalar()
    history = sort_array(collect_list(struct("trade_date", daily_return)))[
        "daily_return"
    ]
    return (
        returns.groupBy("symbol")
        .agg(history.alias("history"), varies(daily_return).alias("varies"))
        .where(col("varies") & (size("history") == n_days))
        .drop("varies")
    )


def _search_approx_neighbours(
    histories: DataFrame, n_symbols: int, seeds: Sequence[int]
) -> DataFrame:
    """Find each symbol's best match within its bucket, for each seed's LSH ordering."""

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_unit_vectors(batch)
            for seed in seeds:
                keys = {
                    "sort_key": _compute_lsh_keys(vectors, seed),
                    "seed": pa.repeat(seed, len(batch)),
                }
                yield pa.record_batch({"symbol": batch["symbol"], **keys})

    def match_within_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("symbol")
        return _find_best_candidates(bucket, bucket)

    lsh_keys = histories.mapInArrow(
        add_sort_keys, "symbol string, sort_key long, seed long"
    )
    sort_keys = lsh_keys.withColumn("shuffle", xxhash64("seed", "symbol"))
    ordered = Series.of(
        materialize(sort_keys),
        ["seed"],
        ["sort_key", "shuffle", "symbol"],
        has_copies=False,
    ).running(position=running.count())
    # Size buckets evenly so that the last one never ends up with a single symbol.
    n_buckets = math.ceil(n_symbols / SYMBOLS_PER_STRETCH)
    bucket_id = floor((col("position") - 1) * n_buckets / n_symbols).alias("stretch")
    return (
        ordered.select("seed", bucket_id, "symbol")
        .join(histories, "symbol")
        .repartition(get_shuffle_partitions(histories.sparkSession), "seed", "stretch")
        .groupBy("seed", "stretch")
        .applyInArrow(match_within_bucket, _MATCH_SCHEMA)
    )


def _compute_exact_sample_correlations(histories: DataFrame) -> DataFrame:
    """Compute the best ``attainable`` correlation for ``PANEL_SIZE`` symbols in one full scan."""
    sample = histories.orderBy(xxhash64("symbol"), "symbol").limit(PANEL_SIZE).toArrow()

    def match_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_best_candidates(
                sample, pa.Table.from_batches([batch])
            ).to_batches()

    matches = histories.mapInArrow(match_sample, _MATCH_SCHEMA)
    return matches.groupBy("symbol").agg(F.max("correlation").alias("attainable"))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = matches.groupBy("symbol").agg(
        F.max(struct("correlation", "neighbour")).alias("best")
    )
    return best.select("symbol", "best.neighbour", "best.correlation")


def _to_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Mean-centre and L2-normalise each row's return history."""
    histories = np.stack(table["history"].to_numpy(zero_copy_only=False))
    centred = histories - histories.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _compute_lsh_keys(vectors: np.ndarray, seed: int) -> np.ndarray:
    shape = (_KEY_DIGITS, vectors.shape[1], _DIRECTIONS)
    directions = np.random.default_rng(seed).standard_normal(shape)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return _DIRECTIONS ** np.arange(_KEY_DIGITS) @ (vectors @ directions).argmax(axis=2)


def _find_best_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query symbol's most correlated candidate, if any, excluding self-matches."""
    correlations = np.clip(
        _to_unit_vectors(queries) @ _to_unit_vectors(candidates).T, -1, 1
    )
    column_by_symbol = {
        symbol: i for i, symbol in enumerate(candidates["symbol"].to_pylist())
    }
    for row, symbol in enumerate(queries["symbol"].to_pylist()):
        if symbol in column_by_symbol:
            correlations[row, column_by_symbol[symbol]] = -np.inf
    max_correlations = correlations.max(axis=1)
    matches = {
        "symbol": queries["symbol"],
        "neighbour": candidates["symbol"].take(correlations.argmax(axis=1)),
        "correlation": max_correlations,
    }
    return pa.table(matches).filter(max_correlations > -np.inf)
