"""Exact correlations between the daily returns of instruments in the same peer group.

Each group is split into blocks, and each pair of blocks (a tile) is computed as a matrix product in
one task. Only pairs that meet the threshold are emitted as rows, and large groups are distributed
across many tasks. The computation is still quadratic in group size: each pair has its own set of
overlapping days, which rules out an exact index.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
)

from barflow.functions.prices import EPSILON, varies
from barflow.operators import running
from barflow.operators.components import connected_components
from barflow.operators.series import Series
from barflow.session import materialize, get_shuffle_partitions

SYMBOLS_PER_BLOCK = 1024

# The matrix products are only a prefilter. They also keep pairs within this margin of the
# threshold, and pairs whose variance is so small relative to their sum of squares that the
# products are numerically unstable.
_SCREENING_MARGIN = 1e-6
_VALUES_PER_CHECK = 1 << 21


@dataclass(frozen=True)
class LinkRule:
    """The minimum correlation and number of overlapping days required to link two peers."""

    min_correlation: float = 0.8
    min_days: int = 10


def compute_peer_correlations(
    returns: DataFrame, instruments: DataFrame, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Return each linked pair (``symbol_a < symbol_b``) with its day count and correlation."""

    def list_pairs(tile: pa.Table) -> pa.Table:
        a, b, n_days, correlation = _find_correlated_pairs(tile, rule)
        return pa.table(
            {
                "peer_group_id": tile["peer_group_id"].take(a),
                "symbol_a": tile["symbol"].take(a),
                "symbol_b": tile["symbol"].take(b),
                "n_days": n_days,
                "correlation": correlation,
            }
        )

    schema = "peer_group_id long, symbol_a string, symbol_b string, n_days long, correlation double"
    return _map_tiles(returns, instruments, rule, list_pairs, schema)


def find_comoving_clusters(
    returns: DataFrame, instruments: DataFrame, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Return the minimum symbol and size of each instrument's connected component of linked peers.

    Each tile emits at most one edge per symbol, to the minimum symbol reachable within the tile, so
    even a fully connected group does not emit all of its pairs.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        a, b, _, _ = _find_correlated_pairs(tile, rule)
        roots = _find_component_min_nodes(len(tile), a, b)
        leaves = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {"a": tile["symbol"].take(leaves), "b": tile["symbol"].take(roots[leaves])}
        )

    edges = _map_tiles(
        returns, instruments, rule, find_spanning_edges, "a string, b string"
    )
    members = connected_components(edges).toDF("symbol", "cluster_symbol")
    sizes = members.groupBy("cluster_symbol").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        instruments.join(members, "symbol", "left")
        .withColumn("cluster_symbol", coalesce("cluster_symbol", "symbol"))
        .join(sizes, "cluster_symbol", "left")
        .select("symbol", "cluster_symbol", "cluster_size")
        .fillna({"cluster_size": 1})
    )


def _map_tiles(
    returns: DataFrame,
    instruments: DataFrame,
    rule: LinkRule,
    tile_func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each tile: the histories of one or two blocks, sorted by symbol."""
    daily_return = col("daily_return")
    history_entry = struct(unix_date("trade_date").alias("day"), daily_return)
    # Each history is bounded to one entry per calendar day, regardless of the symbol's tick count.
    histories = (
        returns.groupBy("symbol")
        .agg(
            collect_list(history_entry).alias("history"),
            varies(daily_return).alias("varies"),
        )
        .where(col("varies") & (size("history") >= rule.min_days))
        .join(instruments.where(col("peer_group_id").isNotNull()), "symbol")
        .select("peer_group_id", "symbol", "history.day", "history.daily_return")
    )

    def get_block_index(position_column: str) -> Column:
        return floor((col(position_column) - 1) / SYMBOLS_PER_BLOCK)

    blocks = (
        Series.of(
            materialize(histories), ["peer_group_id"], ["symbol"], has_copies=False
        )
        .running(position=running.count())
        .overall(group_size=running.count())
        .where(col("group_size") > 1)
        .with_columns(block=get_block_index("position"))
    )
    tile_keys = ["peer_group_id", "low", "high"]
    # Both stages are expensive for their input size, so set the partition count explicitly.
    n_partitions = get_shuffle_partitions(returns.sparkSession)
    return (
        blocks.rows.repartition(n_partitions, "symbol")
        .withColumn("partner", explode(sequence(lit(0), get_block_index("group_size"))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*tile_keys, "block", "symbol", "day", "daily_return")
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: tile_func(tile.sort_by("symbol")), schema)
    )


def _find_correlated_pairs(tile: pa.Table, rule: LinkRule) -> tuple[np.ndarray, ...]:
    """Return both row indices, the overlapping day count and the correlation per linked pair."""
    days, columns = np.unique(pc.list_flatten(tile["day"]), return_inverse=True)
    returns = np.full((len(tile), len(days)), np.nan)
    returns[pc.list_parent_indices(tile["day"]), columns] = pc.list_flatten(
        tile["daily_return"]
    )

    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == block[0])
    right = np.flatnonzero(block == block[-1])
    i, j = np.nonzero(
        _screen_candidate_pairs(returns[left], returns[right], rule)
        & (left[:, None] < right)
    )
    a, b = left[i], right[j]

    chunks = np.array_split(
        np.arange(len(a)), len(a) * len(days) // _VALUES_PER_CHECK + 1
    )
    chunk_results = [_pearson(returns[a[chunk]], returns[b[chunk]]) for chunk in chunks]
    n_days, correlation = map(np.concatenate, zip(*chunk_results))
    is_linked = correlation >= rule.min_correlation
    return a[is_linked], b[is_linked], n_days[is_linked], correlation[is_linked]


def _screen_candidate_pairs(x: np.ndarray, y: np.ndarray, rule: LinkRule) -> np.ndarray:
    """Return a mask of candidate pairs between rows of ``x`` and ``y``. Missing days are NaN."""
    has_x = 1.0 - np.isnan(x)
    has_y = 1.0 - np.isnan(y)
    x = np.nan_to_num(x - np.nanmedian(x, axis=1, keepdims=True))
    y = np.nan_to_num(y - np.nanmedian(y, axis=1, keepdims=True))
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    squares_x = n * (x**2 @ has_y.T)
    squares_y = n * (has_x @ (y**2).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    threshold = (rule.min_correlation - _SCREENING_MARGIN) * np.sqrt(
        np.abs(scaled_var_x * scaled_var_y)
    )
    is_unstable = (scaled_var_x <= _SCREENING_MARGIN * squares_x) | (
        scaled_var_y <= _SCREENING_MARGIN * squares_y
    )
    return (n >= rule.min_days) & (
        is_unstable | (n * (x @ y.T) - sum_x * sum_y >= threshold)
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count of overlapping days and the Pearson correlation over them.

    The correlation is NaN if either side is constant.
    """
    overlap = ~np.isnan(x + y)
    agg_kwargs = {"axis": 1, "where": overlap, "keepdims": True}

    def standardise(values: np.ndarray) -> np.ndarray:
        span = values.max(initial=-np.inf, **agg_kwargs) - values.min(
            initial=np.inf, **agg_kwargs
        )
        centred = values - values.mean(**agg_kwargs)
        return centred / np.where(
            span > EPSILON, np.sqrt((centred**2).sum(**agg_kwargs)), np.nan
        )

    correlation = (standardise(x) * standardise(y)).sum(axis=1, where=overlap)
    return overlap.sum(axis=1), np.clip(correlation, -1, 1)


def _find_component_min_nodes(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with its component's minimum node, given edges ``(a[i], b[i])``."""
    labels = np.arange(n)
    while not np.array_equal(labels[a], labels[b]):
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    return labels
