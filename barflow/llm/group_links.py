"""Exact counts of the sets that meet a Jaccard similarity threshold within candidate groups.

Pairs are never materialized as rows. Each set is encoded as its symmetric difference from the
group's consensus set, which is small for a near-duplicate and preserves exact distances. A pair's
maximum allowed distance is the sum of two budgets, each a fixed fraction of one set's size. This
splits a group into three zones:

* ``core``: sets within their budget of the consensus, which are all linked to each other;
* ``fringe``: sets whose unique shingles (those in no other set's difference) alone exceed their
  budget, so no two of them are linked;
* ``rim``: all remaining sets.

Only cross-zone pairs and pairs within the rim are compared, in tiles of bounded size. Unique
shingles are extracted only for large groups: those with many blocks outside the core, whose tile
count would grow quadratically with group size. In these groups, sets that differ only in their
unique shingles are also collapsed into one representative.
"""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from barflow.llm import ragged
from barflow.llm.forests import find_component_min_ids
from barflow.operators.frames import evaluate_once, get_latest_rows
from barflow.operators.skew import salted_join, with_group_totals
from barflow.session import materialize

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Approximate sets per block, or fewer if their differences are large. A tile compares two blocks.
BLOCK_SETS = 1024
SHINGLES_PER_SET = 256
# Extracting unique shingles costs about as much shuffle as replicating a set to this many tiles, so
# it is only worthwhile when the rim has more blocks than this. It does not affect the result.
CROWD_BLOCKS = 8
# Number of members sampled for the majority-vote consensus. It does not affect the result.
VOTERS = 7

_SET = ("group", "id", "weight", "size", "difference", "n_private")
_ZONES = ("core", "rim", "fringe")
_RARE = 16
_MATRIX_COLUMNS = 1024


def find_links_within_groups(
    sets: DataFrame, threshold: Fraction, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Link similar ``sets``, given as ``id``, ``group``, ``weight`` and distinct ``shingles``.

    The result has a few rows per ``id``, whose ``n_links`` sum to the total weight of all other sets
    similar to it. The edges from ``id`` to ``other`` have the same connected components as the full
    similarity graph.
    """
    members = _assign_zones(_diff_from_consensus(sets), threshold, block_sets)
    is_large_group = col("rim_blocks") > CROWD_BLOCKS
    links = _find_links(members.where(~is_large_group), threshold)
    if not (large_groups := members.where(is_large_group)).isEmpty():
        links = links.union(
            _find_links_in_large_groups(
                large_groups.select(*_SET), threshold, block_sets
            )
        )
    return materialize(links)


def _find_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the links within each core zone plus those found by tiled pairwise comparison."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.combine_chunks().to_batches()[0], threshold)

    n_links = (col("core_weight") - col("weight")).alias("n_links")
    core_links = members.where(_is_in_zone("core")).select("id", "other", n_links)
    tiles = _tiles(members).groupBy("group", "low", "high")
    return core_links.union(
        tiles.applyInArrow(compare_tile, "id long, other long, n_links long")
    )


def _find_links_in_large_groups(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Link one representative per signature and propagate its links to the sets it represents.

    Sets with the same signature (the ``shape`` column) are equidistant from any third set, and
    differ from each other only in their unique shingles.
    """
    signature = sha2(to_json(struct("group", "size", "n_private", "difference")), 256)
    keyed_sets = with_group_totals(
        materialize(
            _remove_unique_shingles(sets).withColumn("shape", unhex(signature))
        ),
        "shape",
        spread_by="id",
        stand_in=(F.min, "id"),
        shape_weight=(F.sum, "weight"),
    )
    keyed_sets = materialize(keyed_sets)
    is_representative = col("id") == col("stand_in")
    representatives = (
        keyed_sets.where(is_representative)
        .withColumn("weight", col("shape_weight"))
        .select(*_SET)
    )
    links = materialize(
        _find_links(_assign_zones(representatives, threshold, block_sets), threshold)
    )

    link_counts = links.groupBy(col("id").alias("stand_in")).agg(
        F.sum("n_links").alias("n_links")
    )
    similar_within_signature = _is_similar(col("size"), col("n_private"), threshold)
    n_internal_links = when(
        similar_within_signature, col("shape_weight") - col("weight")
    ).otherwise(0)
    n_inherited_links = coalesce(when(~is_representative, col("n_links")), lit(0))
    propagated_links = salted_join(
        keyed_sets, link_counts, "stand_in", spread_by="id", how="left"
    ).select(
        "id",
        col("stand_in").alias("other"),
        (n_internal_links + n_inherited_links).alias("n_links"),
    )
    return links.union(propagated_links.where(col("n_links") > 0))


def _is_similar(total_size: Numbers, distance: Numbers, threshold: Fraction) -> Numbers:
    """Test the Jaccard threshold, given two sets' total size and symmetric difference size."""
    return (total_size - distance) * threshold.denominator >= (
        total_size + distance
    ) * threshold.numerator


def _diff_from_consensus(sets: DataFrame) -> DataFrame:
    """Replace ``shingles`` with their ``size`` and symmetric ``difference`` from the consensus."""
    sampled_sets = get_latest_rows(sets, VOTERS, keys=["group"], order=["id"]).groupBy(
        "group"
    )
    sampled_shingles = sampled_sets.agg(
        flatten(collect_list("shingles")).alias("unsorted"),
        shiftright(count("*").cast("int"), 1).alias("half"),
    )
    votes = col("votes")
    majority_shingles = F.filter(
        votes, lambda shingle, i: shingle == get(votes, i + col("half"))
    )
    consensus = evaluate_once(sampled_shingles, votes=sort_array("unsorted")).select(
        "group", array_distinct(majority_shingles).alias("consensus")
    )

    added = array_except("shingles", "consensus")
    missing = array_except("consensus", "shingles")
    differences = salted_join(sets, consensus, "group", spread_by="id").withColumns(
        {
            "size": F.size("shingles").cast("long"),
            "difference": concat(added, missing),
            "n_private": lit(0),
        }
    )
    return materialize(differences.select(*_SET))


def _remove_unique_shingles(sets: DataFrame) -> DataFrame:
    """Remove shingles found in only one ``difference`` of a group, counting them in ``n_private``."""
    exploded = sets.select("group", "id", explode("difference").alias("shingle"))
    shingle_counts = exploded.groupBy("group", "shingle").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    unique_by_id = (
        shingle_counts.where("n = 1")
        .groupBy("id")
        .agg(collect_list("shingle").alias("private"))
    )
    unique = coalesce("private", array())
    shared = sort_array(array_except("difference", unique))
    joined = sets.join(unique_by_id, "id", "left")
    return joined.withColumns(
        {"difference": shared, "n_private": F.size(unique)}
    ).select(*_SET)


def _is_in_zone(zone: str) -> Column:
    return col("zone") == zone


def _assign_zones(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    """Add each set's ``zone``, the block count per zone, and the core's total weight and min id."""
    size = col("size")
    n_unique = col("n_private")
    n_shared = F.size("difference")
    zone = (
        when(_is_similar(size, n_unique + n_shared, threshold), "core")
        .when(_is_similar(size, n_unique, threshold), "rim")
        .otherwise("fringe")
    )
    # Integer sums are order-independent, so block assignment is deterministic across task retries.
    cost = greatest(n_shared, lit(SHINGLES_PER_SET))
    with_totals = with_group_totals(
        sets.withColumn("zone", zone),
        "group",
        spread_by="id",
        **{
            name: (F.sum, when(_is_in_zone(name), cost).otherwise(0)) for name in _ZONES
        },
        core_weight=(F.sum, when(_is_in_zone("core"), col("weight"))),
        other=(F.min, when(_is_in_zone("core"), col("id"))),
    )
    block_capacity = block_sets * SHINGLES_PER_SET
    block_counts = {
        f"{name}_blocks": ceil(col(name) / block_capacity) for name in _ZONES
    }
    return materialize(with_totals.withColumns(block_counts).drop(*_ZONES))


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to its tiles (block pairs), skipping core-core and fringe-fringe pairs."""
    n_core, n_rim, n_fringe = (col(f"{name}_blocks") for name in _ZONES)
    id_hash = xxhash64("id")
    block = (
        when(_is_in_zone("core"), pmod(id_hash, n_core))
        .when(_is_in_zone("rim"), n_core + pmod(id_hash, n_rim))
        .otherwise(n_core + n_rim + pmod(id_hash, n_fringe))
    )
    first = when(_is_in_zone("core"), n_core).otherwise(0)
    last = n_core + n_rim + when(_is_in_zone("fringe"), 0).otherwise(n_fringe) - 1
    other_block = explode(sequence(first, last))
    paired = members.where(first <= last).withColumns(
        {"block": block, "partner": other_block}
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return paired.select(
        "group",
        low.alias("low"),
        high.alias("high"),
        (col("block") == low).alias("is_left"),
        (col("block") == high).alias("is_right"),
        *("id", "weight", "size", "difference", "n_private"),
    )


def _compare_tile(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    """Compare a tile's left and right sets pairwise. In a diagonal tile, both sides are the same."""
    ids, weights, sizes = (tile[name].to_numpy() for name in ("id", "weight", "size"))
    left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
    differences = tile["difference"]
    diff_sizes = (
        np.diff(ragged.from_lists(differences)[1]) + tile["n_private"].to_numpy()
    )
    overlaps = _count_overlaps(differences.take(left), differences.take(right))
    distances = diff_sizes[left, None] + diff_sizes[right] - 2 * overlaps
    adjacency = _is_similar(sizes[left, None] + sizes[right], distances, threshold)
    adjacency &= left[:, None] != right

    n_links = np.zeros(len(ids), np.int64)
    n_links[left], n_links[right] = (
        adjacency @ weights[right],
        weights[left] @ adjacency,
    )
    rows, columns = np.nonzero(adjacency)
    component_ids = find_component_min_ids(ids, left[rows], right[columns])
    return pa.table({"id": ids, "other": component_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _count_overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the intersection size of every pair of left and right lists.

    Matches on rare values are counted individually, and those on common values by matrix products.
    """
    (left_values, left_rows), (right_values, right_rows) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    first_match = np.searchsorted(right_values, left_values)
    n_matches = np.searchsorted(right_values, left_values, side="right") - first_match
    n_rare = np.where(n_matches <= _RARE, n_matches, 0)
    flat_indices = np.repeat(left_rows, n_rare) * len(right)
    flat_indices += right_rows[ragged.concat_ranges(first_match, n_rare)]
    counts = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    common_values = np.unique(left_values[n_matches > _RARE])
    for start in range(0, len(common_values), _MATRIX_COLUMNS):
        values = common_values[start : start + _MATRIX_COLUMNS]
        left_matrix = _build_membership_matrix(
            values, left_values, left_rows, len(left)
        )
        right_matrix = _build_membership_matrix(
            values, right_values, right_rows, len(right)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_inverted_index(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all list values in sorted order, along with the row index of each value."""
    values, offsets = ragged.from_lists(lists)
    order = np.argsort(values.to_numpy())
    return values.to_numpy()[order], ragged.value_row_indices(offsets)[order]


def _build_membership_matrix(
    targets: np.ndarray, values: np.ndarray, rows: np.ndarray, n: int
) -> np.ndarray:
    """Build an indicator matrix of ``n`` lists by ``targets``, with 1 where a list has the value."""
    starts = np.searchsorted(values, targets)
    counts = np.searchsorted(values, targets, side="right") - starts
    matrix = np.zeros((n, len(targets)), np.float32)
    matrix[
        rows[ragged.concat_ranges(starts, counts)],
        np.repeat(np.arange(len(targets)), counts),
    ] = 1
    return matrix
