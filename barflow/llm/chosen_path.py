"""Finds sets that may be similar by following chosen paths.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). As there, a
set is first replaced by a fixed number of its tokens, a sketch. All sets start in one bucket. Each
bucket draws a few samples of token positions, and sets that share the sampled tokens follow one
path into a smaller bucket. Small buckets are searched by brute force, and large ones split again.
A run loses a similar pair with a known chance, so it is repeated until the target recall is met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from barflow.llm import ragged
from barflow.llm.forests import find_component_min_ids
from barflow.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES, unpack_sketches
from barflow.operators.frames import union_all
from barflow.operators.skew import with_group_totals
from barflow.session import materialize

SMALL_BUCKET_SIZE = 250
# A split samples this many tokens at once, since each level of the recursion costs a shuffle.
TOKENS_PER_STEP = 3

# How many sub-buckets the least similar accepted pair shares on average. Above 1, paths live on.
_MIN_EXPECTED_OFFSPRING = 1.2
# More levels than any input reaches, since each one shrinks the buckets that go on.
_MAX_DEPTH = 128


@dataclass(frozen=True)
class SearchPlan:
    """How often to run, into how many ``branches`` to split, and how well sketches must agree."""

    runs: int
    branches: int
    least_agreement: int
    recall: float

    @classmethod
    def reaching(cls, threshold: float, target_recall: float) -> SearchPlan:
        """The plan that finds a pair of similarity ``threshold`` with at least that chance.

        The tokens in which such a pair agrees are binomial. Given their number, the buckets that it
        shares form a branching process, and a run misses the pair if that process dies out.
        """
        if not (0.5 <= threshold <= 1 and 0 < target_recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )
        n = SKETCH_TOKENS
        agreeing = np.arange(SKETCH_TOKENS + 1)
        ways = np.array([float(math.comb(n, k)) for k in agreeing])
        chances = ways * threshold**agreeing * (1 - threshold) ** (n - agreeing)
        least = int(
            np.searchsorted(chances.cumsum(), (1 - target_recall) / 2, side="right")
        )

        follows = (agreeing[least:] / n) ** TOKENS_PER_STEP
        branches = math.ceil(_MIN_EXPECTED_OFFSPRING / follows[0])
        dies_out = 0
        for _ in range(_MAX_DEPTH):
            dies_out = (1 - follows + follows * dies_out) ** branches
        runs, recall = 0, 0.0
        while recall < target_recall:
            runs += 1
            recall = float(chances[least:] @ (1 - dies_out**runs))
        return cls(runs, branches, least, recall)


def find_candidate_links(
    sets: DataFrame, plan: SearchPlan, small_bucket: int = SMALL_BUCKET_SIZE
) -> DataFrame:
    """Links (``id``, ``other``) that connect the ``sets`` whose ``sketch`` is similar.

    A bucket gives at most one link per member. All runs advance together, in the same jobs.

    A large bucket that a split has hardly shrunk is a crowd of sets that are alike on average.
    Splitting it on would multiply its pairs, so it is connected whole.
    """
    size = col("size")
    is_small = size <= small_bucket
    is_crowd = ~is_small & (size * math.sqrt(plan.branches) > col("parent_size"))

    runs = explode(sequence(lit(1), lit(plan.runs)))
    levels = [
        _split_buckets(
            sets.withColumn("path", runs).withColumn("size", lit(sets.count())), plan
        )
    ]
    sets = materialize(sets.join(levels[0], "id", "left_semi"))
    while not (large := levels[-1].where(~is_small & ~is_crowd)).isEmpty():
        levels.append(_split_buckets(large.join(sets, "id"), plan))

    buckets = union_all(levels)
    crowds = buckets.where(is_crowd).select("id", col("first").alias("other"))
    small = buckets.where(is_small).join(sets, "id")
    return crowds.union(_brute_force_links(small, plan.least_agreement))


def _split_buckets(members: DataFrame, plan: SearchPlan) -> DataFrame:
    """The members of the sub-buckets that hold more than one set, with their ``size``."""
    paths = array(*(_extend_path(branch) for branch in range(plan.branches)))
    moved = members.select(
        "id", col("size").alias("parent_size"), explode(paths).alias("path")
    )
    sized = with_group_totals(
        moved, "path", "id", size=(F.sum, lit(1)), first=(F.min, "id")
    )
    return materialize(sized.where(col("size") > 1))


def _extend_path(branch: int) -> Column:
    """A set's path extended by its tokens at positions that only the path and ``branch`` decide."""

    def token(draw: int) -> Column:
        position = pmod(xxhash64("path", lit(branch), lit(draw)), SKETCH_TOKENS)
        return substring(
            "sketch", (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES
        )

    return xxhash64("path", lit(branch), *map(token, range(TOKENS_PER_STEP)))


def _brute_force_links(members: DataFrame, least_agreement: int) -> DataFrame:
    """Compare the sketches within each bucket, and connect those that agree well enough."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bounds = ragged.from_lists(batch["sets"])
            ids = sets.field("id").to_numpy()
            tokens = unpack_sketches(sets.field("sketch"))
            n_after = (
                bounds[ragged.value_row_indices(bounds) + 1] - np.arange(len(ids)) - 1
            )
            pairs = []
            for gap in range(1, n_after.max() + 1):
                left = np.flatnonzero(n_after >= gap)
                left = left[
                    (tokens[left] == tokens[left + gap]).sum(axis=1) >= least_agreement
                ]
                pairs.append([left, left + gap])
            least = find_component_min_ids(ids, *np.concatenate(pairs, axis=1))
            yield pa.record_batch({"id": ids[least < ids], "other": least[least < ids]})

    buckets = members.groupBy("path").agg(
        collect_list(struct("id", "sketch")).alias("sets")
    )
    return buckets.mapInArrow(compare_sketches, "id long, other long")
