"""Vectorised BPE merging over batches of short pre-tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from barflow.llm import ragged

# Maximum pre-token length in bytes for vectorised merging, whose cost is quadratic in the length.
SHORT_PIECE_LENGTH = 48

_NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Merges the lowest-ranked adjacent token pair, leftmost first, until no merge rule applies."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]) -> None:
        """Index ``merges``, given as ``(left_id, right_id, rank, merged_id)`` tuples."""
        left, right, ranks, merged_ids = (
            np.array(list(merges), np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, _NO_RANK)
        self._unions = merged_ids

    def merge(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to non-empty rows and return the token ids with their row indices."""
        ids = ids.astype(np.int64)
        rows = ragged.value_row_indices(bounds)
        rules = self._pairs_at(np.arange(len(ids)), ids, rows)
        finished = [np.zeros((2, 0), np.int64)]
        while len(ids):
            starts = np.flatnonzero(ragged.run_start_mask(rows))
            min_keys = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(ids)), starts
            )
            can_merge = min_keys >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append([ids[~is_active], rows[~is_active]])

            positions = min_keys[can_merge] & 0xFFFFFFFF
            ids[positions], is_active[positions + 1] = (
                self._unions[rules[positions]],
                False,
            )
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            rows = rows[active_indices]
            rules = rules[active_indices]
            positions = np.searchsorted(active_indices, positions)
            changed = np.concatenate([positions[positions > 0] - 1, positions])
            rules[changed] = self._pairs_at(changed, ids, rows)
        return tuple(np.concatenate(finished, axis=1))

    def _pairs_at(
        self, positions: np.ndarray, ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the merge rule index for the pair starting at each position, or -1 if none."""
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        rules = self._pairs.get_indexer(ids[positions] << 32 | ids[next_pos])
        return np.where(
            (next_pos > positions) & (rows[next_pos] == rows[positions]), rules, -1
        )


def encode_with_fallback(
    pretokens: pa.Array,
    can_batch: np.ndarray,
    encode_batch: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    encode_one: Callable[[bytes], list[int]],
) -> ragged.Ragged:
    """Encode ``pretokens`` with a ``PairMerger`` where ``can_batch`` is set, else one at a time."""
    ids, rows = encode_batch(pretokens.filter(can_batch))
    fallback_ids = [
        encode_one(pretoken)
        for pretoken in ragged.to_objects(pretokens.filter(~can_batch))
    ]
    ids = np.concatenate(
        [ids, np.fromiter(chain.from_iterable(fallback_ids), np.int64)]
    )
    fallback_rows = np.repeat(
        np.flatnonzero(~can_batch), np.fromiter(map(len, fallback_ids), np.int64)
    )
    rows = np.concatenate([np.flatnonzero(can_batch)[rows], fallback_rows])
    counts = np.bincount(rows, minlength=len(pretokens))
    return ids[np.argsort(rows, kind="stable")], ragged.lengths_to_bounds(counts)
