"""64-bit word shingle hashes and fixed-size MinHash sketches for batches of texts.

Words are case-sensitive and delimited by ASCII whitespace. A text shorter than the shingle size,
including an empty text, produces a single shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barflow.llm import ragged

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> ragged.Ragged:
    """Hash every window of ``shingle_size`` consecutive words in each text, in order."""
    words, bounds = ragged.words(texts)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(
        ragged.hash_strings(words), np.repeat(bounds[1:], shingle_size), 0
    )
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + padded[offset:]
    counts = np.maximum(np.diff(bounds) - shingle_size + 1, 1)
    starts = ragged.concat_ranges(
        bounds[:-1] + shingle_size * np.arange(len(texts)), counts
    )
    return ragged.mix64(hashes[starts]), ragged.lengths_to_bounds(counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return a sorted list of distinct shingle hashes for each text."""
    hashes, bounds = shingle_hashes(texts, shingle_size)
    hashes = hashes.view(np.int64)
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    is_first = ragged.run_start_mask(hashes, ragged.value_row_indices(bounds))
    return ragged.to_lists(hashes[is_first], ragged.lengths_to_bounds(is_first)[bounds])


def compute_minhash_sketches(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Compute each text's MinHash sketch using ``SKETCH_TOKENS`` fixed random permutations.

    Two texts match on a token with probability equal to their Jaccard similarity. Tokens are
    truncated to ``TOKEN_BYTES``, which can add false matches but never removes true ones.
    """
    hashes, bounds = shingle_hashes(texts, shingle_size)
    odd_hashes = hashes.astype(np.uint32) | 1
    multipliers = (
        ragged.mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(odd_hashes * multiplier, bounds[:-1])
        for multiplier in multipliers
    ]
    tokens = (np.stack(min_hashes, axis=1) >> 1).astype(f"<u{TOKEN_BYTES}")
    byte_bounds = SKETCH_TOKENS * TOKEN_BYTES * np.arange(len(texts) + 1)
    return ragged.to_binary(tokens.ravel().view(np.uint8), byte_bounds)


def unpack_sketches(packed: pa.Array) -> np.ndarray:
    """Unpack binary sketches into a matrix with one row per sketch."""
    return (
        ragged.from_strings(packed)[0]
        .view(f"<u{TOKEN_BYTES}")
        .reshape(-1, SKETCH_TOKENS)
    )
