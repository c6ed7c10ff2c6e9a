"""Distributed construction of Bloom filters over 64-bit hashes.

These are blocked Bloom filters: a hash's low bits select one 64-bit word, and its high bits select
one bit in each of the word's eight bytes (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). A filter can therefore be built in independent shards, and folded to any smaller
power of two by combining ranges of words with bitwise OR.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, xxhash64

from barflow.llm import ragged
from barflow.llm.batches import make_arrow_udf, limit_arrow_batch_size, broadcast_value
from barflow.session import materialize

BITS_PER_HASH = 8
# Caps the broadcast at 32 MB. The false positive rate is 3% at 32 million hashes and rises beyond
# that, which slows the exact steps downstream but never changes their result.
MAX_WORDS = 1 << 22
# Above this many hashes per word, a filter is saturated and most non-members are false positives.
FULL_LOAD = 20
# Number of filter words that a task merges at a time.
SHARD_WORDS = 1 << 18
# Number of hashes that a task buffers before emitting its partial filters.
FLUSH_HASHES = 1 << 20

_PARTIAL_FILTER_SCHEMA = (
    "shard long, word array<int>, once array<long>, twice array<long>"
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. The length of ``words`` must be a power of two."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        masks = _bit_masks(hashes)
        return self.words.take(hashes & (len(self.words) - 1)) & masks == masks


def build_bloom_predicate(
    keys_df: DataFrame, key: Column, max_words: int = MAX_WORDS
) -> Column:
    """Build a predicate for ``key`` being in single-column ``keys_df``, with rare false positives.

    Use it to filter out wide rows before a join in which they cannot match. ``keys_df`` is read
    twice. If the keys would saturate ``max_words``, the predicate is a literal true, so that Spark
    neither probes a useless filter nor scans for the rows that fail it.
    """
    spark = keys_df.sparkSession
    n_keys = keys_df.count()
    if n_keys > FULL_LOAD * max_words:
        return lit(True)

    def compute_masks(hashes: pa.Array) -> pa.Array:
        return pa.array(_bit_masks(hashes.to_numpy()))

    key_hash = xxhash64(*keys_df.columns)
    mask = make_arrow_udf(spark, compute_masks, "long")(key_hash)
    filter_bc = _fold_and_broadcast(
        keys_df.select(key_hash.alias("word"), mask.alias("bits")), n_keys, max_words
    )

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(filter_bc.value.may_hold(hashes.to_numpy()))

    return make_arrow_udf(spark, probe_filter, "boolean")(xxhash64(key))


def build_duplicate_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    n_hashes: int,
    max_words: int = MAX_WORDS,
) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter of the hashes that ``hash_batch`` returns more than once.

    ``n_hashes`` is the estimated total number of hashes.

    Each task builds two filters, for the bits set at least once and at least twice. When two such
    pairs are merged, a bit counts as seen twice if either saw it twice or both saw it once. The
    filters grow with the input and stay distributed: a task stores and emits only the words it
    touched, and these are merged by shard. Only the seen-twice filter is collected to the driver,
    folded to at most ``max_words``.
    """
    limit_arrow_batch_size(df.sparkSession)
    n_words = _next_power_of_two(n_hashes)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _buffer_arrays(map(hash_batch, batches)):
            yield _build_partial_filters(hashes, n_words)

    partials_df = df.mapInArrow(build_partials, _PARTIAL_FILTER_SCHEMA)
    seen_twice_df = materialize(
        partials_df.groupBy("shard").applyInArrow(_merge_shard, "word long, bits long")
    )
    return _fold_and_broadcast(seen_twice_df, seen_twice_df.count(), max_words)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros(len(hashes), np.int64)
    for byte in range(BITS_PER_HASH):
        masks |= 1 << (8 * byte + (hashes >> (40 + 3 * byte) & 7))
    return masks


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= FLUSH_HASHES:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _build_partial_filters(hashes: np.ndarray, n_words: int) -> pa.RecordBatch:
    """Build sparse seen-once and seen-twice filters from ``hashes``, with one row per shard."""
    hashes = hashes[np.argsort(hashes & (n_words - 1))]
    word_indices, starts, counts = np.unique(
        hashes & (n_words - 1), return_index=True, return_counts=True
    )
    masks = _bit_masks(hashes)
    # Find the bits set by earlier hashes in the same word: an exclusive prefix OR by doubling.
    positions = np.arange(len(hashes)) - np.repeat(starts, counts)
    prefix_or = np.where(positions > 0, np.roll(masks, 1), 0)
    step = 1
    while step < counts.max():
        prefix_or |= np.where(positions >= step, np.roll(prefix_or, step), 0)
        step *= 2

    shards, shard_starts = np.unique(word_indices // SHARD_WORDS, return_index=True)
    bounds = np.append(shard_starts, len(word_indices))
    return pa.record_batch(
        {
            "shard": shards,
            "word": ragged.to_lists(
                (word_indices % SHARD_WORDS).astype(np.int32), bounds
            ),
            "once": ragged.to_lists(np.bitwise_or.reduceat(masks, starts), bounds),
            "twice": ragged.to_lists(
                np.bitwise_or.reduceat(masks & prefix_or, starts), bounds
            ),
        }
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, SHARD_WORDS), np.int64)
    for batch in batches:
        for row in zip(batch["word"], batch["once"], batch["twice"]):
            indices, partial_once, partial_twice = (
                column.values.to_numpy() for column in row
            )
            seen_twice[indices] |= partial_twice | (seen_once[indices] & partial_once)
            seen_once[indices] |= partial_once
    # Drop words with fewer than BITS_PER_HASH bits set, since they cannot match any hash.
    indices = np.flatnonzero(
        np.bitwise_count(seen_twice.view(np.uint64)) >= BITS_PER_HASH
    )
    yield pa.record_batch(
        {"word": key[0].as_py() * SHARD_WORDS + indices, "bits": seen_twice[indices]}
    )


def _fold_and_broadcast(
    entries_df: DataFrame, n_entries: int, max_words: int
) -> Broadcast[BloomFilter]:
    """Fold (``word``, ``bits``) rows into a broadcast filter with about two entries per word."""
    words = np.zeros(_next_power_of_two(min(n_entries // 2, max_words)), np.int64)
    word_index = col("word").bitwiseAND(len(words) - 1).alias("place")
    folded = entries_df.groupBy(word_index).agg(bit_or("bits").alias("bits")).toArrow()
    words[folded["place"].to_numpy()] = folded["bits"].to_numpy()
    return broadcast_value(entries_df.sparkSession, BloomFilter(words))
