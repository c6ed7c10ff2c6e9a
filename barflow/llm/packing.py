"""Packs documents into fixed-capacity training sequences, splitting only oversized documents.

Uses minimum bin slack packing (Gupta and Ho, 1999), seeding each sequence with the longest
remaining chunk (Fleszar and Hindi, 2002). Chunks are distributed evenly across shards of bounded
size, which are packed independently. Each shard has the same length distribution as the full
dataset, so sharding costs little packing efficiency.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode_outer,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from barflow.llm import ragged
from barflow.llm.batches import make_arrow_udf, broadcast_value
from barflow.llm.documents import text
from barflow.llm.word_tokenizer import WordTokenizer

CAPACITY = 2048
# Maximum number of chunks buffered per task, excluding chunks that fill a whole sequence.
SHARD_PIECES = 10_000

_OUTPUT_ROWS = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: Path | str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, a token offset ``start`` within the document, a
    ``length``, and ``tokens``: the ids as little-endian unsigned 32-bit integers. A null or empty
    text yields only ``eos_id``. Rows are chunked independently, even with null or duplicate ids.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}.")
    tokenizer_bc = broadcast_value(docs.sparkSession, WordTokenizer(tokenizer_file))

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer_bc.value.encode(texts)
        ids = np.insert(ids, bounds[1:], eos_id)
        bounds = bounds + np.arange(len(bounds))
        n_chunks = -(-np.diff(bounds) // capacity)
        starts = np.repeat(bounds[:-1], n_chunks) + capacity * ragged.concat_ranges(
            0, n_chunks
        )
        chunks = ragged.to_binary(
            ids.astype("<u4").view(np.uint8), 4 * np.append(starts, len(ids))
        )
        return ragged.to_lists(chunks, ragged.lengths_to_bounds(n_chunks))

    chunks = make_arrow_udf(docs.sparkSession, encode_and_chunk, "array<binary>")(
        text()
    )
    return docs.select(
        "doc_id", posexplode_outer(chunks).alias("piece", "tokens")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        shiftright(octet_length("tokens"), 2).cast("long").alias("length"),
        "tokens",
    )


def estimate_shard_count(docs: DataFrame, shard_pieces: int = SHARD_PIECES) -> int:
    """Estimate the number of shards needed, given at most one partial chunk per document."""
    return docs.count() // shard_pieces + 1


def pack(chunks: DataFrame, n_shards: int, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences have no gaps, and their rows are emitted contiguously and in order. Ties on length are
    broken by ``doc_id`` and ``piece``. Duplicate rows are each packed, and empty input yields no
    sequences. Both new columns are null if the length is null or outside 1 to ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for batch in _stream_full_pieces_first(batches, capacity):
            id_order = pc.sort_indices(
                batch, [("doc_id", "ascending"), ("piece", "ascending")]
            )
            lengths = batch["length"].fill_null(0).take(id_order).to_numpy()
            pack_order, seq_ids, offsets = _assign_sequences(lengths, capacity)
            for start in range(0, len(pack_order), _OUTPUT_ROWS):
                rows = slice(start, start + _OUTPUT_ROWS)
                invalid = seq_ids[rows] < 0
                yield (
                    batch.take(id_order.take(pack_order[rows]))
                    .append_column(
                        "sequence_id", pa.array(base_id + seq_ids[rows], mask=invalid)
                    )
                    .append_column("offset", pa.array(offsets[rows], mask=invalid))
                )
            base_id += seq_ids.max(initial=-1) + 1

    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return chunks.repartition(n_shards).mapInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens`` and chunk start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "tokens")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        col("parts.offset").alias("offsets"),
    )


def solve_subset_sum(length_counts: dict[int, int], max_sum: int) -> list[int]:
    """Select the lengths from ``length_counts`` with the largest sum not exceeding ``max_sum``.

    Uses a bitset in which bit s is set if the lengths seen so far can sum to s. ``length_counts``
    is ordered longest first, and the search stops at the first exact fit, which saves short lengths
    for filling later bins.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        if length > max_sum:
            continue
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def minimum_slack_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's lengths: the longest remaining, plus the subset that minimises slack."""
    available = dict(sorted(Counter(lengths).items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = [longest, *solve_subset_sum(available, capacity - longest)]
        available[longest] += 1
        # Reuse this packing pattern, since it stays optimal while its lengths are available.
        required = Counter(pattern)
        repeats = min(available[length] // count for length, count in required.items())
        for length, count in required.items():
            available[length] -= repeats * count
            if not available[length]:
                del available[length]
        yield from [pattern] * repeats


def _stream_full_pieces_first(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield full-capacity chunks as they arrive, then all remaining chunks as a single batch."""
    buffered = []
    for batch in batches:
        is_full = batch["length"].fill_null(0).to_numpy() == capacity
        buffered.append(batch.filter(~is_full))
        yield batch.filter(is_full)
    if buffered:
        yield pa.concat_batches(buffered)


def _assign_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, sequence ids and offsets in packed order. Invalid lengths get id -1."""
    is_valid = (lengths >= 1) & (lengths <= capacity)
    rows_by_length: dict[int, list[int]] = {}
    for row in np.flatnonzero(is_valid)[::-1]:
        rows_by_length.setdefault(int(lengths[row]), []).append(row)
    assignments = [(row, -1, 0) for row in np.flatnonzero(~is_valid)]
    for seq_id, bin_lengths in enumerate(
        minimum_slack_bins(lengths[is_valid].tolist(), capacity)
    ):
        offset = 0
        for length in bin_lengths:
            assignments.append((rows_by_length[length].pop(), seq_id, offset))
            offset += length
    return tuple(np.array(assignments, np.int64).reshape(-1, 3).T)
