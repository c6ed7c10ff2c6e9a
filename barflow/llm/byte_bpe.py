"""Byte-level BPE encoding and decoding using a token ranks file. Requires no shuffle."""

from __future__ import annotations

import base64
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from barflow.llm import ragged
from barflow.llm.batches import (
    make_arrow_udf,
    apply_in_slices,
    broadcast_value,
    with_struct_fields,
)
from barflow.llm.documents import text
from barflow.llm.pair_merging import (
    SHORT_PIECE_LENGTH,
    PairMerger,
    encode_with_fallback,
)
from barflow.llm.pretokenise import Pretokeniser
from barflow.llm.vocabulary import TokenCache

SLICE_BYTES = 256 << 10


def encode(docs_df: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Tokenise each full text, adding ``token_ids`` and ``token_offsets`` (starting byte offsets).

    The offsets map any token range to a slice of the text. No special tokens are added, and a null
    or empty text has no tokens. Rows are encoded independently, even if long or duplicated.
    """
    encoder_bc = broadcast_encoder(docs_df.sparkSession, ranks_file)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, bounds = encoder_bc.value.encode(texts)
        offsets = encoder_bc.value.byte_bounds(ids)
        relative_offsets = offsets[:-1] - np.repeat(
            offsets[bounds[:-1]], np.diff(bounds)
        )
        return ragged.to_structs(
            token_ids=ragged.to_lists(ids, bounds),
            token_offsets=ragged.to_lists(relative_offsets.astype(np.int32), bounds),
        )

    schema = "token_ids array<int>, token_offsets array<int>"
    encode_udf = make_arrow_udf(
        docs_df.sparkSession, apply_in_slices(encode_texts, SLICE_BYTES), schema
    )
    return with_struct_fields(docs_df, encode_udf(text()))


def decode(df: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array yields empty bytes.

    The output is binary because a token range may end in the middle of a character. Null and
    out-of-vocabulary ids decode to U+FFFD.
    """
    encoder_bc = broadcast_encoder(df.sparkSession, ranks_file)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return encoder_bc.value.decode(id_lists)

    decoded = make_arrow_udf(df.sparkSession, decode_ids, "binary")("token_ids")
    return df.withColumn("decoded", decoded)


def read_ranks(ranks_file: Path | str) -> dict[bytes, int]:
    """Read a file with a base64-encoded token and its rank per line. The rank is the token id."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def broadcast_encoder(
    spark: SparkSession, ranks_file: Path | str
) -> Broadcast[Encoder]:
    """Broadcast a vocabulary-sized encoder. Workers reuse its cache across tasks."""
    return broadcast_value(spark, Encoder(read_ranks(ranks_file)))


class Encoder:
    """Byte-level BPE encoder and decoder for Arrow batches."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown_id = max(id_to_token) + 1
        tokens = [
            id_to_token.get(rank, "\ufffd".encode())
            for rank in range(self._unknown_id + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens], np.int32)
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merger = PairMerger(
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pretokeniser = Pretokeniser()
        self._cache = TokenCache(self._merge_all)

    def encode(self, texts: pa.Array) -> ragged.Ragged:
        """Return the token ids of each text."""
        return self._cache.encode(*self._pretokeniser.split(texts))

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return the boundaries of consecutive tokens as offsets into their decoded bytes."""
        return ragged.lengths_to_bounds(self._lengths.take(ids))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, bounds = ragged.from_lists(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        ids = np.where(ids < 0, self._unknown_id, np.minimum(ids, self._unknown_id))
        data, offsets = ragged.from_strings(self._tokens.take(ids))
        return ragged.to_binary(data, offsets[bounds])

    def _merge_all(self, pieces: pa.Array) -> ragged.Ragged:
        def merge_batch(short_pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, bounds = ragged.from_strings(short_pieces)
            return self._merger.merge(self._byte_ids[data], bounds)

        is_batchable = [
            len(p) <= SHORT_PIECE_LENGTH and p not in self._ranks
            for p in ragged.to_objects(pieces)
        ]
        merge_single = partial(merge_pairs, ranks=self._ranks)
        return encode_with_fallback(
            pieces, np.array(is_batchable, bool), merge_batch, merge_single
        )


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair has a rank.

    A heap of pairs keeps the running time near linear, even for a megabyte without whitespace.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # `ends` maps a part's start to its end (0 once merged away); `starts` is the reverse lookup.
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    heap = [
        (ranks[p], i, i + 2)
        for i in range(size - 1)
        if (p := piece[i : i + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start > 0 and (merged := piece[starts[start] : end]) in ranks:
            heappush(heap, (ranks[merged], starts[start], end))
        if end < size and (merged := piece[start : ends[end]]) in ranks:
            heappush(heap, (ranks[merged], start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
