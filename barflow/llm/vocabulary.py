"""Vocabulary path resolution, tokenization caching and token id serialization."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession

from barflow.llm import ragged
from barflow.llm.batches import make_arrow_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each cache entry is 64 bytes. Its key is the zero-padded piece followed by the piece's length.
CACHE_ENTRIES = 1 << 20
_KEY_BYTES, _MOST_IDS = 24, 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [("key", "u8", _KEY_BYTES // 8), ("n_ids", "i4"), ("ids", "i4", _MOST_IDS)]
)


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the process that submits the job reads the file. Its contents are broadcast to executors.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(directory, filename)


class TokenCache:
    """Encodes each distinct piece in a batch once, and caches short pieces across batches.

    The cache is fixed-size and direct-mapped: a piece hashes to one slot and evicts its old entry.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], ragged.Ragged],
        n_entries: int = CACHE_ENTRIES,
    ) -> None:
        self._encode = encode
        self._n_entries = n_entries
        self._table: np.ndarray | None = None

    def encode(self, pieces: pa.Array, bounds: np.ndarray) -> ragged.Ragged:
        """Return each text's token ids, given the flattened ``pieces`` and per-text ``bounds``."""
        if self._table is None:
            self._table = np.zeros(self._n_entries, _CACHE_ENTRY_DTYPE)
        dict_encoded = pieces.dictionary_encode()
        keys, fits_key = _build_cache_keys(dict_encoded.dictionary)
        slots = reduce(lambda acc, x: ragged.mix64(acc + x), keys.T, 0)
        slots = (slots % self._n_entries).astype(np.intp)
        entries = self._table.take(slots)
        is_miss = ~fits_key | (entries["key"] != keys).any(axis=1)
        new_ids, new_bounds = self._encode(dict_encoded.dictionary.filter(is_miss))

        ids = np.concatenate([entries["ids"].ravel(), new_ids], dtype=np.int32)
        starts, counts = _MOST_IDS * np.arange(len(keys)), entries["n_ids"].astype(
            np.intp
        )
        starts[is_miss], counts[is_miss] = entries["ids"].size + new_bounds[
            :-1
        ], np.diff(new_bounds)

        cacheable = np.flatnonzero(is_miss & fits_key & (counts <= _MOST_IDS))
        new_entries = np.empty(len(cacheable), _CACHE_ENTRY_DTYPE)
        new_entries["key"], new_entries["n_ids"] = keys[cacheable], counts[cacheable]
        new_entries["ids"] = ids.take(
            starts[cacheable, None] + np.arange(_MOST_IDS), mode="clip"
        )
        self._table.put(slots[cacheable], new_entries)

        starts, counts = (
            values.take(dict_encoded.indices.to_numpy()) for values in (starts, counts)
        )
        return (
            ids.take(ragged.concat_ranges(starts, counts)),
            ragged.lengths_to_bounds(counts)[bounds],
        )


def _build_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's key as a row of integers, and a mask of the pieces that fit in a key."""
    data, bounds = ragged.from_strings(pieces)
    lengths = np.minimum(np.diff(bounds), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[bounds[:-1]]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


def ids_as_bytes(spark: SparkSession, token_ids: Column | str) -> Column:
    """Serialize an array of token ids as little-endian uint32, the format trainers expect."""

    def pack_ids(id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.from_lists(id_lists)
        return ragged.to_binary(ids.to_numpy().astype("<u4").view(np.uint8), 4 * bounds)

    return make_arrow_udf(spark, pack_ids, "binary")(token_ids)
