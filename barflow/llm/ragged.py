"""Ragged arrays for use within a task, stored as a flat NumPy array plus row offsets (bounds).

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's layout for strings and lists,
so a whole batch can be converted and processed without looping over its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def value_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given positions in the flat array."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first position in each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def from_strings(strings: pa.Array) -> Ragged:
    """Return the bytes and row bounds of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(strings: pa.Array) -> Ragged:
    """Return the code points and row bounds of a string array, which must have no nulls."""
    text = from_strings(strings)[0].tobytes().decode()
    codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_bounds(pc.utf8_length(strings).to_numpy())


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and row bounds, treating null lists as empty."""
    return lists.flatten(), lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def words(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split strings on ASCII whitespace and return the flattened words and row bounds."""
    parts, bounds = from_lists(pc.ascii_split_whitespace(strings))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), lengths_to_bounds(is_word)[bounds]


def to_objects(strings: pa.Array) -> list[bytes]:
    """Convert a string or binary array, which must have no nulls, to a list of ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, hashing each distinct value only once."""
    dict_encoded = strings.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_objects(dict_encoded.dictionary)), np.uint64
    )
    return hashes.take(dict_encoded.indices.to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row bounds."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and row bounds. Each row must be valid UTF-8."""
    return to_binary(data, bounds).view(pa.string())


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
