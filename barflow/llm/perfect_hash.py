"""A minimal perfect hash function over the digests in one index shard.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each
level is a bit array. Digests that hash without a collision set their bit, and colliding digests
move to the next level. A digest's slot is the rank of its bit (the number of set bits before it).
This takes 3 to 4 bits per digest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barflow.llm import ragged

DIGEST_WORDS = 4
BITS_PER_DIGEST = 2


def digest_words(digests: pa.Array) -> np.ndarray:
    """View binary values, each holding one or more 32-byte digests, as rows of four uint64s."""
    return ragged.from_strings(digests)[0].view("<u8").reshape(-1, DIGEST_WORDS)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of the n digests it was built from to a unique slot from 0 to n - 1."""

    levels: list[bytes]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """Build the hash function for ``digests``, which must be distinct."""
        levels = []
        while len(digests):
            n_bits = 8 * -(-BITS_PER_DIGEST * len(digests) // 8)
            positions = _hash_positions(digests, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique).tobytes())
            digests = digests[~is_unique[positions]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. An unknown digest maps to -1 or to another digest's slot."""
        slots = np.full(len(digests), -1)
        pending, slot_offset = np.arange(len(digests)), 0
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)
            ranks = ragged.lengths_to_bounds(bits)
            positions = _hash_positions(digests[pending], level, len(bits))
            found = bits[positions]
            slots[pending[found]] = slot_offset + ranks[positions[found]]
            pending = pending[~found]
            slot_offset = slot_offset + ranks[-1]
        return slots


def _hash_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = ragged.mix64(hashes + 1) ^ word
    return (ragged.mix64(hashes) % n_bits).astype(np.int64)
