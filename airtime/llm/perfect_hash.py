"""A minimal perfect hash for one bounded partition of 64-bit keys.

Each level is a bit array in which collision-free keys set their bit; colliding keys fall through
to the next level. A key's slot is the number of set bits before its own (Limasset et al., "Fast
and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017). This uses about 3.3 bits per key,
and a lookup probes 1.6 levels on average, regardless of the number of keys.
"""

from __future__ import annotations

import numpy as np

from airtime.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY_IN_LEVEL = 2


class PerfectHash:
    """Maps the ``n`` keys it was built from onto ``0`` to ``n - 1``, without storing them."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash for distinct keys. Their order doesn't matter."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            num_words = -(-_BITS_PER_KEY_IN_LEVEL * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        sizes = np.array([len(level) for level in levels], "<u8")
        return cls(sizes, np.concatenate([np.empty(0, "<u8"), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize a hash from the start of ``data``, ignoring any trailing bytes."""
        num_levels = int(np.frombuffer(data, "<u8", 1)[0])
        sizes = np.frombuffer(data, "<u8", num_levels, 8)
        return cls(
            sizes, np.frombuffer(data, "<u8", int(sizes.sum()), 8 * (1 + num_levels))
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, word count per level and all words as little-endian uint64."""
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_idx, bit = np.divmod(
                _bit_positions(keys[pending], level, num_words), 64
            )
            word = self._words[level_offset + word_idx]
            mask = np.uint64(1) << bit.view(np.uint64)
            found = (word & mask) != 0
            rank = self._set_before[level_offset + word_idx] + np.bitwise_count(
                word & (mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            level_offset = level_offset + num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return (mix64(mix64(keys) + (level + 1)) % (64 * words)).view(np.int64)
