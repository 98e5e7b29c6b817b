"""Vectorised steps on the Arrow batches that tasks receive: slicing them and hashing their words.

Ragged data is one flat array with its ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so batches are handled in short runs.
BATCH_BYTES = 1 << 19

SPACE = 0x20

# The constants of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers in which every bit depends on all others."""
    values = values.astype(np.uint64, copy=False) + _STEP
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length - 1`` of every range, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, which is zero for an empty one."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])


def batch_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices, at least one, whose sizes after their first add up to under ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in UTF-8; zero for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_batch_slices(
    texts: pa.Array, most_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Slices of a column that hold about ``most_bytes`` each. No text is cut."""
    return batch_slices(byte_lengths(texts) + 1, most_bytes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for null."""
    return [row or b"" for row in texts.cast(pa.large_binary()).to_pylist()]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_long_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An ``array<bigint>`` column with the 64-bit values of each row."""
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), values.ravel().view(np.int64)
    )


def word_hashes(texts: pa.Array, spelling: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and the bounds of the texts.

    ``spelling`` is a byte translation table. Bytes that it turns into a space separate words.
    """
    rows = to_utf8_bytes(texts)
    joined = b" ".join([b"", *rows, b" " * 8]).translate(spelling)
    inside = np.frombuffer(joined, np.uint8) != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_part(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        left = (stop - start).view(np.uint64)
        return mix64(
            (eight_bytes_at[start] << (64 - 8 * np.minimum(left, 8))) + left * _STEP
        )

    hashes = hash_part(starts, stops)
    long = np.flatnonzero(stops - starts > 8)
    further = (stops[long] - starts[long] - 1) // 8
    owner = np.repeat(long, further)
    parts = hash_part(
        starts[owner] + 8 * concat_ranges(np.ones_like(long), further), stops[owner]
    )
    hashes[long] += row_sums(parts, lengths_to_offsets(further))
    return hashes, np.searchsorted(
        starts, lengths_to_offsets([len(row) + 1 for row in rows])
    )


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``width`` words, in text order. A shorter text is one shingle."""
    counts = np.diff(bounds)
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words
    rolled = padded[:-width].copy()
    for ahead in range(1, width):
        rolled *= _FIRST
        rolled += padded[ahead : ahead - width]
    shingles = np.maximum(counts - width + 1, counts > 0)
    return mix64(rolled[concat_ranges(starts[:-1], shingles)]), lengths_to_offsets(
        shingles
    )


def distinct_in_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row as a set in ascending order, and the new bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    fresh = np.ones(len(values) + 1, bool)
    fresh[1:-1] = values[1:] != values[:-1]
    fresh[bounds] = True
    kept = np.flatnonzero(fresh[:-1])
    return values[kept], np.searchsorted(kept, bounds)
