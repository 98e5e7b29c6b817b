"""64-bit SimHash of sliding windows, and an index for searching within a Hamming radius.

SimHash (Charikar, 2002) sets each bit by a weighted vote of the shingles, so similar passages
differ in few bits. The index splits fingerprints into blocks (Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", 2012). Two fingerprints within distance ``r``
differ in at most ``r // blocks`` bits in some block, so probing each block has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from airtime.llm.arrays import lengths_to_offsets, concat_ranges, batch_slices

_PROBES_PER_BATCH = 1 << 19


def cumulative_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return per-bit exclusive prefix sums of integer weights, added for 1 and subtracted for 0."""
    bits = (
        np.unpackbits(shingles.astype("<u8").view(np.uint8))
        .reshape(-1, 64)
        .view(np.int8)
    )
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.multiply(2 * bits - 1, weights.astype(np.int32)[:, None], out=votes[1:])
    return np.cumsum(votes, axis=0, out=votes)


def window_fingerprints(
    votes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window in constant time, regardless of window length."""
    return np.packbits(votes[stops] - votes[starts] > 0, axis=1).view("<u8").ravel()


class HammingIndex:
    """An index of fingerprints, keyed by the value of each of their blocks.

    Narrow blocks need fewer probes and wide blocks give fewer false positives, so the block count
    is chosen from the index size. It does not affect which pairs are found.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        num_blocks = min(
            range(4, 65),
            key=lambda n: _estimate_query_cost(len(fingerprints), radius, n),
        )
        widths = _block_widths(num_blocks)
        self._shifts = lengths_to_offsets(widths)[:-1]
        self._masks = (1 << widths) - 1
        self._tags = np.arange(num_blocks) << widths[0]
        keys = self._keys(fingerprints).ravel()
        self._entries = np.argsort(keys, kind="stable") // num_blocks
        self._bounds = lengths_to_offsets(
            np.bincount(keys, minlength=num_blocks << widths[0])
        )
        flip_masks = np.arange(1 << widths[0])
        within_block_radius = np.bitwise_count(flip_masks) <= radius // num_blocks
        self._probed, self._flips = np.nonzero(
            within_block_radius & (flip_masks <= self._masks[:, None])
        )

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, entry index, distance). Pairs may be duplicated."""
        for query_slice in batch_slices(
            np.full(len(queries), len(self._flips)), _PROBES_PER_BATCH
        ):
            probes = (
                self._keys(queries[query_slice])[:, self._probed] ^ self._flips
            ).ravel()
            starts = self._bounds[probes]
            counts = self._bounds[probes + 1] - self._bounds[probes]
            probe_to_query = query_slice.start + np.arange(len(probes)) // len(
                self._flips
            )
            for probe_slice in batch_slices(counts, _PROBES_PER_BATCH):
                query_indices = np.repeat(
                    probe_to_query[probe_slice], counts[probe_slice]
                )
                entry_indices = self._entries[
                    concat_ranges(starts[probe_slice], counts[probe_slice])
                ]
                distances = np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[entry_indices]
                )
                is_match = distances <= self._radius
                yield query_indices[is_match], entry_indices[is_match], distances[
                    is_match
                ]

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.int64)[:, None] >> self._shifts & self._masks
            | self._tags
        )


def _block_widths(num_blocks: int) -> np.ndarray:
    return 64 // num_blocks + (np.arange(num_blocks) < 64 % num_blocks)


def _estimate_query_cost(num_entries: int, radius: int, num_blocks: int) -> float:
    """Estimate a query's cost as its probe count plus the expected number of random collisions."""
    return sum(
        math.comb(width, num_flips) * (1 + num_entries / 2**width)
        for width in _block_widths(num_blocks).tolist()
        for num_flips in range(radius // num_blocks + 1)
    )
