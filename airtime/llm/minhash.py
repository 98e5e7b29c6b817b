"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit Minwise Hashing", 2010).

Two sets have the same minimum under a random permutation with a probability equal to their Jaccard
similarity. Bands of full MinHash values form the locality-sensitive hashing (LSH) bucket keys. The
signature keeps only a few low bits of each value, packed into 64-bit words. Different values can
collide in those bits, which the similarity estimate corrects for.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm import arrays

# Words are separated by ASCII white space, and only A to Z are lower-cased.
_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)


@dataclass(frozen=True)
class MinHash:
    """MinHash over shingles of ``words`` words, with a Jaccard threshold of ``percent``.

    ``miss_chance`` bounds two false negative probabilities separately for a pair exactly at the
    threshold: that it shares no band, and that its estimate falls below the cutoff. More similar
    pairs are missed far less often.
    """

    words: int = 5
    percent: int = 80
    bits: int = 2
    band_rows: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.percent < 100
            or self.words < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, percent 1 to 99, and words positive"
            )

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))

    @cached_property
    def minima(self) -> int:
        """Number of MinHash values: enough for all bands, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def least_estimate(self) -> float:
        """Estimate cutoff that a similar pair misses with probability at most ``miss_chance``."""
        p_diff = (1 - self.percent / 100) * (1 - 2**-self.bits)
        tail = 0.0
        for n_diff in range(self.minima, -1, -1):
            log_comb = math.log(math.comb(self.minima, n_diff))
            n_equal = self.minima - n_diff
            tail += math.exp(
                log_comb + n_diff * math.log(p_diff) + n_equal * math.log1p(-p_diff)
            )
            if tail > self.miss_chance:
                break
        return self._corrected(n_diff + 0.5)

    def signatures(self, texts: DataFrame) -> DataFrame:
        """Compute the MinHash signature and LSH band keys of each document.

        Returns ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, ``bands`` and
        ``signature``.
        """

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingles, offsets in self._sets(batches):
                min_hashes = self._minima(shingles, offsets)
                sums = [
                    arrays.row_sums(x, offsets)
                    for x in (shingles, arrays.mix64(shingles))
                ]
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "n_shingles": np.diff(offsets),
                        "digest": arrays.to_binary_array(
                            np.stack(sums, axis=1), 2 * np.arange(len(offsets))
                        ),
                        "bands": _matrix_to_list_array(self._band_keys(min_hashes)),
                        "signature": _matrix_to_list_array(self._packed(min_hashes)),
                    }
                )

        return texts.mapInArrow(
            compute_signatures,
            "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>",
        )

    def shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its distinct ``shingles`` as 64-bit hashes."""

        def build_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingles, offsets in self._sets(batches):
                sets = arrays.to_long_list_array(shingles, offsets)
                yield pa.record_batch({"doc_id": ids, "shingles": sets})

        return texts.mapInArrow(build_shingle_sets, "doc_id long, shingles array<long>")

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures. Sampling noise can make it negative."""

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            any_bit = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return F.bit_count(
                any_bit.bitwiseAND(int(self._lowest_bits.astype(np.int64)))
            )

        mismatch_counts = F.zip_with(left, right, count_mismatches)
        return self._corrected(
            F.aggregate(mismatch_counts, F.lit(0), lambda acc, x: acc + x)
        )

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute ``estimate`` in NumPy for one signature against each row of a matrix."""
        diff_bits = (candidates ^ signature).view(np.uint64)
        any_bit = reduce(
            operator.or_, (diff_bits >> shift for shift in range(self.bits))
        )
        return self._corrected(
            np.bitwise_count(any_bit & self._lowest_bits).sum(axis=1)
        )

    def are_alike(self, overlap, left_size, right_size):
        """Check the Jaccard threshold exactly, given the intersection size and both set sizes."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    @cached_property
    def _lowest_bits(self) -> np.uint64:
        return np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))

    def _corrected(self, mismatches):
        return 1 - mismatches / (self.minima * (1 - 2**-self.bits))

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in arrays.text_batch_slices(batch["text"]):
                words = arrays.word_hashes(batch["text"][row_slice], _TRANSLATION_TABLE)
                shingles = arrays.shingle_hashes(*words, self.words)
                yield batch["doc_id"][row_slice], *arrays.distinct_in_rows(*shingles)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values, rehashed so that their low bits are independent.

        Shingle hashes are already random, so multiplying by an odd number is a good enough
        permutation.
        """
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        mins = np.zeros((len(offsets) - 1, self.minima), np.uint32)
        permuted = np.empty_like(values)
        for i, factor in enumerate(
            arrays.mix64(np.arange(self.minima)).astype(np.uint32) | 1
        ):
            np.multiply(values, factor, out=permuted)
            mins[non_empty, i] = np.minimum.reduceat(permuted, offsets[non_empty])
        return arrays.mix64(mins)

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(min_hashes), 1))
        for row in range(self.band_rows):
            keys = arrays.mix64(
                keys ^ min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (min_hashes % 2**self.bits).reshape(
            -1, self.minima // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_long_list_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1]
    )
