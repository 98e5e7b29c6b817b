"""Detect benchmark contamination in documents, including lightly edited copies of items.

For every item length, a window of that many words slides over each document. Its SimHash is looked
up among the item fingerprints within a Hamming radius, and each candidate is verified by the
weighted Jaccard similarity of the shingles. Shingles common to many items, such as instructions,
are down-weighted.

A window's overlap with any item is bounded by the total weight of its shingles that occur anywhere
in the benchmark. Windows whose upper bound is below the threshold are pruned before fingerprinting,
as are duplicates of an earlier window in the same text.

The benchmark is broadcast one size-bounded block at a time. The corpus is scanned only once: with
multiple blocks, that scan uses a size-bounded lookup table to prefilter for texts with a span dense
in benchmark shingles, and each block is matched against only those candidates.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airtime.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    to_long_list_array,
    concat_ranges,
    row_sums,
    batch_slices,
    shingle_hashes,
    text_batch_slices,
    word_hashes,
)
from airtime.llm.simhash import HammingIndex, cumulative_votes, window_fingerprints
from airtime.operators.joins import union_by_name
from airtime.operators.sizing import prepare_lookup, repartition_if_small
from airtime.scratch import materialize
from airtime.sources.sizes import MEGABYTE

BLOCK_BYTES = 8 * MEGABYTE

# Words are runs of letters and digits. Other non-ASCII characters are replaced with spaces first.
_WORD_BYTES = {*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)}
_TRANSLATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else SPACE for byte in range(256)
)

# In scripts written without spaces, each character plus its combining marks counts as a word.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Khmer", "Lao", "Myanmar", "Thai")
_UNSPACED = "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
_SEPARATOR_OR_UNSPACED_PATTERN = rf"[^\x00-\x7f\pL\pN\pM]|([{_UNSPACED}]\pM*)"

_PREFILTER_BITS = 24
_MAX_SLOT_BITS = 27
_POSITIONS_PER_BATCH = 1 << 18
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "start_word": pa.int64(),
        "distance": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: Hamming distance at most ``radius`` and similarity at least ``percent``."""

    shingle_words: int = 3
    radius: int = 19
    percent: int = 60


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best-matching window per ``docs`` row and leaked item; ties go to the earliest.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``start_word``, ``distance`` and
    ``similarity``. Case and punctuation are ignored. A document shorter than an item is treated as
    one window. An item shorter than the shingle width is treated as one shingle and must match
    exactly. Texts and items that are null or have no words never match. Long texts are not
    truncated, null ids are passed through, and other columns are ignored.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), num_blocks))
    frequencies = _count_shingle_frequencies(items, rule.shingle_words)
    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    def collect_block(df: DataFrame, block_id: int) -> pa.Table:
        return df.where(F.col("block") == block_id).toArrow()

    if num_blocks > 1:
        texts = _filter_candidate_texts(
            texts,
            (collect_block(items, i)["text"] for i in range(num_blocks)),
            total_bytes,
            rule,
        )
    leak_dfs = []
    for i in range(num_blocks):
        tables = {
            "items": collect_block(items, i),
            "uses": collect_block(frequencies, i),
        }
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
        leak_dfs.append(materialize(_scan(texts, broadcast_tables, rule), "leaks"))
        broadcast_tables.destroy()
    return union_by_name(leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the closest ``item_id`` and its ``similarity``.

    All rows are kept, including duplicates. Existing columns with these names are replaced.
    """
    base_df = docs.drop("contaminated", "n_items", "item_id", "similarity")
    return _with_leaks(base_df, benchmark, rule).select(
        "row.*",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("best.item_id"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, rule)
        .where(F.col("n_items").isNull())
        .select("row.*")
    )


def _with_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("rank"), "item_id", "similarity")
    )
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy(F.col("doc_id").alias("leak_id"), "text_hash")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            best_match.alias("best"),
        )
    )
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("leak_id"))
    join_condition &= F.xxhash64("row.text") == F.col("text_hash")
    return docs.select(F.struct("*").alias("row")).join(
        prepare_lookup(leaks, "leaks"), join_condition, "left"
    )


def _count_shingle_frequencies(items: DataFrame, width: int) -> DataFrame:
    """Return each ``shingle`` per ``block``, with its benchmark-wide frequency as ``uses``."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return to_long_list_array(*shingle_hashes(*_words(texts), width))

    shingles = items.select("block", F.explode(hash_shingles("text")).alias("shingle"))
    frequency = F.sum("count").over(Window.partitionBy("shingle"))
    block_counts = shingles.groupBy("shingle", "block").count()
    return materialize(block_counts.withColumn("uses", frequency), "benchmark-shingles")


def _filter_candidate_texts(
    texts: DataFrame,
    blocks: Iterator[pa.ChunkedArray],
    benchmark_bytes: int,
    rule: LeakRule,
) -> DataFrame:
    """Filter to the texts that could leak an item from any block, and materialize them.

    Shingles absent from the benchmark have the maximum weight, so at least ``percent`` percent of
    a leaking window's shingles belong to the item. If the window has ``2 ** k`` or more shingles,
    some contiguous span of ``2 ** k`` to ``2 ** (k + 1)`` also reaches that density. The lookup
    table sets bit ``k`` for each shingle of an item in that size class.
    """
    slot_bits = min((4 * benchmark_bytes).bit_length(), _MAX_SLOT_BITS)
    bitmasks = np.zeros(1 << slot_bits, np.uint8)
    classes_by_width = defaultdict(set)
    for items in blocks:
        words = _words(items.combine_chunks())
        for width in range(1, rule.shingle_words + 1):
            shingles, offsets = _item_shingles(*words, width, rule)
            size_classes = (
                np.log2(np.repeat(np.diff(offsets), np.diff(offsets)))
                .clip(max=7)
                .astype(np.uint8)
            )
            np.bitwise_or.at(bitmasks, shingles >> (64 - slot_bits), 1 << size_classes)
            classes_by_width[width].update(np.unique(size_classes).tolist())
    broadcast_bitmasks = texts.sparkSession.sparkContext.broadcast(bitmasks)

    def compute_candidate_mask(chunk: pa.Array) -> np.ndarray:
        words = _words(chunk)
        mask = np.zeros(len(chunk), bool)
        for width in filter(classes_by_width.get, classes_by_width):
            shingles, offsets = shingle_hashes(*words, width)
            bits = broadcast_bitmasks.value[
                (shingles >> (64 - slot_bits)).view(np.int64)
            ]
            for k in classes_by_width[width]:
                hits = np.flatnonzero(bits & 1 << k)
                min_hits = -(-rule.percent * 2**k // 100)
                span_ends = hits[max(min_hits, 1) - 1 :]
                dense = np.flatnonzero(
                    span_ends - hits[: len(span_ends)] < 2 ** (k + 1)
                )
                text_idx = (
                    np.searchsorted(
                        offsets, [hits[dense], span_ends[dense]], side="right"
                    )
                    - 1
                )
                mask[text_idx[0, text_idx[0] == text_idx[1]]] = True
                # A text shorter than the item is treated as a single window.
                hit_counts = np.diff(np.searchsorted(hits, offsets))
                mask |= (hit_counts > 0) & (
                    100 * hit_counts >= rule.percent * np.diff(offsets)
                )
        return mask

    @F.arrow_udf("boolean")
    def is_candidate(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_candidate_mask(batch[batch_slice])
                    for batch_slice in text_batch_slices(batch)
                ]
            )
        )

    candidates = materialize(texts.where(is_candidate("text")), "suspects")
    broadcast_bitmasks.destroy()
    return repartition_if_small(candidates)


def _item_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of items that use this shingle width, and offsets for all items."""
    shingles, shingle_offsets = shingle_hashes(words, offsets, width)
    sizes = np.diff(shingle_offsets) * (
        np.minimum(np.diff(offsets), rule.shingle_words) == width
    )
    return shingles[concat_ranges(shingle_offsets[:-1], sizes)], lengths_to_offsets(
        sizes
    )


def _scan(texts: DataFrame, shared: Broadcast, rule: LeakRule) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        if "indexes" not in block:
            words = _words(block["items"]["text"].combine_chunks())
            widths = set(np.minimum(np.diff(words[1]), rule.shingle_words).tolist()) - {
                0
            }
            block["indexes"] = [
                _ItemIndex(*words, width, block["uses"], rule) for width in widths
            ]
        item_ids = block["items"]["item_id"].combine_chunks()
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in text_batch_slices(batch["text"], 2 * MEGABYTE)
        ):
            words = _words(rows["text"])
            matches = (
                leaks for index in block["indexes"] for leaks in index.leaks(*words)
            )
            for row_idx, item_idx, *metrics in matches:
                keys = rows.select(["doc_id", "text_hash"]).take(row_idx).columns
                yield pa.record_batch(
                    [*keys, item_ids.take(item_idx), *metrics], schema=_LEAK_SCHEMA
                )

    return texts.mapInArrow(scan_partition, from_arrow_schema(_LEAK_SCHEMA))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATOR_OR_UNSPACED_PATTERN, r" \1 "
    )
    return word_hashes(normalized, _TRANSLATION_TABLE)


class _LengthGroup(NamedTuple):
    """Items of the same length, with the minimum overlap a window needs to match any of them."""

    shingles: int
    items: np.ndarray
    index: HammingIndex
    least_weight: int
    least_shared: int


class _ShingleMatches(NamedTuple):
    """Positions of benchmark shingles in a batch of texts, and their vocabulary ids."""

    positions: np.ndarray
    numbers: np.ndarray


class _ItemIndex:
    """Worker-side index of the items in a block whose shingles have ``width`` words."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        width: int,
        uses: pa.Table,
        rule: LeakRule,
    ):
        self._rule, self._width = rule, width
        shingles, offsets = _item_shingles(words, offsets, width, rule)
        sizes = np.diff(offsets)
        self._known, shingle_ids = np.unique(shingles, return_inverse=True)
        frequencies = uses["uses"].take(
            pc.index_in(self._known.view(np.int64), uses["shingle"])
        )
        self._known_weights = _shingle_weight(frequencies.fill_null(1).to_numpy())
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[self._known >> (64 - _PREFILTER_BITS)] = True
        item_idx = np.repeat(np.arange(len(sizes)), sizes)
        weights = self._known_weights[shingle_ids]
        self._bags, self._bag_counts = np.unique(
            item_idx << 32 | shingle_ids, return_counts=True
        )
        self._item_weights = row_sums(weights, offsets)

        # Taking the highest weights first gives the minimum shingle count to reach the threshold.
        cum_weights = lengths_to_offsets(weights[np.lexsort((-weights, item_idx))])
        thresholds = 100 * cum_weights[offsets[:-1]] + rule.percent * self._item_weights
        min_shingles = np.maximum(
            np.searchsorted(100 * cum_weights, thresholds) - offsets[:-1], 1
        )
        fingerprints = self._fingerprints(shingles, offsets[:-1], offsets[1:])
        self._lengths = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            lower_bounds = self._item_weights[items].min(), min_shingles[items].min()
            index = HammingIndex(fingerprints[items], rule.radius)
            self._lengths.append(_LengthGroup(size, items, index, *lower_bounds))

    def leaks(
        self, words: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield leaks as columns: text index, item index, start word, distance and similarity."""
        shingles, offsets = shingle_hashes(words, word_offsets, self._width)
        matches = self._find_known(shingles)
        for length_group in self._lengths:
            starts, stops, text_idx, weights = self._windows(
                shingles, offsets, matches, length_group
            )
            if not len(starts):
                continue
            best = [np.empty(0, np.int64)] * 5
            for window_idx, entries, distances in length_group.index.search(
                self._fingerprints(shingles, starts, stops)
            ):
                unique_idx = np.unique(window_idx << 32 | entries, return_index=True)[1]
                window_idx = window_idx[unique_idx]
                items = length_group.items[entries[unique_idx]]
                overlap = self._shared_weights(
                    matches, starts[window_idx], stops[window_idx], items
                )
                union = weights[window_idx] + self._item_weights[items] - overlap
                start_words = starts[window_idx] - offsets[text_idx[window_idx]]
                candidates = (
                    text_idx[window_idx],
                    items,
                    start_words,
                    distances[unique_idx],
                    overlap / union,
                )
                is_leak = 100 * overlap >= self._rule.percent * union
                best = _select_best_windows(
                    *(
                        np.append(old, new[is_leak])
                        for old, new in zip(best, candidates)
                    )
                )
            yield best

    def _find_known(self, shingles: np.ndarray) -> _ShingleMatches:
        positions = np.flatnonzero(
            self._screen[(shingles >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        shingle_ids = np.searchsorted(self._known, shingles[positions]).clip(
            max=len(self._known) - 1
        )
        is_known = self._known[shingle_ids] == shingles[positions]
        return _ShingleMatches(positions[is_known], shingle_ids[is_known])

    def _windows(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        matches: _ShingleMatches,
        length: _LengthGroup,
    ) -> list[np.ndarray]:
        """Return start, stop, text index and weight of the group's distinct candidate windows."""
        starts, stops, text_idx = _find_candidate_windows(
            matches.positions, offsets, length
        )
        if not len(starts):
            return [starts] * 4
        first, last = np.searchsorted(matches.positions, [starts, stops])
        prefix_sums = lengths_to_offsets(self._known_weights[matches.numbers])
        max_overlap = prefix_sums[last] - prefix_sums[first]
        unmatched_weight = _shingle_weight(1) * (stops - starts - (last - first))
        min_union = unmatched_weight + np.maximum(max_overlap, length.least_weight)
        candidates = np.flatnonzero(100 * max_overlap >= self._rule.percent * min_union)
        covered, first, last = _get_covered_positions(
            starts[candidates], stops[candidates]
        )
        prefix_sums = np.cumsum(np.append(np.uint64(0), shingles[covered]))
        dedup_keys = (
            prefix_sums[last]
            - prefix_sums[first]
            + text_idx[candidates].astype(np.uint64)
        )
        candidates = candidates[np.sort(np.unique(dedup_keys, return_index=True)[1])]
        return [
            column[candidates]
            for column in (starts, stops, text_idx, max_overlap + unmatched_weight)
        ]

    def _fingerprints(
        self, shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compute the SimHash of windows sorted by start, processing only covered positions."""
        fingerprints = []
        for batch_slice in batch_slices(stops - starts, _POSITIONS_PER_BATCH):
            covered, *window_bounds = _get_covered_positions(
                starts[batch_slice], stops[batch_slice]
            )
            matches = self._find_known(shingles[covered])
            weights = np.full(len(covered), _shingle_weight(1))
            weights[matches.positions] = self._known_weights[matches.numbers]
            fingerprints.append(
                window_fingerprints(
                    cumulative_votes(shingles[covered], weights), *window_bounds
                )
            )
        return np.concatenate(fingerprints)

    def _shared_weights(
        self,
        matches: _ShingleMatches,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the weight of the shingle multiset intersection for each window-item pair."""
        first, last = np.searchsorted(matches.positions, [starts, stops])
        overlap = np.zeros(len(items), np.int64)
        counts = last - first
        for batch_slice in batch_slices(counts, _POSITIONS_PER_BATCH):
            windows = np.repeat(
                np.arange(batch_slice.start, batch_slice.stop), counts[batch_slice]
            )
            window_keys = (
                windows << 32
                | matches.numbers[
                    concat_ranges(first[batch_slice], counts[batch_slice])
                ]
            )
            window_keys, window_counts = np.unique(window_keys, return_counts=True)
            windows = window_keys >> 32
            shingle_ids = window_keys & 0xFFFFFFFF
            item_keys = items[windows] << 32 | shingle_ids
            idx = np.searchsorted(self._bags, item_keys).clip(max=len(self._bags) - 1)
            overlap_counts = np.minimum(
                window_counts, self._bag_counts[idx] * (self._bags[idx] == item_keys)
            )
            np.add.at(
                overlap, windows, overlap_counts * self._known_weights[shingle_ids]
            )
        return overlap


def _find_candidate_windows(
    hits: np.ndarray, offsets: np.ndarray, length: _LengthGroup
) -> tuple[np.ndarray, ...]:
    """Return start, stop and text index of windows containing enough of the positions in ``hits``.

    Each window is generated from its first hit, so the output is sorted and has no duplicates.
    """
    size = length.shingles
    span_ends = hits[length.least_shared - 1 :]
    first_hit = np.flatnonzero(span_ends - hits[: len(span_ends)] < size)
    text_idx = np.searchsorted(offsets, hits[first_hit], side="right") - 1
    text_starts = offsets[text_idx]
    text_ends = offsets[text_idx + 1]
    after_previous_hit = np.maximum(
        np.where(first_hit, hits[first_hit - 1] + 1, 0), text_starts
    )
    min_start = np.maximum(span_ends[first_hit] - size + 1, after_previous_hit)
    max_start = np.minimum(hits[first_hit], np.maximum(text_ends - size, text_starts))
    counts = np.maximum(max_start - min_start + 1, 0) * (
        span_ends[first_hit] < text_ends
    )
    starts = concat_ranges(min_start, counts)
    text_idx = np.repeat(text_idx, counts)
    return starts, np.minimum(starts + size, offsets[text_idx + 1]), text_idx


def _get_covered_positions(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions covered by start-sorted windows, and each window's bounds in them."""
    max_stops = np.maximum.accumulate(np.append(0, stops))
    uncovered_starts = np.maximum(starts, max_stops[:-1])
    covered = concat_ranges(uncovered_starts, max_stops[1:] - uncovered_starts)
    return covered, *np.searchsorted(covered, [starts, stops])


def _select_best_windows(*leaks: np.ndarray) -> list[np.ndarray]:
    """Select the most similar window per text and item; ties go to the earliest."""
    text_idx, items, start_words, _, similarities = leaks
    order = np.lexsort((start_words, -similarities))
    best_idx = order[np.unique((text_idx << 32 | items)[order], return_index=True)[1]]
    return [column[best_idx] for column in leaks]


def _shingle_weight(uses):
    """Return an integer weight that decreases with a shingle's frequency in the benchmark."""
    return np.ceil(12 / np.sqrt(uses)).astype(np.int64)
