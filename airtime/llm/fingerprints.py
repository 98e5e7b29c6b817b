"""Compute document fingerprints using locally consistent parsing.

A text is parsed bottom-up into progressively longer phrases (Mehlhorn, Sundar and Uhrig,
"Maintaining Dynamic Sequences under Equality Tests in Polylogarithmic Time", 1997). At each level,
runs of the same symbol are merged, deterministic coin tossing (Cole and Vishkin, 1986) assigns each
symbol one of six colours, and a phrase starts at every local maximum of the colours. A phrase is
identified by a hash of its parts. A boundary depends only on the five symbols before it and the one
after, so a passage produces the same interior phrases at any position in any document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    text_batch_slices,
)

SAMPLE_SIZE = 128

# Level 2 phrases span about nine code points. Shorter ones are too common to distinguish texts.
MIN_LEVEL = 2

# One odd multiplier per position in a phrase. Six colours allow at most 9 symbols between maxima.
_POSITION_MULTIPLIERS = mix64(np.arange(16)) | 1


class _ParseLevel(NamedTuple):
    """Phrases of the texts that reach this level; ``widths`` counts symbols in the level below."""

    number: int
    texts: np.ndarray
    bounds: np.ndarray
    names: np.ndarray
    widths: np.ndarray


def fingerprint(
    text: Column, sample_size: int = SAMPLE_SIZE, lowest_level: int = MIN_LEVEL
) -> Column:
    """Return a struct of ``root``, the hash of the whole text, and a ``sample`` of phrase hashes.

    The sample is a bottom-k sketch: the smallest 32-bit hashes among the root and the phrases at
    ``lowest_level`` and above, in ascending order. Equal texts have equal fingerprints. Null is
    treated as empty text, which has root 0 and an empty sample. Long texts are not truncated.
    """

    @F.arrow_udf("root long, sample array<int>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _fingerprints(texts[batch_slice], sample_size, lowest_level)
                for batch_slice in text_batch_slices(texts)
            ]
        )

    return compute_fingerprints(text)


def estimate_similarity(
    left: Column, right: Column, sample_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate phrase-level Jaccard similarity from two fingerprints; 1 for equal texts."""
    bottom_k = F.slice(
        F.sort_array(F.array_union(left["sample"], right["sample"])), 1, sample_size
    )
    intersection = F.array_intersect(
        bottom_k, F.array_intersect(left["sample"], right["sample"])
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        F.size(intersection) / F.size(bottom_k)
    )


def fingerprint_text(value: Column) -> Column:
    """Format a fingerprint as ``<hex root>:<comma-separated sample>``."""
    sample = F.array_join(value["sample"].cast("array<string>"), ",")
    return F.concat(F.lower(F.lpad(F.hex(value["root"]), 16, "0")), F.lit(":"), sample)


def extract_phrases(docs: DataFrame, lowest_level: int = MIN_LEVEL) -> DataFrame:
    """Return one row per phrase at ``lowest_level`` and above.

    Output columns are ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the phrase hash).
    Spans are zero-based and measured in code points. Equal hashes mean equal text, so grouping by
    ``name`` finds shared passages. Each row of ``docs`` is parsed independently; null and empty
    texts have no phrases.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"]):
                yield from _iter_phrase_spans(batch[batch_slice], lowest_level)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        parse_partition, "doc_id long, level long, start long, length long, name long"
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [text or "" for text in texts.to_pylist()]
    symbols = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4")
    return symbols, np.array([len(row) for row in rows], np.int64)


def _reduce_alphabet(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its left neighbour."""
    diff_bits = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=diff_bits[1:])
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((symbols & lowest_bit) != 0)


def _find_phrase_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase. Adjacent symbols within a text must differ."""
    colours = symbols
    for _ in range(4):
        colours = _reduce_alphabet(colours, offsets[:-1])
    is_start = np.zeros(len(symbols), bool)
    is_start[1:-1] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_start[offsets[1:] - 1] = False
    is_start[offsets[:-1]] = True
    return np.flatnonzero(is_start)


def _parse_levels(symbols: np.ndarray, counts: np.ndarray) -> Iterator[_ParseLevel]:
    """Parse all texts together, level by level, dropping each once it is a single phrase."""
    text_idx, level = np.flatnonzero(counts), 0
    offsets = lengths_to_offsets(counts[text_idx])
    while len(text_idx):
        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = symbols[1:] != symbols[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        run_symbols = symbols[run_offsets[:-1]]
        offsets = np.searchsorted(run_offsets, offsets)
        starts = _find_phrase_starts(run_symbols, offsets)
        positions = concat_ranges(
            np.zeros_like(starts), np.diff(starts, append=len(run_symbols))
        )
        run_hashes = run_symbols + (np.diff(run_offsets).view(np.uint64) << 24)
        hashes = mix64(
            np.add.reduceat(run_hashes * _POSITION_MULTIPLIERS[positions], starts)
        )
        level = level + 1
        offsets = np.searchsorted(starts, offsets)
        yield _ParseLevel(
            level,
            text_idx,
            offsets,
            hashes,
            np.diff(run_offsets[starts], append=len(symbols)),
        )
        counts = np.diff(offsets)
        symbols = hashes[np.repeat(counts > 1, counts)]
        text_idx = text_idx[counts > 1]
        offsets = lengths_to_offsets(counts[counts > 1])


def _fingerprints(texts: pa.Array, sample_size: int, lowest_level: int) -> pa.Array:
    roots = np.zeros(len(texts), np.uint64)
    phrase_keys = [np.empty(0, np.uint64)]
    for level in _parse_levels(*_to_code_points(texts)):
        counts = np.diff(level.bounds)
        roots[level.texts[counts == 1]] = level.names[level.bounds[:-1][counts == 1]]
        if level.number >= lowest_level:
            phrase_keys.append(
                np.repeat(level.texts.view(np.uint64) << 32, counts) | level.names >> 32
            )
    non_empty = np.flatnonzero(roots)
    keys = np.sort(
        np.concatenate(
            [*phrase_keys, non_empty.view(np.uint64) << 32 | roots[non_empty] >> 32]
        )
    )
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0].view(np.int64)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    sizes = np.minimum(np.diff(offsets), sample_size)
    bottom_k = (keys[concat_ranges(offsets[:-1], sizes)] % 2**32 - 2**31).astype(
        np.int32
    )
    sample = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), bottom_k
    )
    return pa.StructArray.from_arrays(
        [pa.array(roots.view(np.int64)), sample], ["root", "sample"]
    )


def _iter_phrase_spans(
    docs: pa.RecordBatch, lowest_level: int
) -> Iterator[pa.RecordBatch]:
    symbols, counts = _to_code_points(docs["text"])
    lengths = np.ones(len(symbols), np.int64)
    for level in _parse_levels(symbols, counts):
        lengths = np.add.reduceat(lengths, lengths_to_offsets(level.widths)[:-1])
        counts = np.diff(level.bounds)
        starts = lengths_to_offsets(lengths)[:-1]
        if level.number >= lowest_level:
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(np.repeat(level.texts, counts)),
                    "level": np.full(len(lengths), level.number),
                    "start": starts - np.repeat(starts[level.bounds[:-1]], counts),
                    "length": lengths,
                    "name": level.names.view(np.int64),
                }
            )
        lengths = lengths[np.repeat(counts > 1, counts)]
