"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces. Pieces are placed longest first. Each goes to the best-fitting open
sequence with enough remaining capacity in all three (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011).

Best-fit is sequential, so pieces are hash-partitioned into groups of a few thousand, which are
packed independently. Every group has the same length distribution, regardless of input order or
skew, and wastes less than one sequence at its end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_batch_slices,
)
from airtime.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from airtime.operators.sizing import repartition_if_small
from airtime.scratch import materialize

PIECES_PER_GROUP = 8192

_ROW_LOCATION_COLUMNS = ["row_index", "file_name"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def vector(self) -> np.ndarray:
        """Return the limits on tokens, documents and attention cost."""
        attention = self.tokens**2 if self.attention is None else self.attention
        if min(self.tokens, self.documents, attention) < 1:
            raise ValueError("every capacity must be positive")
        return np.array([self.tokens, self.documents, attention], float)

    def longest_piece(self) -> int:
        """Return the maximum piece length, in tokens, that fits an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.vector()[2])))


def split_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only rows longer than ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text yields one piece containing only the EOS token. Every row is
    tokenized, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], ENCODING_BATCH_BYTES):
                ids, offsets = get_worker_encoder(tokenizer_bc).encode(
                    batch["text"][row_slice], eos_id
                )
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // max_tokens)
                row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    doc_lengths[row_idx] - piece_idx * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * max_tokens,
                        "length": lengths,
                        "ids": to_binary_array(
                            ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                        ),
                    }
                )

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = "norm",
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Demand and remaining capacity are normalized by each limit and weighted by ``weights``. The
    ``norm`` rule picks the sequence left with the smallest residual norm; ``dot`` picks the one
    whose remaining capacity has the highest cosine similarity to the demand. Ties go to the earlier
    sequence, and equal-length pieces are placed in ``doc_id``, ``piece`` order. Other columns pass
    through, and existing ``sequence_id`` and ``offset`` columns are replaced. A null length counts
    as zero. A piece too long for an empty sequence raises an error.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    limits = capacity.vector()
    df = pieces.drop("sequence_id", "offset")
    staged = materialize(
        df.select("doc_id", "piece", "length", F.struct("*").alias("row")), "cut"
    )
    num_rows, num_keys = staged.agg(
        F.count("*"), F.count_distinct("doc_id", "piece")
    ).first()
    num_groups = max(1, math.ceil(num_rows / group_pieces))
    staged = staged.select(
        "*", *(f"_metadata.{name}" for name in _ROW_LOCATION_COLUMNS)
    )
    # If (doc_id, piece) isn't a unique key, add the staged row's location to make it one.
    key_cols = [
        "doc_id",
        "piece",
        *([] if num_keys == num_rows else _ROW_LOCATION_COLUMNS),
    ]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), *((col, "ascending") for col in key_cols)]
        )
        lengths = group["length"].fill_null(0).to_numpy()
        sequences, offsets = _pack_best_fit(lengths, limits, np.array(weights), rule)
        placement_cols = {
            "sequence_id": sequences * num_groups + key[0].as_py(),
            "offset": offsets,
        }
        return pa.table(
            {name: group[name] for name in _ROW_LOCATION_COLUMNS} | placement_cols
        )

    # Drop the payload before grouping, so a group's size doesn't depend on the other columns.
    placements = (
        staged.drop("row")
        .withColumn("group", F.pmod(F.xxhash64(*key_cols), num_groups))
        .groupBy("group")
        .applyInArrow(
            pack_group,
            "file_name string, row_index long, sequence_id long, offset long",
        )
    )
    return staged.join(placements, _ROW_LOCATION_COLUMNS).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids``, ``doc_ids`` and ``lengths`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_best_fit(
    lengths: np.ndarray, limits: np.ndarray, weights: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the given order and return the sequence index and offset of each."""
    remaining = np.tile(limits[:, None], len(lengths))
    num_open = 0
    scale = weights / limits**2
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1
    )
    if (demands > limits).any():
        raise ValueError(f"a piece of {lengths.max()} tokens fits no sequence")
    for i, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        free = remaining[:, feasible]
        if not len(feasible):
            target, num_open = num_open, num_open + 1
        elif rule == "norm":
            target = feasible[np.argmin(scale @ np.square(free - demand[:, None]))]
        else:
            target = feasible[
                np.argmax((scale * demand) @ free / np.sqrt(scale @ np.square(free)))
            ]
        sequences[i], offsets[i] = target, limits[0] - remaining[0, target]
        remaining[:, target] -= demand
    return sequences, offsets
