"""Shared helpers for conversation operators: turn numbering and running hashes of ordered text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.sizing import broadcast_if_small
from airtime.scratch import materialize

# Longer conversations are split into segments of at most this many turns.
TURNS_PER_SEGMENT = 1024
SEGMENT_KEY = ["conv_id", "stretch"]


def with_turn_positions(
    turns: DataFrame,
    ties: Sequence[Column | str],
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Add a zero-based ``position``, a segment id (``stretch``) and ``total_turns`` to each turn.

    Each conversation is ordered by ``turn`` (nulls first), then by ``ties``. Duplicate rows count
    as separate turns, and rows with a null ``conv_id`` are dropped. The result is partitioned by
    ``SEGMENT_KEY``. A segment is identified by its first position and has at most ``stretch_turns``
    turns, regardless of the ``turn`` values.
    """
    turns = turns.filter(F.isnotnull("conv_id"))
    order = ["turn", *ties]
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("total_turns"))
    long_convs = materialize(
        turn_counts.filter(F.col("total_turns") > stretch_turns), "long-conversations"
    )
    if long_convs.isEmpty():
        return _number_turns_with_window(turns, order)
    long_convs = broadcast_if_small(long_convs)
    short_conv_turns = _number_turns_with_window(
        turns.join(long_convs, "conv_id", "left_anti"), order
    )
    long_conv_turns = _number_turns_by_range(turns.join(long_convs, "conv_id"), order)
    long_conv_turns = long_conv_turns.withColumn(
        "stretch", F.col("position") - F.col("position") % stretch_turns
    )
    return short_conv_turns.unionByName(long_conv_turns).repartition(*SEGMENT_KEY)


def _number_turns_with_window(
    turns: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    ordered_window = Window.partitionBy("conv_id").orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return turns.withColumns(
        {
            "position": (F.row_number().over(ordered_window) - 1).cast("long"),
            "total_turns": F.count("*").over(full_window),
            "stretch": F.lit(0).cast("long"),
        }
    )


def _number_turns_by_range(
    turns: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Number turns by range partitioning, offsetting local indexes by earlier partitions' counts.

    A unique row id lets even duplicate rows be spread across partitions. The ids assigned before
    and after the sort are both materialized before use, so a task retry cannot change them.
    """
    row_id = F.monotonically_increasing_id()
    sorted_id = F.col("_place")
    with_row_ids = materialize(turns.withColumn("_copy", row_id), "long-turns")
    sorted_turns = with_row_ids.orderBy("conv_id", *order, "_copy").drop("_copy")
    sorted_turns = sorted_turns.withColumns(
        {"_range": F.spark_partition_id(), "_place": row_id}
    )
    sorted_turns = materialize(sorted_turns, "sorted-turns")
    preceding_count = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("_range")
    ) - F.col("size")
    offsets = (
        sorted_turns.groupBy("conv_id", "_range")
        .agg(F.count("*").alias("size"), F.min(sorted_id).alias("first"))
        .select("conv_id", "_range", (preceding_count - F.col("first")).alias("_shift"))
    )
    with_offsets = sorted_turns.join(
        broadcast_if_small(materialize(offsets, "shifts")), ["conv_id", "_range"]
    )
    return with_offsets.select(
        *turns.columns, (sorted_id + F.col("_shift")).alias("position")
    )


def running_sha256(
    df: DataFrame,
    key: str,
    order_col: str,
    text_cols: Sequence[str],
    is_singleton: Column | None = None,
) -> DataFrame:
    """Replace each of ``text_cols`` with its cumulative hex SHA-256 per key, current row included.

    Hashing is inherently sequential, so each key's rows stream through one task, which holds only
    one batch at a time. Rows flagged as the only row for their key are hashed before the shuffle.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_col = dict.fromkeys(text_cols, (None, None))
        for batch in batches:
            needs_hash = pc.invert(batch["_alone"])
            for name in text_cols if np.any(needs_hash) else ():
                (current_key, hasher), digests = state_by_col[name], []
                for row_key, text in zip(
                    *batch.select([key, name]).filter(needs_hash).columns
                ):
                    if hasher is None or row_key.as_py() != current_key:
                        current_key = row_key.as_py()
                        hasher = hashlib.sha256()
                    hasher.update(text.as_buffer())
                    digests.append(hasher.hexdigest())
                state_by_col[name] = current_key, hasher
                digests = pa.array(digests, batch[name].type)
                hashed_col = pc.replace_with_mask(batch[name], needs_hash, digests)
                batch = batch.set_column(
                    batch.column_names.index(name), name, hashed_col
                )
            yield batch

    singleton_flag = F.col("_alone")
    flagged = df.withColumn(
        "_alone", F.lit(False) if is_singleton is None else is_singleton
    )
    prehashed = flagged.withColumns(
        {
            name: F.when(singleton_flag, F.sha2(name, 256)).otherwise(F.col(name))
            for name in text_cols
        }
    )
    sorted_rows = prehashed.repartition(key).sortWithinPartitions(key, order_col)
    return sorted_rows.mapInArrow(hash_batches, prehashed.schema.toNullable()).drop(
        "_alone"
    )
