"""Measure fingerprint similarity between a document and its edited version, against a baseline.

The baseline for chance similarity is the next document by id. Documents are range-partitioned by
id and sorted within partitions, so no single task sorts the whole dataset. The first row of each
range is copied to the end of the previous range as a lookahead row, flagged ``guest``. The first
row overall wraps around to the end of the last range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.corpus import deduplicate_by_id, range_index, range_starts
from airtime.llm.fingerprints import fingerprint, fingerprint_text, estimate_similarity


def compute_edit_similarity(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Fingerprint each text and its edited version, ``edit(text, next_text)``, and compare them.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the text's similarity
    to its edited version (``near_edited``) and to the next document (``near_next``). The last
    document wraps around to the first. Null text is treated as empty, and long texts are not
    truncated. Rows with a null id are dropped, duplicate ids keep the lexicographically greatest
    text, and other columns are ignored. Empty input produces empty output.
    """
    original_fp = F.col("own")
    edited_fp = F.col("of_edited")
    next_fp = F.col("of_next")
    fingerprinted = (
        _with_next_text(
            deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
        )
        .withColumn("edited", edit(F.col("text"), F.col("next_text")))
        .select(
            "doc_id",
            "guest",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("own"),
            fingerprint(F.col("edited")).alias("of_edited"),
        )
    )
    return (
        _with_next_fingerprint(fingerprinted)
        .filter(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint_text(original_fp).alias("fingerprint"),
            fingerprint_text(edited_fp).alias("edited_fingerprint"),
            estimate_similarity(original_fp, edited_fp).alias("near_edited"),
            estimate_similarity(original_fp, next_fp).alias("near_next"),
        )
    )


def _with_next_text(docs: DataFrame) -> DataFrame:
    starts = range_starts(docs)
    num_ranges = len(starts) or 1
    lookahead_flags = F.when(
        F.col("doc_id").isin(starts), F.lit([False, True])
    ).otherwise(F.lit([False]))
    window_spec = Window.partitionBy("range").orderBy("guest", "doc_id")
    return (
        docs.fillna({"text": ""})
        .withColumn("home", range_index(F.col("doc_id"), starts).cast("int"))
        .withColumn("guest", F.explode(lookahead_flags))
        .withColumn(
            "range", F.pmod(F.col("home") - F.col("guest").cast("int"), num_ranges)
        )
        .repartitionById(num_ranges, "range")
        .withColumn("next_text", F.lead("text").over(window_spec))
    )


def _with_next_fingerprint(sorted_df: DataFrame) -> DataFrame:
    """Emulate ``lead`` in existing partition order. A window after a UDF would shuffle again."""

    def lead_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            yield rows[:-1].append_column("of_next", rows["own"][1:])
            carryover = [rows[-1:]]

    return sorted_df.mapInArrow(
        lead_within_partition, sorted_df.withColumn("of_next", F.col("own")).schema
    )
