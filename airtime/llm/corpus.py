"""Corpus table schemas and shared helpers for deduplication, holdout splits and id ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.sizing import prepare_lookup
from airtime.scratch import materialize
from airtime.sources.sizes import MEGABYTE, input_bytes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_MAX_RANGES = 100_000

# Spark's size estimate for data that is not backed by files.
_UNKNOWN_SIZE = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table at ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that use it as a unique key in their output.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. If
    there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    counts = valid_docs.groupBy("doc_id").count()
    duplicate_ids = counts.filter(F.col("count") > 1).select("doc_id")
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = prepare_lookup(duplicate_ids, "repeated-ids")
    duplicates = valid_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", "text", F.struct(valid_docs["*"]).alias("row")
    )
    sort_key = F.struct("text", F.to_json("row"))
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", sort_key).alias("row")
    )
    return deduplicated.select("row.*").unionByName(
        valid_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fixed one-third holdout set. Never train on its labels."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` non-holdout documents with their ``text`` and a 0/1 ``label``.

    Sampling uses a hash of the id, so it is independent of partitioning. Null labels are ignored,
    and a document with multiple labels gets the maximum.
    """
    train_labels = labels.filter(
        ~is_held_out(F.col("doc_id")) & F.col(label_col).isNotNull()
    )
    eligible = materialize(
        train_labels.groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labelled-ids",
    )
    # Prefilter on the same hash so the single task that applies the final limit gets few rows.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(eligible.count(), 1)
    sampled = (
        eligible.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(
        prepare_lookup(sampled, "sample-ids"), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def range_starts(docs: DataFrame, range_bytes: int = 8 * MEGABYTE) -> list[int]:
    """Return the lower bounds of id ranges that each cover about ``range_bytes`` of input.

    Id-ordered processing runs per range, so no single task handles the global order. Large inputs
    use larger ranges to keep this list short.
    """
    total_bytes = input_bytes(docs)
    if total_bytes >= _UNKNOWN_SIZE:
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        math.ceil(total_bytes / range_bytes),
        min(cores, math.ceil(total_bytes / MEGABYTE)),
        1,
    )
    ids = docs.select("doc_id").repartitionByRange(min(n_ranges, _MAX_RANGES), "doc_id")
    min_ids = ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("doc_id"))
    return sorted(row.doc_id for row in min_ids.collect())


def range_index(doc_id: Column, starts: Sequence[int]) -> Column:
    """Return the index in ``starts`` of the range containing ``doc_id``."""
    lower_bounds = np.array(starts, np.int64)

    @F.arrow_udf("long")
    def find_range(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(lower_bounds, ids.to_numpy(), side="right") - 1)

    return find_range(doc_id)
