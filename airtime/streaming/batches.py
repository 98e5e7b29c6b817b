"""Helpers to read source streams, run streaming jobs and write each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtime.plans.upserts import distinct_by_slice
from airtime.scratch import new_scratch_path
from airtime.sources.catalog import Sources
from airtime.sources.schemas import SOURCE_SCHEMAS
from airtime.sources.store import COMPRESSION, Store, Table

REPLAY_BATCHES = 3
_FILES_PER_REPLAYED_BATCH = 4


def read_source_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a stream of the Parquet files arriving in a folder."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    sources: Sources, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an entire source table as a stream, to backfill through a streaming job."""
    spark, df = sources.spark, sources[table_name]
    folder = new_scratch_path(spark, f"arriving-{table_name}")
    rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_REPLAYED_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, compression=COMPRESSION
    )
    file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_source_stream(
        spark, table_name, folder, math.ceil(file_count / batches)
    )


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each batch and checkpoints in the store."""
    checkpoint = f"{store.path}/_checkpoints/{job_name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless a previous attempt already committed it."""
    if table.latest().notes.get("batch_id") != batch_id:
        table.append(df, notes={"batch_id": batch_id})


@dataclass(frozen=True)
class JournaledBatch:
    """The partitions affected by a micro-batch, with their new and previously stored rows."""

    slices: list[str]
    new: DataFrame
    earlier: DataFrame
    all: DataFrame


def append_to_journal(
    table: Table, df: DataFrame, batch_id: int, num_ranges: int | None = None
) -> JournaledBatch:
    """Deduplicate a micro-batch and append it to the journal table of all received rows.

    For a large batch, set ``num_ranges`` to distribute it by range with one shuffle instead of two.
    """
    deduped_df = (
        distinct_by_slice(table, df, num_ranges) if num_ranges else df.distinct()
    )
    batch_df = deduped_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    append_idempotent(table.for_grouped(bool(num_ranges)), batch_df, batch_id)
    partitions = table.latest().appended
    journal_df = table.read(partitions)
    is_new = F.col("batch_id") == batch_id
    subsets = (journal_df.filter(is_new), journal_df.filter(~is_new), journal_df)
    return JournaledBatch(partitions, *(subset.drop("batch_id") for subset in subsets))
