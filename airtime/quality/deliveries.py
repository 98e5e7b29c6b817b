"""Pre-load checks on delivered files: folder inventory and date/time format inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.parsing import parse_date, parse_time_of_day
from airtime.operators.joins import detached
from airtime.scratch import materialize
from airtime.sources.file_tasks import TaskFolder
from airtime.sources.files import has_extension, with_content

# Formats commonly used by providers, most likely first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy")
TIME_FORMATS = ("HH:mm", "HH:mm:ss", "HHmm")


def list_files_with_digests(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively. Only non-empty files that share a size are read for a ``digest``."""
    listing = TaskFolder(spark, folder).walk()
    size_counts = listing.filter(F.col("size_bytes") > 0).groupBy("size_bytes").count()
    same_size_files = listing.join(
        detached(size_counts.filter(F.col("count") > 1)), "size_bytes", "left_semi"
    )
    digests = with_content(same_size_files, folder).withColumn(
        "digest", F.sha2("content", 256)
    )
    digests = materialize(digests.select("file_path", "digest"), "digests")
    return listing.join(digests, "file_path", "left")


def summarize_folders(files: DataFrame) -> DataFrame:
    """Summarize the output of :func:`list_files_with_digests` per folder, including subfolders.

    A file is *hidden* if any component of its path starts with ``_`` or ``.``, which makes most
    tools skip it. It is *resent* if it duplicates the content of a file whose path sorts earlier.
    """
    path = F.col("file_path")
    parts = F.split("file_path", "/")
    first_paths = (
        files.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(path).alias("first_path"))
    )
    depth = F.explode(F.sequence(F.lit(0), F.size(parts) - 1))
    return (
        files.join(detached(first_paths), "digest", "left")
        .withColumn("depth", depth)
        .groupBy(F.array_join(F.slice(parts, 1, "depth"), "/").alias("folder"), "depth")
        .agg(
            F.count_if(has_extension("xlsx")).alias("workbooks"),
            F.count_if(has_extension("txt")).alias("text_files"),
            F.count_if(~has_extension("xlsx", "txt")).alias("other_files"),
            F.count_if(path.rlike("(?:^|/)[_.]")).alias("hidden_files"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.count_if(path > F.col("first_path")).alias("resent_files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def infer_datetime_formats(
    lines: DataFrame,
    date_fmts: Sequence[str] = DATE_FORMATS,
    time_fmts: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Return the date and time formats that parse the most records per file, with match counts.

    Ties go to the first format listed, and the others are counted as ``rivals``. For example, day
    and month are ambiguous in a file that only covers the first twelve days of a month. The
    format is null if none matches.
    """
    parse_exprs = {
        "date": {fmt: parse_date("date_text", fmt) for fmt in date_fmts},
        "time": {fmt: parse_time_of_day("time_text", fmt) for fmt in time_fmts},
    }
    count_exprs = (
        F.array(*map(F.count, exprs.values())).alias(kind)
        for kind, exprs in parse_exprs.items()
    )
    match_counts = lines.groupBy("file_path").agg(
        F.count("*").alias("records"), *count_exprs
    )

    def select_best_format(kind: str) -> list[Column]:
        max_count, counts = F.array_max(kind), F.col(kind)
        best_fmt = F.get(
            F.lit(list(parse_exprs[kind])),
            F.array_position(counts, max_count).cast("int") - 1,
        )
        tie_count = F.size(counts) - F.size(F.array_remove(counts, max_count)) - 1
        return [
            F.when(max_count > 0, best_fmt).alias(f"{kind}_fmt"),
            max_count.alias(f"{kind}_fits"),
            F.when(max_count > 0, tie_count).otherwise(0).alias(f"{kind}_rivals"),
        ]

    return match_counts.select(
        "file_path", "records", *select_best_format("date"), *select_best_format("time")
    )
