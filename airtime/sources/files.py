"""Read delivered files as rows of ``file_path``, ``modified_utc`` and ``content``.

The rows come from a folder or from a table that stores whole files; the workbook and ratings text
readers accept either. Every delivery must be accounted for, including empty files and names that
start with ``_`` or ``.``, so Spark tasks list and read the files directly.
A folder can be on any file system configured for the session.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.sizing import repartition_if_small
from airtime.sources.file_tasks import TaskFolder
from airtime.sources.folders import Folder
from airtime.sources.schemas import ID, TEXT, TIME, columns
from airtime.sources.sizes import MEGABYTE

# File store folders for workbooks and their text copies.
WORKBOOK_FOLDER, TEXT_FOLDER = "input", "output"

_LISTING_SCHEMA = columns(file_path=TEXT, modified_utc=TIME, size_bytes=ID)
_BYTES_PER_TASK = 16 * MEGABYTE

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 * 1024

# Matches this library's internal folders for in-progress and superseded text copies.
_INTERNAL_FILE_PATTERN = r"\.(?:incoming|replaced|withdrawn)-(?:\d+-)?[0-9a-f]{32}"

# Percent-encodings for sequences that are invalid in a file path or would allow path traversal.
_ESCAPES = {
    "%": "%25",
    r"\x00": "%00",
    "(?<=/)/": "%2F",
    r"(?<=/)\.(?=\.?(?:/|\z))": "%2E",
}


def has_extension(*extensions: str) -> Column:
    """Return whether ``file_path`` ends in one of the extensions (case-insensitive)."""
    return F.lower("file_path").rlike(
        rf"\.(?:{'|'.join(map(re.escape, extensions))})\z"
    )


def list_files(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    """Recursively list the relative path, modification time and size of files by extension."""
    return (
        TaskFolder(spark, folder)
        .walk(_INTERNAL_FILE_PATTERN)
        .filter(has_extension(*extensions))
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``content`` to the output of :func:`list_files`, scaling partitions to the total size."""
    spark = listing.sparkSession
    read_cost = F.col("size_bytes") + _FILE_OPEN_COST_BYTES
    num_files, total_cost = listing.agg(
        F.count("*"), F.zeroifnull(F.sum(read_cost))
    ).first()
    num_tasks = max(
        math.ceil(total_cost / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return TaskFolder(spark, folder).read(
        listing.repartition(min(num_files, num_tasks) or 1)
    )


def scan_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read the files from :func:`list_files` with their content, without partition discovery."""
    return with_content(list_files(spark, folder, extension), folder).drop("size_bytes")


def stream_files(
    spark: SparkSession, folder: str, extension: str, file_log_path: str, per_batch: int
) -> DataFrame:
    """Stream the rows of :func:`scan_files`, with at most ``per_batch`` files per micro-batch.

    The stream reads the file log in the folder ``file_log_path``, where existing files are
    registered first. While it runs, call :func:`register_new_files` to pick up new files.
    """
    register_new_files(spark, folder, extension, file_log_path, per_batch)
    file_log = (
        spark.readStream.schema(_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(file_log_path)
    )
    repartitioned = file_log.drop("size_bytes").repartition(
        spark.sparkContext.defaultParallelism
    )
    return TaskFolder(spark, folder).read(repartitioned)


def register_new_files(
    spark: SparkSession, folder: str, extension: str, file_log_path: str, per_batch: int
) -> None:
    """Append new or modified files to the file log read by :func:`stream_files`."""
    file_log = spark.read.schema(_LISTING_SCHEMA).parquet(
        Folder(spark, file_log_path).create("")
    )
    listing = list_files(spark, folder, extension)
    new_files = listing.join(file_log, _LISTING_SCHEMA.names, "left_anti").hint(
        "rebalance"
    )
    if not new_files.isEmpty():
        new_files.write.option("maxRecordsPerFile", per_batch).parquet(
            file_log_path, mode="append"
        )


def filter_files_in_folder(files: DataFrame, folder: str, extension: str) -> DataFrame:
    """Filter a file table to paths under ``folder`` with the given extension (case-insensitive)."""
    return files.filter(
        F.col("file_path").startswith(f"{folder}/") & has_extension(extension)
    )


class UnpackedFolder:
    """One folder of a file table, extracted to physical files under ``target``.

    File names are preserved, except that unsafe sequences are percent-encoded to prevent path
    traversal. Rows read back through this class have the table's original paths and timestamps.
    """

    def __init__(self, files: DataFrame, folder: str, target: str):
        self._files = files.filter(F.col("file_path").startswith(f"{folder}/"))
        self._name = folder
        self.path = Folder(files.sparkSession, target).create(folder)
        output_files = repartition_if_small(self._files).select(
            self._stored_as().alias("file_path"), "content"
        )
        self.file_count = TaskFolder(files.sparkSession, self.path).write(output_files)

    def manifest(self) -> DataFrame:
        """Map each ``stored_as`` path to the table's ``file_path`` and ``modified_utc``."""
        return self._files.select(
            self._stored_as().alias("stored_as"), "file_path", "modified_utc"
        )

    def scan(self, extension: str) -> DataFrame:
        """Read the files with the given extension."""
        return self._as_in_table(
            scan_files(self._files.sparkSession, self.path, extension)
        )

    def watch(self, extension: str, per_batch: int) -> DataFrame:
        """Stream the files with the given extension."""
        spark = self._files.sparkSession
        file_log_path = f"{self.path}-announced"
        return self._as_in_table(
            stream_files(spark, self.path, extension, file_log_path, per_batch)
        )

    def with_table_paths(self, files: DataFrame) -> DataFrame:
        """Convert each folder-relative ``file_path`` back to its original path in the table."""
        decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        return files.withColumn(
            "file_path", F.concat(F.lit(f"{self._name}/"), decoded_path)
        )

    def _as_in_table(self, files: DataFrame) -> DataFrame:
        contents = self.with_table_paths(files).select("file_path", "content")
        return contents.join(
            self._files.select("file_path", "modified_utc"), "file_path"
        )

    def _stored_as(self) -> Column:
        path = F.col("file_path")
        for pattern, replacement in _ESCAPES.items():
            path = F.regexp_replace(path, pattern, replacement)
        return F.substr(path, F.lit(len(self._name) + 2))
