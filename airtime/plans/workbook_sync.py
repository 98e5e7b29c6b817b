"""Incremental sync of a changing folder of workbooks to one text copy per workbook.

Each copy is named by a hash of its workbook's path and content, so copies are never overwritten. A
run writes the new copies, commits its sync log, and only then archives the copies that the log no
longer references. If a run is interrupted, every copy in the last committed log still exists. Files
are listed, read, written and moved in Spark tasks, and workbook bytes are never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from airtime.scratch import materialize
from airtime.sources.file_tasks import TaskFolder
from airtime.sources.files import list_files, with_content
from airtime.sources.folders import Folder
from airtime.sources.quoted_text import quoted_record, read_records
from airtime.sources.schemas import TEXT, columns
from airtime.sources.store import Table
from airtime.sources.workbooks import (
    RATING_FIELDS,
    decode_workbooks,
    get_workbook_rows,
    get_workbook_statuses,
)

_COPIES_FOLDER = "copies"
_SYNC_LOG_SCHEMA = columns(
    run_no=IntegerType(), file_path=TEXT, change_type=TEXT, status=TEXT, copy_name=TEXT
)


def sync_workbooks(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sync ``<target>/copies`` with the workbooks under ``source`` and return the run's sync log.

    The log lists each workbook present in this run or the previous one as added, changed, unchanged
    or removed, with its status. Workbooks whose status isn't ``ok`` are skipped and have no copy.
    """
    target_folder = Folder(spark, target)
    log_table = sync_log_table(spark, target)
    version = log_table.latest()
    run_no = version.notes.get("run_no", 0) + 1
    previous_log_df = log_table.read([run_no - 1], version).filter(
        F.col("change_type") != "removed"
    )

    content_key = F.concat_ws("/", "file_path", F.sha2("content", 256))
    copy_name = F.concat(F.sha2(content_key, 256), F.lit(".txt"))
    is_processed = F.isnotnull("status")
    listing_df = with_content(list_files(spark, source, "xlsx"), source)
    listing_df = listing_df.withColumn("copy_name", copy_name).drop("content")
    files_df = listing_df.join(
        previous_log_df.select("copy_name", "status"), "copy_name", "left"
    )
    files_df = materialize(files_df, "files")
    decoded_df = materialize(
        decode_workbooks(with_content(files_df.filter(~is_processed), source)),
        "workbooks",
    )
    copy_names_df = files_df.select("file_path", "copy_name")
    _write_copies(
        get_workbook_rows(decoded_df).join(copy_names_df, "file_path"),
        target_folder.create(_COPIES_FOLDER),
    )

    statuses_df = get_workbook_statuses(decoded_df).select("file_path", "status")
    current_df = statuses_df.union(
        files_df.filter(is_processed).select("file_path", "status")
    )
    previous_names_df = previous_log_df.select(
        "file_path", F.col("copy_name").alias("earlier_name")
    )
    change_type = (
        F.when(F.isnull("earlier_name"), "added")
        .when(F.isnull("copy_name"), "removed")
        .when(F.col("copy_name") == F.col("earlier_name"), "unchanged")
        .otherwise("changed")
    )
    log_df = current_df.join(copy_names_df, "file_path").join(
        previous_names_df, "file_path", "full"
    )
    log_df = log_df.withColumns({"run_no": F.lit(run_no), "change_type": change_type})
    log_table.replace(
        log_df.select(*_SYNC_LOG_SCHEMA.names), [run_no], {"run_no": run_no}, version
    )
    _archive_orphaned_copies(target_folder, log_table.read([run_no]))
    return log_table.read([run_no])


def sync_log_table(spark: SparkSession, target: str) -> Table:
    """Return the table that logs all sync runs for a target folder."""
    return Table(spark, f"{target}/_accounts", "run_no").ensure(_SYNC_LOG_SCHEMA)


def with_copied_totals(log_df: DataFrame, target: str) -> DataFrame:
    """Add ``records`` and ``characters`` counts by reading back each workbook's copy."""
    lines_df = read_records(
        log_df.sparkSession, f"{target}/{_COPIES_FOLDER}", file_as="copy_name"
    )
    totals_df = lines_df.groupBy("copy_name").agg(
        F.count("*").alias("records"), F.sum(F.length("line")).alias("characters")
    )
    return log_df.join(totals_df, "copy_name", "left").fillna(0).drop("copy_name")


def _write_copies(df: DataFrame, folder: str) -> None:
    """Write one file per workbook, streaming its lines through a single task."""
    line = F.concat(quoted_record(df.select(*RATING_FIELDS).schema), F.lit("\n"))
    lines_df = df.select(
        F.col("copy_name").alias("file_path"), "sheet_row", line.alias("content")
    )
    sorted_df = lines_df.repartition("file_path").sortWithinPartitions(
        "file_path", "sheet_row"
    )
    TaskFolder(df.sparkSession, folder).write(sorted_df)


def _archive_orphaned_copies(folder: Folder, log_df: DataFrame) -> None:
    """Move copies that the sync log doesn't reference to a hidden archive folder."""
    spark = log_df.sparkSession
    archive_dir = f".withdrawn-{uuid.uuid4().hex}"
    copies_df = (
        list_files(spark, folder / _COPIES_FOLDER, "txt")
        .select("file_path")
        .toDF("copy_name")
    )
    orphaned_df = copies_df.join(log_df, "copy_name", "left_anti")
    moves_df = orphaned_df.select(
        *(
            F.concat(F.lit(f"{subfolder}/"), "copy_name")
            for subfolder in (_COPIES_FOLDER, archive_dir)
        )
    )
    moves_df = moves_df.toDF("file_path", "new_path").repartition(
        spark.sparkContext.defaultParallelism
    )
    TaskFolder(spark, folder.path).move(moves_df)
