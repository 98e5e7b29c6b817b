"""Ingest ratings from multiple providers, each with its own location and formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.formats import ISO_DATE, ISO_MINUTE, date_format, time_format
from airtime.operators.joins import join_by_key, union_by_name
from airtime.operators.ratings import (
    AUDIENCE_COLUMNS,
    rating_key,
    parse_rating_lines,
    sheet_rows_as_lines,
    parse_ratings,
)
from airtime.plans.deliveries import merge_ratings
from airtime.plans.upserts import replace_matching
from airtime.scratch import materialize
from airtime.sources.catalog import Sources
from airtime.sources.files import has_extension, list_files, with_content
from airtime.sources.store import Store
from airtime.sources.workbooks import (
    decode_workbooks,
    get_workbook_rows,
    get_workbook_statuses,
)
from airtime.threads import run_concurrently, map_concurrently

DELIVERED_FILES = "provider_files"
SET_ASIDE = "set_aside"
QUARANTINE = "rejected_records"

_FILE_KEY = ["provider", "file_path"]
_FILE_VERSION_KEY = [*_FILE_KEY, "modified_utc", "size_bytes"]


@dataclass(frozen=True)
class Provider:
    """The landing location and date and time formats of a provider's workbooks and text files."""

    number: int
    uri: str
    date_fmt: str = ISO_DATE
    time_fmt: str = ISO_MINUTE

    def __post_init__(self):
        date_format(self.date_fmt)
        time_format(self.time_fmt)


def load_deliveries(
    providers: Sequence[Provider],
    sources: Sources,
    store: Store,
    manifest: DataFrame | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Upsert all providers' records into the audience table and return each record's outcome.

    The ``fate`` column holds the rejection reason, ``inserted`` or ``updated`` for the latest
    delivery of a rating, or ``superseded`` otherwise. Every discovered file, even if empty, is
    logged in ``provider_files``. Workbooks whose status isn't ``ok`` are also logged in
    ``set_aside``, and rejected records in ``rejected_records``. A redelivered file replaces its
    entries in those tables. Nothing is published unless every location is readable, and an
    interrupted run is safe to retry. With ``only_new``, files that a completed run has logged with
    the same modification time and size are skipped.

    Copying files between stores loses their modification times. A ``manifest`` supplies the original
    ``file_path`` and ``modified_utc``, with at most one row per ``provider`` and ``stored_as``.
    """
    if not providers or len({provider.number for provider in providers}) < len(
        providers
    ):
        raise ValueError(
            "give at least one provider, and each with a number of its own"
        )
    file_log = store.table(DELIVERED_FILES)
    processed_files = file_log.read() if only_new and file_log.exists() else None

    def read_provider(provider: Provider) -> tuple[DataFrame, DataFrame]:
        return _read_provider_files(
            _find_new_files(store.spark, provider, manifest, processed_files), provider
        )

    results = map_concurrently(store.spark, read_provider, providers)
    files, records = (union_by_name(dfs) for dfs in zip(*results))
    files, records = run_concurrently(
        store.spark,
        lambda: materialize(files, "files"),
        lambda: materialize(records, "records"),
    )
    reason = F.col("reject_reason")
    record_no = F.col("line_no").alias("record_no")
    audit_dfs = {
        DELIVERED_FILES: files,
        SET_ASIDE: files.filter(F.col("status") != "ok"),
        QUARANTINE: records.filter(reason.isNotNull()).select(
            *_FILE_KEY, record_no, reason
        ),
    }

    def publish_audit_table(name: str) -> None:
        replace_matching(
            store.table(name, "provider"), files, audit_dfs[name], _FILE_KEY
        )

    map_concurrently(store.spark, publish_audit_table, (SET_ASIDE, QUARANTINE))
    merge_result = merge_ratings(
        records.filter(reason.isNull()).drop(reason), sources, store
    )
    publish_audit_table(DELIVERED_FILES)
    upserted = join_by_key(
        merge_result.fresh, merge_result.actions(), rating_key(), "inner", ["action"]
    )
    record_key = [*_FILE_KEY, "line_no"]
    outcome = F.coalesce(reason, "action", F.lit("superseded")).alias("fate")
    records_with_action = records.join(
        upserted.select(*record_key, "action"), record_key, "left"
    )
    return records_with_action.select(
        "file_path", record_no, "provider", outcome, *AUDIENCE_COLUMNS
    )


def _find_new_files(
    spark: SparkSession,
    provider: Provider,
    manifest: DataFrame | None,
    processed_files: DataFrame | None,
) -> DataFrame:
    """List a provider's unprocessed files, with each file's physical path in ``stored_as``."""
    location_cols = {
        "provider": F.lit(provider.number),
        "stored_as": F.col("file_path"),
    }
    files = list_files(spark, provider.uri, "xlsx", "txt").withColumns(location_cols)
    if manifest is not None:
        override_cols = ("file_path", "modified_utc")
        manifest_entries = manifest.select(
            "provider", "stored_as", F.struct(*override_cols).alias("given")
        )
        overrides = {name: F.coalesce(f"given.{name}", name) for name in override_cols}
        files = (
            files.join(manifest_entries, list(location_cols), "left")
            .withColumns(overrides)
            .drop("given")
        )
    return (
        files
        if processed_files is None
        else files.join(processed_files, _FILE_VERSION_KEY, "left_anti")
    )


def _read_provider_files(
    files: DataFrame, provider: Provider
) -> tuple[DataFrame, DataFrame]:
    """Return a provider's files with their ``status``, and their records as typed ratings."""
    formats = {"date_fmt": provider.date_fmt, "time_fmt": provider.time_fmt}

    def read_content(df: DataFrame) -> DataFrame:
        physical_files = df.withColumns(
            {"file_path": F.col("stored_as"), "name": F.col("file_path")}
        )
        return with_content(physical_files, provider.uri).withColumn(
            "file_path", F.col("name")
        )

    workbooks, text_files = (
        files.filter(has_extension(ext)) for ext in ("xlsx", "txt")
    )
    statuses = [text_files.withColumn("status", F.lit("ok"))]
    lines = [parse_rating_lines(read_content(text_files))]
    if not workbooks.isEmpty():
        decoded = materialize(
            decode_workbooks(read_content(workbooks), **formats), "workbooks"
        )
        statuses.append(
            workbooks.join(
                get_workbook_statuses(decoded).drop("size_bytes"), "file_path"
            )
        )
        lines.append(sheet_rows_as_lines(get_workbook_rows(decoded)))
    records = parse_ratings(union_by_name(lines), **formats).withColumn(
        "provider", F.lit(provider.number)
    )
    return union_by_name(statuses).select(*_FILE_VERSION_KEY, "status"), records
