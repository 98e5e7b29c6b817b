"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtime.sources.folders import Folder
from airtime.sources.store import COMPRESSION, Store

_run_folders: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    return f"{_get_run_folder(spark)}/{name}-{uuid.uuid4().hex}"


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store scoped to the lifetime of the application."""
    return Store(spark, new_scratch_path(spark, "store"))


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame that reads them back.

    Unlike a cache, this survives executor loss. Unlike a checkpoint, it allows column pruning
    downstream and gives Spark accurate size statistics for choosing broadcast joins.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, name))


@contextmanager
def materialized(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs don't leak files."""
    spark = rows.sparkSession
    with Folder(spark, _get_run_folder(spark)).working_folder(name) as folder:
        yield _materialize(rows, f"{folder}/rows")


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _resolve_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        _run_folders[run_key] = Folder(spark, shared_folder).create_temporary("airtime")
    return _run_folders[run_key]


def _resolve_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@functools.cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="airtime-")
