from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from airtime.session import start_session
from airtime.sources.catalog import Sources
from airtime.sources.store import Store, Table
from tests.messy import make_messy_tables
from tests.stores import PartitionAccessLog
from tests.tables import BASE_TABLES, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # New York starts DST on 2024-03-10, which exposes any dependence on the session time zone.
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    """Write small source tables with many ties, duplicates, nulls and time boundary cases."""
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables(seed=7))


@pytest.fixture
def make_sources(spark, tmp_path_factory) -> Callable[..., Sources]:
    """Return a factory that builds sources from ``BASE_TABLES`` with per-table overrides."""

    def build_sources(**overrides: list[tuple]) -> Sources:
        folder = write_tables(
            tmp_path_factory.mktemp("sources"), BASE_TABLES | overrides
        )
        return Sources.in_folder(spark, folder)

    return build_sources


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects and expects a failure just before a table's commit."""
    original_commit = Table._commit

    @contextmanager
    def inject_commit_failure(table_name: str) -> Iterator[None]:
        def failing_commit(table: Table, *args):
            if table.folder.path.endswith(f"/{table_name}"):
                raise OSError("stopped by the test")
            return original_commit(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped by the test"
        ):
            patch.setattr(Table, "_commit", failing_commit)
            yield

    return inject_commit_failure


@pytest.fixture
def traffic(monkeypatch) -> PartitionAccessLog:
    """Record which partitions of published tables are scanned and how many rows are written."""
    access_log = PartitionAccessLog()
    original_scan = Table._scan
    original_write = Table._write

    def scan_spy(table: Table, partitions, *args):
        access_log.opened[table.folder.path.rpartition("/")[2]].update(partitions)
        return original_scan(table, partitions, *args)

    def write_spy(table: Table, *args):
        written = original_write(table, *args)
        root = Path(table.folder.path.removeprefix("file:"))
        for partition, folders in written.items():
            files = (
                file for folder in folders for file in (root / folder).glob("*.parquet")
            )
            access_log.written[root.name][partition] += sum(
                pq.read_metadata(path).num_rows for path in files
            )
        return written

    monkeypatch.setattr(Table, "_scan", scan_spy)
    monkeypatch.setattr(Table, "_write", write_spy)
    return access_log


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFS URI that only Hadoop can resolve, using the session config."""
    authority = uuid.uuid4().hex
    spark.conf.set(f"fs.viewfs.mounttable.{authority}.link./mounted", tmp_path.as_uri())
    return f"viewfs://{authority}/mounted"


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]) -> Iterator[None]:
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf
