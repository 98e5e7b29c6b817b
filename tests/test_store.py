"""Table writes are atomic and partition-scoped, and readers get snapshot isolation."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtime.sources.store import BY_CLIENT, ConcurrentModificationError, PartitionSpec
from airtime.threads import map_concurrently
from tests.tables import make_df, values


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, list(records), "client_id bigint, name string"
    )


@pytest.fixture
def table(store, rows):
    names_table = store.table("names", BY_CLIENT)
    names_table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    return names_table


def test_partition_overwrite_preserves_other_partitions(table, rows):
    table.replace(rows((1, "x"), (1, "y")), slices=[1])
    assert values(table.read()) == [(None, "c"), (1, "x"), (1, "y"), (2, "b")]
    assert values(table.read([2, 7])) == [(2, "b")]


def test_empty_overwrite_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == [("client_id", "bigint"), ("name", "string")]
    assert table.read().isEmpty()


def test_overwriting_source_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", F.upper("name")))
    assert values(snapshot_df, "name") == [("a",), ("b",), ("c",)]
    assert values(table.read(), "name") == [("A",), ("B",), ("C",)]


def test_failed_write_leaves_table_unchanged(table):
    failing_col = F.when(F.col("name") == "a", "x").otherwise(F.raise_error("no"))
    failing_df = table.read().withColumn("name", failing_col)
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read(), "name") == [("a",), ("b",), ("c",)]


def test_partition_overwrite_validates_partitions_and_schema(store, table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((1, "x"), (2, "y")), slices=[1])
    with pytest.raises(ValueError, match="other slices or columns"):
        table.replace(rows((1, "x")).drop("name"), slices=[1])
    with pytest.raises(ValueError, match="other slices or columns"):
        store.table("names", "name").replace(rows((1, "x")), slices=["x"])


def test_rejects_write_based_on_stale_version(store, table, rows):
    stale_version = table.latest()
    store.table("names").append(rows((3, "d")))
    with pytest.raises(ConcurrentModificationError):
        table.replace(rows((1, "x")), slices=[1], based_on=stale_version)


def test_concurrent_writes_to_different_partitions_succeed(spark, store, rows):
    def write_partition(client_id: int) -> None:
        store.table("names", BY_CLIENT).replace(
            rows((client_id, "x")), slices=[client_id]
        )

    map_concurrently(spark, write_partition, range(8))
    assert values(store.read("names"), "client_id") == [
        (client_id,) for client_id in range(8)
    ]


def test_append_by_name_and_by_position(spark, table):
    table.append(make_df(spark, [(1,)], "client_id int"))
    table.append(
        make_df(spark, [(1, "p")], "owner bigint, title string"), by_position=True
    )
    assert values(table.read([1])) == [(1, None), (1, "a"), (1, "p")]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="title"):
        table.append(make_df(spark, [(1, "p")], "client_id bigint, title string"))
    with pytest.raises(ValueError, match="expected 2"):
        table.append(make_df(spark, [(1,)], "client_id bigint"), by_position=True)


def test_compaction_preserves_rows_and_supersedes_old_folders(table, rows):
    table.append(rows((1, "z")))
    rows_before = values(table.read())
    table.compact()
    assert values(table.read()) == rows_before
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "slice=1"
    ] * 2


def test_amend_deletes_and_inserts_rows_without_rewriting_others(table, rows):
    base_version = table.latest()
    changes_df = rows((1, "a"), (None, "c"), (1, "x")).withColumn(
        "goes", F.col("name") != "x"
    )
    table.amend(changes_df, "goes", base_version)
    assert table.latest().folders["1"].items() >= base_version.folders["1"].items()
    assert values(table.read()) == [(1, "x"), (2, "b")]
    table.compact()
    assert values(table.read()) == [(1, "x"), (2, "b")]


def test_skewed_client_partition_is_read_by_multiple_tasks(spark, store):
    client_col = (
        F.when(F.col("id") % 2 == 0, 99).otherwise(F.col("id") % 15).alias("client_id")
    )
    table = store.table("numbers", BY_CLIENT)
    table.replace(
        spark.range(0, 400_000, numPartitions=8).select(client_col, F.xxhash64("id"))
    )
    task_counts_df = table.read().groupBy(F.spark_partition_id()).count()
    assert task_counts_df.agg(F.sum("count")).first()[0] == 400_000
    assert task_counts_df.agg(F.max("count")).first()[0] < 200_000


def test_reading_unpublished_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


@pytest.fixture
def daily(spark, store):
    """Return a table of 3 clients, each with 10 rows a day for 20 days and 10 null-date rows."""
    day_col = F.date_add(
        F.lit(date(2023, 12, 31)), F.nullifzero((F.col("id") / 30).cast("int"))
    )
    df = spark.range(630).select(F.col("id") % 3, day_col, F.xxhash64("id"))
    table = store.table("daily", PartitionSpec(BY_CLIENT, "day", ("noise",)))
    table.replace(df.toDF("client_id", "day", "noise"))
    return store.table("daily")


def test_files_are_sorted_and_partitioned_by_client_and_day(daily):
    files = list(
        Path(daily.folder.path.removeprefix("file:")).glob("data/*/*/*/*.parquet")
    )
    assert len(files) == len(daily.latest().folders) == 63
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        assert (
            columns["noise"] == sorted(columns["noise"])
            and len(set(columns["day"])) == 1
        )


def test_read_by_day_prunes_to_requested_and_null_date_partitions(daily):
    df = daily.read([1], days=[date(2024, 1, 5)])
    assert len(df.inputFiles()) == 2
    assert values(df.groupBy("client_id", "day").count()) == [
        (1, None, 10),
        (1, date(2024, 1, 5), 10),
    ]


def test_overwrite_can_target_day_or_client_partitions(daily):
    daily.replace(
        daily.read(["0/2024-01-02"]).limit(3), ["0/2024-01-02", "0/2024-01-03"]
    )
    daily.replace(daily.read(["2/2024-01-09"]), [2])
    assert values(daily.read().groupBy("client_id").count()) == [
        (0, 193),
        (1, 210),
        (2, 10),
    ]
    with pytest.raises(ValueError, match="outside"):
        daily.replace(daily.read([1]), ["1/2024-01-02"])


def test_writing_to_partition_invalidates_its_stamp(table, rows):
    table.replace(
        rows((1, "x"), (2, "y")), [1, 2, 3], stamps=dict.fromkeys("123", "first")
    )
    table.append(rows((1, "z")))
    table.replace(rows(), [2])
    assert table.latest().stamps == {"3": "first"}
