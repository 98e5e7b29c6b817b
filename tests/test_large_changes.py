"""Test results and shuffle sizes of small updates to large tables, simulated on small data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators import bloom, detections, sizing
from airtime.operators.overlaps import SHARED_RULE
from airtime.plans import load, rivals, upserts
from airtime.plans.derived import saved_assets_of
from airtime.plans.load import Load
from airtime.plans.published import client_table
from airtime.scratch import materialize, create_scratch_store
from airtime.sources.catalog import Sources
from tests.comparison import assert_same_rows
from tests.tables import make_hit


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    """Disable automatic broadcasts so unhinted joins shuffle, as they would on large tables."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, "0")
    yield
    spark.conf.set(setting, original_value)


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a helper that counts the rows in the largest shuffle containing the given columns.

    Each call covers only the Parquet writes made since the previous call.
    """
    written_dfs = []
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def record_write(self, path: str, **options) -> None:
        written_dfs.append(self._df)
        original_parquet(self, path, **options)

    def get_max_shuffled_rows(*columns: str) -> int:
        counts = [
            count for df in written_dfs for count in count_shuffled_rows(df, *columns)
        ]
        written_dfs.clear()
        return max(counts, default=0)

    monkeypatch.setattr(writer_cls, "parquet", record_write)
    return get_max_shuffled_rows


def count_shuffled_rows(df: DataFrame, *columns: str) -> list[int]:
    """Execute the plan and return the row count of each shuffle containing the given columns."""
    execution = df._jdf.queryExecution()
    row_counts = []
    if f"{columns[0]}#" not in execution.optimizedPlan().toString():
        return row_counts
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and {*columns} <= {
            *node.schema().fieldNames()
        }:
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts


def test_apply_changes_does_not_shuffle_unchanged_rows(spark, shuffled, monkeypatch):
    monkeypatch.setattr(upserts, "is_small", lambda rows: False)
    existing_df = spark.range(400).selectExpr(
        "id % 200 AS id", "nullif(id % 2, 0) AS note"
    )
    schema = "id bigint, note bigint, surplus bigint"
    changes = spark.createDataFrame([(2, None, -1), (3, 1, -2), (900, None, 2)], schema)
    table = create_scratch_store(spark).table("rows", "id % 2")
    changes = materialize(changes, "changes")
    table.replace(existing_df)
    assert shuffled("note") == 400
    upserts.apply_changes(table, changes)
    assert shuffled("note") < 40
    expected = dict.fromkeys({*range(200), 900} - {3}, 2) | {2: 1}
    assert dict(table.read().groupBy("id").count().collect()) == expected


def test_reload_does_not_shuffle_hits_of_unrelated_assets(
    make_sources, shuffled, monkeypatch
):
    other_hits = [
        make_hit(hit_id, 1000 + hit_id, "10:00", "10:01") for hit_id in range(2, 300)
    ]
    sources = make_sources(hits=[make_hit(1, 11, "10:00", "10:01"), *other_hits])
    run = Load(
        sources, create_scratch_store(sources.spark), load.find_busiest_client(sources)
    )
    assets = run.assets()
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    assert [row.hit_id for row in run.detections(assets).collect()] == [1]
    assert shuffled("hit_id") < 30


def test_large_asset_join_shuffles_hit_timestamps_as_offsets(
    spark, messy_folder, monkeypatch
):
    sources = Sources.in_folder(spark, messy_folder)
    assets = saved_assets_of(sources)
    expected = detections.build_detections(sources, assets).toArrow()
    monkeypatch.setattr(detections, "is_small", lambda rows: False, False)
    df = detections.build_detections(sources, assets)
    subplan = (
        df._jdf.queryExecution().executedPlan().toString().partition(" Exchange ")[2]
    )
    assert subplan.count(" - coalesce(local_") == 3
    assert_same_rows(df.toArrow(), expected)


@pytest.fixture
def rivalry(spark):
    """Return a table with client 1's minutes 0-199 and client 2's incoming minutes 196-399.

    Client 2 has the longer duration on even minutes and ties on odd minutes.
    """

    def make_minutes(
        client: int, offsets: range, channel: str, seconds_expr: str
    ) -> DataFrame:
        return spark.range(offsets.start, offsets.stop).selectExpr(
            f"{client}L AS client_id",
            "id AS hit_id",
            "CAST(NULL AS STRING) AS market",
            *(f"'{channel}' AS {name}" for name in ("channel", "country", "region")),
            "TIMESTAMP_NTZ '2024-03-05 10:00:00' + INTERVAL 1 MINUTE * id AS event_minute",
            "event_minute + INTERVAL 1 MINUTE AS local_stop",
            f"{seconds_expr} AS detection_seconds",
        )

    table = client_table(create_scratch_store(spark), "minute_fact")
    table.replace(make_minutes(1, range(200), "One", "30L"))
    return table, materialize(
        make_minutes(2, range(196, 400), "ONE ", "40 - id % 2 * 10"), "winners"
    )


def test_conflict_resolution_does_not_shuffle_full_retained_rows(rivalry, monkeypatch):
    monkeypatch.setattr(bloom, "TINY_TABLE_BYTES", 0, False)
    table, new_df = rivalry
    df, _ = rivals.resolve_client_conflicts(
        table, table.latest(), [2], new_df, SHARED_RULE, in_ranges=True
    )
    expected = [(i, 2 if i >= 200 or i in (196, 198) else 1) for i in range(400)]
    assert sorted(df.select("hit_id", "client_id").collect()) == expected
    assert max(count_shuffled_rows(df, "hit_id"), default=0) < 20


def test_conflict_resolution_does_not_shuffle_channel_names(rivalry, monkeypatch):
    table, new_df = rivalry
    captured_dfs = {}

    def materialize_spy(rows: DataFrame, name: str) -> DataFrame:
        return materialize(captured_dfs.setdefault(name, rows), name)

    monkeypatch.setattr(rivals, "materialize", materialize_spy)
    rivals.resolve_client_conflicts(
        table, table.latest(), [2], new_df, SHARED_RULE, in_ranges=True
    )
    dropped_rows = (
        captured_dfs["losers"].select(F.minute("event_minute"), "client_id").collect()
    )
    assert sorted(dropped_rows) == [(16, 1), (17, 2), (18, 1), (19, 2)]
    assert not count_shuffled_rows(captured_dfs["losers"], "channel")


def test_preview_diffs_only_displaced_minutes_of_other_clients(rivalry):
    table, new_df = rivalry
    changes = rivals.preview_changes(table, [2], new_df, SHARED_RULE, in_ranges=True)
    assert dict(changes.groupBy("client_id").sum("surplus").collect()) == {
        1: -2,
        2: 202,
    }
    assert max(count_shuffled_rows(changes, "hit_id")) == 204
