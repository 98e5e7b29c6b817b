"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.clients import filter_by_clients
from airtime.operators import minutes
from airtime.operators.assets import build_assets
from airtime.operators.intervals import explode_range
from airtime.operators.joins import detached
from airtime.operators.reports import filter_channels
from airtime.operators.sizing import (
    prepare_lookup,
    broadcast_if_tiny,
    repartition_if_small,
)
from airtime.plans.derived import derive_minute_fact
from airtime.plans.load import find_median_client
from airtime.queries import QUERIES
from airtime.scratch import materialize
from airtime.sources.catalog import Sources
from tests.comparison import assert_same_rows
from tests.tables import values

# Simulate large data: no automatic broadcasts, many shuffle partitions and a low skew threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def sources(spark, data_dir) -> Sources:
    return Sources.in_folder(spark, str(data_dir / "sf0.01"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, run: bool = False) -> str:
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "report_approved_assets",
        "minute_fact_exact",
        "minutes_with_fallback",
        "country_from_market",
        "hit_funnel",
        "coverage_blocks",
        "overlapping_asset_pairs",
        "asset_peak_simulcast",
        "suggest_channel_mappings",
        "audience_lift",
    ],
)
def test_no_nested_loops_python_udfs_or_single_partition_exchanges(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, str(data_dir / "sf0.001")))
    assert "Exchange" in plan
    assert not re.search("NestedLoop|Cartesian|EvalPython|SinglePartition", plan)


def test_minutes_are_partially_deduplicated_before_shuffle(sources, plan_of):
    plan = plan_of(derive_minute_fact(sources))
    assert re.search(r"WindowGroupLimit .*detection_seconds.*, 1, Partial", plan)


def test_unused_asset_columns_are_pruned_from_minute_fact(sources, plan_of):
    assert "discipline#" not in plan_of(
        derive_minute_fact(sources).select("client_id", "sport")
    )


def get_input_subplan(plan: str, node_pattern: str) -> str:
    """Return the subtree below the last plan node that matches the pattern."""
    *_, match = re.finditer(rf"^([ :+-]*).*?{node_pattern}.*\n", plan, re.MULTILINE)
    return re.match(rf"(?:[ :+-]{{{len(match[1]) + 1},}}.*\n)*", plan[match.end() :])[0]


def test_channel_filter_is_pushed_below_minute_explode(sources, plan_of):
    filtered_df = derive_minute_fact(sources, ["Aurvel One"])
    assert "aurvel one" in get_input_subplan(
        plan_of(filtered_df), "Generate explode.*sequence"
    )
    assert values(filtered_df) == values(
        filter_channels(derive_minute_fact(sources), ["Aurvel One"])
    )


def test_metadata_is_filtered_by_client_before_shuffle(sources, plan_of):
    client = find_median_client(sources)
    assets = build_assets(sources, client)
    assert "LeftSemi" in get_input_subplan(
        plan_of(assets), r"Exchange hashpartitioning\(asset_id"
    )
    assert values(assets) == values(filter_by_clients(build_assets(sources), client))


@pytest.mark.parametrize("repeats", [1, 5000])
def test_only_heavily_duplicated_ratings_are_shuffled_twice(
    sources, plan_of, monkeypatch, repeats
):
    expected_df = derive_minute_fact(sources)
    monkeypatch.setattr(minutes, "is_small", lambda _: False)
    audience = sources["audience_minutes"]
    duplicates = explode_range(
        audience.dropna().limit(1), "copy", F.lit(1), F.lit(repeats)
    ).drop("copy")
    fact_df = derive_minute_fact(
        sources.replacing(audience_minutes=audience.union(duplicates))
    )
    dedup_nodes = re.findall(
        r"WindowGroupLimit .*, \[average_audience.*Final", plan_of(fact_df)
    )
    assert len(dedup_nodes) == (repeats > 1)
    assert_same_rows(fact_df.toArrow(), expected_df.toArrow())


def with_skewed_hits(sources: Sources, condition: str = "true") -> Sources:
    """Return the sources with one airing duplicated to make up a third of all hits."""
    fact_df = derive_minute_fact(sources).filter(f"market IS NOT NULL AND {condition}")
    copies = sources["hits"].filter(
        F.col("hit_id") == fact_df.agg(F.min("hit_id")).first()[0]
    )
    copies = copies.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(15_000)))
    )
    # Skew detection uses compressed shuffle block sizes, so assign distinct IDs to limit compression.
    copies = copies.withColumn("hit_id", F.xxhash64("copy")).drop("copy")
    return sources.replacing(
        hits=materialize(sources["hits"].union(copies).repartition(8), "hits")
    )


def test_minute_fact_joins_split_skewed_partitions(sources, plan_of, configured):
    skewed_sources = with_skewed_hits(sources)
    with configured(LARGE_DATA_SETTINGS):
        plan = plan_of(derive_minute_fact(skewed_sources), run=True)
    for key in ("asset_id", "media_id", "event_minute"):
        assert re.search(rf"Join\(skew=true\) \[{key}", plan)


def test_join_to_own_aggregate_splits_skewed_partitions(spark, plan_of, configured):
    key = F.greatest("id", F.lit(10_000)).alias("key")
    df = spark.range(30_000).select(key, F.xxhash64("id"))
    joined_df = df.join(detached(df.groupBy("key").count()), "key")
    with configured(LARGE_DATA_SETTINGS):
        assert "skew=true" in plan_of(joined_df, run=True)


def test_only_tables_known_to_be_small_are_broadcast(spark, plan_of, configured):
    def make_range_df(count: int) -> DataFrame:
        return spark.range(count).withColumn("noise", F.xxhash64("id"))

    def is_broadcast(df: DataFrame) -> bool:
        return "Broadcast" in plan_of(spark.range(10**9).join(df, "id"))

    small_df = make_range_df(100)
    large_df = make_range_df(3_000_000)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert [is_broadcast(broadcast_if_tiny(df)) for df in (small_df, large_df)] == [
            True,
            False,
        ]
        lookups = (small_df, large_df.filter("id < 100"), large_df)
        assert [is_broadcast(prepare_lookup(df, "side")) for df in lookups] == [
            True,
            True,
            False,
        ]


def test_only_small_input_is_repartitioned_for_parallelism(spark, plan_of):
    plans = [
        plan_of(repartition_if_small(spark.range(count)))
        for count in (100, 300_000, 10**12)
    ]
    assert ["Exchange" in plan for plan in plans] == [False, True, False]
