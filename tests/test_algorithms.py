"""Tests that compare the general-purpose operators with brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime import plain_sql
from airtime.analytics import footage
from airtime.analytics.footage import build_footage_groups, find_overlapping_pairs
from airtime.operators.airings import distinct_airings
from airtime.operators.components import component_roots
from airtime.operators.intervals import explode_range
from airtime.operators.meetings import find_overlap_candidates
from airtime.operators.quantiles import exact_quantiles
from airtime.operators.similarity import fuzzy_match_names
from airtime.quality.lookups import mapping_suggestions
from airtime.scratch import materialize
from airtime.sources.catalog import Sources
from tests.comparison import assert_same_rows, run_sql
from tests.tables import at, make_df, make_hit, values, write_tables

AIRING_SCHEMA = (
    "media_id bigint, asset_id bigint, utc_start timestamp_ntz, utc_stop timestamp_ntz"
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("long_name", [8, 128])
def test_fuzzy_match_finds_all_pairs_within_max_edit_distance(spark, long_name):
    rng = Random(1)
    names = ["".join(rng.choices("aaa😀é", k=rng.randint(1, 14))) for _ in range(400)]
    sides = set(names[:200]), set(names[200:])
    distances = [
        (left, right, edit_distance(left, right)) for left, right in product(*sides)
    ]
    dfs = [make_df(spark, [(name,) for name in side], "text string") for side in sides]
    expected = sorted(row for row in distances if row[2] <= 2)
    assert values(fuzzy_match_names(*dfs, long_name)) == expected


def test_suggests_top_three_matches_per_unmapped_name(make_sources):
    feed_names = ["One", "ONO ", "ono", "Far away", "", None]
    mapped_names = ["One", "uno", "Ana", "on", "ONE", " ", None]
    sources = make_sources(
        media_sources=[(feed, 1, "GB", name) for feed, name in enumerate(feed_names)],
        channel_map=[(name, "x", "x") for name in mapped_names],
    )
    assert values(
        mapping_suggestions(sources["media_sources"], sources["channel_map"])
    ) == [
        ("far away", 1, None, None),
        ("ono", 1, "on", 1),
        ("ono", 2, "one", 1),
        ("ono", 3, "uno", 1),
    ]


def test_connected_components_handle_long_chains_across_partitions(spark, configured):
    rng = Random(2)
    nodes = rng.sample(range(-500, 500), 600)
    chains = [nodes[:400], nodes[400:402], nodes[402:450]]
    star = nodes[450:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(star[0], node) for node in star] * 2
    rng.shuffle(edges)
    expected = [
        (node, min(group)) for group in [*chains, star] for node in sorted(group)[1:]
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = component_roots(
            make_df(spark, edges, "a bigint, b bigint").repartition(8)
        )
    assert values(roots_df) == sorted(expected)


@pytest.mark.parametrize("limits", [(1,), (3,), (100,), (1, 25), (3, 3)])
def test_footage_groups_match_brute_force_on_skewed_spans(spark, tmp_path, limits):
    rng = Random(3)
    span_assets = [
        range(40),
        range(10),
        range(5, 12),
        range(35, 45),
        range(50, 60),
        range(50, 60),
    ]
    span_assets += [rng.sample(range(70), rng.choice([2, 2, 3, 4])) for _ in range(25)]
    span_assets += [(68, 69)] * 2
    hits = [
        make_hit(1, asset, f"10:{i:02}", "11:00")
        for i, ids in enumerate(span_assets)
        for asset in ids
    ]
    assets = [(asset, 1, None) for asset in range(1, 75)]
    folder = write_tables(tmp_path, {"hits": hits, "source_assets": assets})
    sources = Sources.in_folder(spark, folder)
    groups_df = build_footage_groups(
        distinct_airings(sources["hits"]), sources["source_assets"], *limits
    )
    expected = run_sql(plain_sql.statement("shared_footage_groups"), folder)
    assert_same_rows(groups_df.toArrow(), expected)


def test_single_skewed_span_does_not_cause_pair_explosion(spark, monkeypatch):
    group_spans = [(1 + asset // 20, asset) for asset in range(3000)]
    rows = [(feed, asset, at("10:00"), at("10:01")) for feed, asset in group_spans]
    rows += [(0, asset, at("10:00"), at("10:01")) for asset in range(3000)]
    materialized_dfs = []

    def materialize_spy(*args):
        materialized_dfs.append(materialize(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(footage, "materialize", materialize_spy)
    groups_df = build_footage_groups(
        make_df(spark, rows, AIRING_SCHEMA), spark.range(3000).toDF("asset_id")
    )
    assert values(groups_df) == [
        (asset, asset // 20 * 20, 20, 19) for asset in range(3000)
    ]
    assert max(df.count() for df in materialized_dfs) <= len(rows)


def test_assets_sharing_two_spans_are_grouped_without_materializing_pairs(
    spark, monkeypatch
):
    spans = {
        asset: (0, 1, 100 + asset // 45, 200 + asset % 45) for asset in range(2025)
    }
    rows = [
        (feed, asset, at("10:00"), at("10:01"))
        for asset in spans
        for feed in spans[asset]
    ]
    materialized_dfs = []
    monkeypatch.setattr(
        footage,
        "materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    groups_df = build_footage_groups(
        make_df(spark, rows, AIRING_SCHEMA), spark.range(2025).toDF("asset_id")
    )
    assert values(groups_df) == [(asset, 0, 2025, 2024) for asset in spans]
    assert max(df.count() for df in materialized_dfs) <= len(rows)


@pytest.mark.parametrize("crowded", [1, 30, 1000])
def test_overlapping_pairs_match_brute_force(spark, make_sources, crowded):
    rng = Random(4)
    rows = set()
    expected = defaultdict(list)
    for _ in range(200):
        start = at("10:00") + timedelta(
            seconds=rng.randrange(180) + rng.choice([0, 0, 1e-6])
        )
        duration = timedelta(seconds=rng.choice([1e-6, 1, 2.5, 7, 60, 130]))
        rows.add(
            (
                rng.choice([1, 1, 2]),
                rng.choice([1, 1, 1, 2, 3]),
                start,
                start + duration,
            )
        )
    for (feed, asset, start, stop), (
        other_feed,
        other_asset,
        other_start,
        other_stop,
    ) in product(rows, repeat=2):
        if (
            feed == other_feed
            and asset < other_asset
            and start < other_stop
            and other_start < stop
        ):
            expected[asset, other_asset].append(
                min(stop, other_stop) - max(start, other_start)
            )
    pairs_df = find_overlapping_pairs(
        make_df(spark, list(rows), AIRING_SCHEMA), make_sources(), crowded
    )
    assert values(
        pairs_df, "asset_a", "asset_b", "overlap_count", "overlap_seconds"
    ) == [
        (*pair, len(overlaps), sum(overlaps, timedelta()).total_seconds())
        for pair, overlaps in sorted(expected.items())
    ]


def test_candidate_count_is_proportional_to_overlaps_in_skewed_minute(spark):
    def make_airing(asset: int, start_ms: int, duration_ms: int) -> tuple:
        times = (
            at("10:00") + timedelta(milliseconds=ms)
            for ms in (start_ms, start_ms + duration_ms)
        )
        return 1, asset, *times

    disjoint = [make_airing(1, start, 1) for start in range(10_000)]
    self_overlapping = [make_airing(2, 20_000 + start, 10_000) for start in range(5000)]
    cross_overlapping = [make_airing(3, 100, 50), make_airing(3, 20_700, 1)]
    candidates_df = find_overlap_candidates(
        make_df(spark, disjoint + self_overlapping + cross_overlapping, AIRING_SCHEMA)
    )
    assert candidates_df.filter("asset_id <> next_asset_id").count() >= 50 + 701
    assert candidates_df.count() < 2 * (50 + 701)


NUMBERS = st.sampled_from([0.0, 1000.0, 1000.0001, 1000.0002]) | st.floats(-1e9, 1e9)
GROUPS = st.dictionaries(
    st.sampled_from(["a", None]), st.lists(NUMBERS, min_size=1), min_size=1
)


@given(GROUPS)
def test_quantiles_are_exact(spark, groups):
    rows = [
        (key, number) for key, numbers in groups.items() for number in [*numbers, None]
    ]
    df = make_df(spark, rows, "key string, number double")
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    actual = exact_quantiles(df, ["key"], "number", probabilities).collect()
    assert len(actual) == len(groups)
    for key, *quantiles in actual:
        expected = np.quantile(groups[key], list(probabilities.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-12, atol=1e-6)


def test_explode_range_covers_ranges_longer_than_one_chunk(spark):
    ranges_df = make_df(
        spark, [(5, 10_000), (3, 3), (4, 3), (None, 3)], "low bigint, high bigint"
    )
    exploded_df = explode_range(ranges_df, "step", F.col("low"), F.col("high"))
    assert values(exploded_df, "step") == [(step,) for step in [3, *range(5, 10_001)]]
