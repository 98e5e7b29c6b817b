"""Incremental jobs scale with the changed data, and any combination of them matches a full load."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtime.operators import bloom
from airtime.operators.overlaps import SHARED_RULE
from airtime.plans.load import Load
from tests.tables import at, make_hit, make_rating, values

# Clients 1, 2 and 3 air three, two and one minutes on each day from Wednesday 10 January to Monday.
WEEK_HITS = [
    make_hit(
        10 * day + index,
        asset_id,
        "+" * day + start,
        "+" * day + stop,
        recorded="11:00",
    )
    for day in range(6)
    for index, (asset_id, start, stop) in enumerate(
        [
            (11, "10:00:10", "10:02:20"),
            (20, "11:00:10", "11:01:20"),
            (30, "12:00:00", "12:00:20"),
        ]
    )
]
RATINGS = [make_rating("+" * day + "12:00", 100 + day) for day in range(6)]
FIRST_NIGHT = at("12:00")
IS_LATE = "hour(recorded_utc) > 12"


def make_late_hit(hit_id: int, asset_id: int, start: str, stop: str) -> tuple:
    return make_hit(hit_id, asset_id, start, stop, recorded="13:00")


@pytest.fixture
def with_hits(make_sources):
    return lambda *hits, **tables: make_sources(
        hits=[*WEEK_HITS, *hits], audience_minutes=RATINGS, **tables
    )


@pytest.mark.parametrize(
    ("capacity", "most_passing"), [(bloom.CAPACITY, 1300), (200, 1700)]
)
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, monkeypatch, capacity, most_passing
):
    minute_col = F.expr(
        "TIMESTAMP_NTZ '2024-01-10 00:03:00' + INTERVAL 1 MINUTE * (id % 1000)"
    )
    channel_col = F.nullif(
        F.expr("concat('Channel ', id DIV 1000)"), F.lit("Channel 0")
    )
    slots_df = spark.range(20_000).withColumns(
        {"event_minute": minute_col, "channel": channel_col, "market": F.lit("Britain")}
    )
    claimed_df = slots_df.filter("id % 1000 < 50").withColumn(
        "channel", F.upper("channel")
    )
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    candidate_ids = set(values(SHARED_RULE.contestable(slots_df, claimed_df), "id"))
    assert (
        candidate_ids >= set(values(claimed_df, "id"))
        and len(candidate_ids) < most_passing
    )


def test_bloom_semi_join_is_exact_for_large_key_sets(spark, monkeypatch):
    df = spark.range(30_000).withColumn("key", F.nullifzero(F.col("id") % 10_000))
    monkeypatch.setattr(bloom, "is_small", lambda _: False)
    matched_df = bloom.bloom_semi_join(df, df.filter("id < 500"), ["key"])
    assert values(matched_df) == values(df.filter("id % 10000 < 500"))
