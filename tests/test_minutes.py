"""Test the pipeline from hits to reports against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.operators import sizing
from airtime.operators.assets import build_assets
from airtime.operators.detections import extract_hits
from airtime.operators.midnight import midnight_segments, drop_superseded
from airtime.operators.minutes import candidate_minutes
from airtime.operators.reports import filter_channels, build_report
from airtime.plans.derived import (
    derive_detections,
    derive_exact_minute_fact,
    derive_minute_fact,
)
from tests.tables import (
    BASE_TABLES,
    at,
    make_metadata_rows,
    make_hit,
    make_rating,
    values,
)

EVENING_AUDIENCES = {"20:00": 100, "20:01": 200, "20:02": 300}
MIDNIGHT_AUDIENCES = {"23:58": 10, "23:59": 20, "+00:00": 30, "+00:01": 40}
ONE_DAY_TABLES = {
    "audience_minutes": [
        make_rating(*rating)
        for rating in (EVENING_AUDIENCES | MIDNIGHT_AUDIENCES).items()
    ],
    "hits": [
        make_hit(1, 10, "20:00:20", "20:02:10"),
        make_hit(2, 11, "20:02:15", "20:02:45"),
        make_hit(3, 11, "10:00:20", "10:01:10"),
        make_hit(4, 11, "23:58:30", "+00:01:00"),
        make_hit(5, 11, "11:00:00", "11:01:00"),
        make_hit(6, 11, "11:01:10", "11:01:40"),
        make_hit(7, 12, "14:00:10", "14:00:20"),
        make_hit(8, 13, "15:00:00", "15:00:30"),
        make_hit(9, 10, "16:00:00", "16:00:30", visible=False),
    ],
}


def minutes(minutes_by_hit: dict[int, dict[str, int]]) -> list[tuple]:
    return [
        (hit_id, at(minute), seconds)
        for hit_id, seconds_by_minute in minutes_by_hit.items()
        for minute, seconds in seconds_by_minute.items()
    ]


def collect_fact_minutes(sources) -> list[tuple]:
    return values(
        derive_minute_fact(sources), "hit_id", "event_minute", "detection_seconds"
    )


def parse_measures(text: str) -> tuple:
    return tuple(None if token == "-" else Decimal(token) for token in text.split())


def channel_report(sources) -> dict[tuple, tuple]:
    rows = values(
        build_report(derive_minute_fact(sources), sources["label_bridges"], level=0)
    )
    return {row[3:6]: row[6:] for row in rows}


def test_intermediate_row_counts(make_sources):
    sources = make_sources(**ONE_DAY_TABLES)
    detections = derive_detections(sources)
    step_dfs = [extract_hits(sources), detections, midnight_segments(detections)]
    assert [df.count() for df in step_dfs] == [8, 7, 2]
    assert candidate_minutes(detections, sources).count() == 14


def test_minute_fact(make_sources):
    assert collect_fact_minutes(make_sources(**ONE_DAY_TABLES)) == minutes(
        {
            1: {"20:00": 40, "20:01": 60},
            2: {"20:02": 30},
            3: {"10:00": 60, "10:01": 60},
            4: {"23:58": 30, "23:59": 59, "+00:00": 60},
            5: {"11:00": 60},
            7: {"14:00": 10},
        }
    )


def test_exact_minute_fact(make_sources):
    exact_df = derive_exact_minute_fact(make_sources(**ONE_DAY_TABLES))
    assert values(exact_df, "hit_id", "event_minute", "aired_seconds") == minutes(
        {
            1: {"20:00": 40, "20:01": 60},
            2: {"20:02": 30},
            3: {"10:00": 40, "10:01": 10},
            4: {"23:58": 30, "23:59": 60, "+00:00": 60},
            5: {"11:00": 60},
            6: {"11:01": 30},
            7: {"14:00": 10},
        }
    )


def test_channel_report(make_sources):
    assert channel_report(make_sources(**ONE_DAY_TABLES)) == {
        ("Prime", "LIVE", "Medal"): parse_measures("0.03 150 200 5 0.03 15"),
        ("Prime", "OTHER", "Non-Medal"): parse_measures("0.02 300 300 5 0.02 30"),
        ("Non-Prime", "OTHER", "Non-Medal"): parse_measures("0.10 20 30 1 0.05 2"),
    }


def test_total_labels_come_from_bridge_table(make_sources):
    base_bridges = BASE_TABLES["label_bridges"]
    bridges = base_bridges + [(bridge, link, "All") for bridge, link, _ in base_bridges]
    rows = channel_report(make_sources(**ONE_DAY_TABLES, label_bridges=bridges))
    assert len(rows) == 18
    assert rows["All", "All", "All"] == parse_measures("0.15 110 300 11 0.10 11")


@pytest.mark.parametrize(
    ("audience", "expected"), [(None, "0.05 - - - - -"), (0, "0.05 0 0 0 0.05 0")]
)
def test_missing_audience_is_not_treated_as_zero(make_sources, audience, expected):
    ratings = (
        []
        if audience is None
        else [make_rating(f"10:0{minute}", audience) for minute in range(3)]
    )
    sources = make_sources(
        hits=[make_hit(1, 11, "10:00:00", "10:02:30")], audience_minutes=ratings
    )
    assert list(channel_report(sources).values()) == [parse_measures(expected)]


def test_multi_day_hit_uses_only_stop_time_of_day(make_sources):
    hits = [
        make_hit(1, 11, "12:00:00", "++12:01:30"),
        make_hit(2, 11, "15:00:00", "++11:00:00"),
        make_hit(3, 11, "16:00:00", "11:00:00"),
        make_hit(4, 11, "17:00:00", None),
    ]
    assert collect_fact_minutes(make_sources(hits=hits)) == minutes(
        {1: {"12:00": 60, "12:01": 60}}
    )


def test_hit_ending_at_midnight_keeps_only_first_segment(make_sources):
    sources = make_sources(
        **ONE_DAY_TABLES | {"hits": [make_hit(1, 11, "23:59:30", "+00:00:00")]}
    )
    assert collect_fact_minutes(sources) == minutes({1: {"23:59": 29}})


def test_unmapped_channels_in_a_market_are_deduplicated_together(make_sources):
    hits = [
        make_hit(1, 11, "10:00:00", "10:00:10", feed=2),
        make_hit(2, 11, "10:00:00", "10:00:20", feed=3),
    ]
    assert values(derive_minute_fact(make_sources(hits=hits)), "hit_id", "channel") == [
        (2, None)
    ]


@pytest.mark.parametrize(
    "small", [0, sizing.SMALL_INPUT_BYTES], ids=["narrowed", "broadcast"]
)
def test_split_hit_supersedes_unsplit_version_for_same_client(
    make_sources, monkeypatch, small
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", small)
    unsplit_hits = [
        make_hit(1, 10, "10:00", "10:01"),
        make_hit(1, 20, "11:00", "11:01"),
    ]
    hits = [make_hit(1, 11, "23:59", "+00:01"), *unsplit_hits]
    current_df = drop_superseded(derive_detections(make_sources(hits=hits)))
    assert values(current_df, "asset_id") == [(11,), (20,)]


def test_metadata_uses_max_normalized_value_with_min_raw_value_as_tiebreaker(
    make_sources,
):
    raw_values = ("archery", "boxing", "Boxing ", None)
    sports = [
        row for sport in raw_values for row in make_metadata_rows(10, sports=sport)
    ]
    sources = make_sources(
        metadata_values=sports + make_metadata_rows(11, approval_status="approved")
    )
    assert values(build_assets(sources), "asset_id", "sport") == [
        (10, "Boxing "),
        (11, None),
    ]


def test_filter_channels_compares_normalized_names(make_sources):
    fact_df = derive_minute_fact(make_sources(**ONE_DAY_TABLES)).filter(
        F.col("hit_id") == 1
    )
    channel_lists = (["CHANNEL one "], ["One"], [], None)
    assert [filter_channels(fact_df, names).count() for names in channel_lists] == [
        2,
        0,
        0,
        2,
    ]
    with pytest.raises(TypeError):
        filter_channels(fact_df, "Channel One")
