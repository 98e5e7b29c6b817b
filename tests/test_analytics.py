"""Boundary-case tests for the analytics queries, with hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from airtime.analytics import assets, channels, footage, ratings, schedule
from airtime.operators.airings import blocks_with_coverage, distinct_airings
from tests.tables import at, make_df, make_hit, values


def make_minute_series(start: str, audiences: list) -> list[tuple]:
    """Pair consecutive minutes with the given audience values; ``...`` skips a minute."""
    return [
        (
            at(start) + timedelta(minutes=offset),
            None if value is None else Decimal(str(value)),
        )
        for offset, value in enumerate(audiences)
        if value is not ...
    ]


@pytest.fixture
def audience(spark):
    def make_audience_df(start: str, audiences: list):
        rows = [("GB", "One", *row) for row in make_minute_series(start, audiences)]
        key_ddl = "territory string, channel string, event_minute timestamp_ntz"
        return make_df(spark, rows, f"{key_ddl}, average_audience decimal(18,4)")

    return make_audience_df


@pytest.fixture
def fact(spark):
    def make_fact_df(start: str, audiences: list):
        rows = [
            ("GB", "One", row[0].day, "LIVE", *row)
            for row in make_minute_series(start, audiences)
        ]
        dimension_ddl = (
            "market string, channel string, client_id bigint, is_live string"
        )
        series_ddl = "event_minute timestamp_ntz, average_audience decimal(18,4)"
        return make_df(spark, rows, f"{dimension_ddl}, {series_ddl}")

    return make_fact_df


def test_blocks_count_overlaps_once_and_split_on_two_minute_gap(make_sources):
    hits = [
        make_hit(1, 10, "10:00:00", "10:30:00"),
        make_hit(2, 11, "10:05:00", "10:06:00"),
        make_hit(3, 11, "10:05:00", "10:06:00"),
        make_hit(4, 10, "10:31:59.5", "10:32:00"),
        make_hit(5, 10, "10:34:00", "10:34:10"),
    ]
    blocks_df = blocks_with_coverage(distinct_airings(make_sources(hits=hits)["hits"]))
    assert values(blocks_df.drop("media_id")) == [
        (at("10:00"), at("10:32"), 3, 2, 1800.5),
        (at("10:34"), at("10:34:10"), 1, 1, 10),
    ]


def test_simulcast_counts_distinct_feeds_and_treats_adjacent_airings_as_disjoint(
    make_sources,
):
    hits = [
        make_hit(1, 10, "09:55", "10:25", feed=1),
        make_hit(2, 10, "09:58", "10:20", feed=1),
        make_hit(3, 10, "09:59", "10:12", feed=2),
        make_hit(4, 10, "10:12", "10:30", feed=3),
    ]
    peaks_df = assets.compute_simulcast_peaks(
        distinct_airings(make_sources(hits=hits)["hits"])
    )
    assert values(peaks_df) == [(10, 2, at("09:59"), 26 * 60)]


def test_multi_day_overlap_is_counted_once(make_sources):
    hits = [
        make_hit(1, 20, "10:00", "++10:00"),
        make_hit(2, 10, "+10:00", "+++10:00"),
        make_hit(3, 99, "09:00", "10:00"),
        make_hit(4, 99, "10:00", "10:00:00.25"),
    ]
    sources = make_sources(hits=hits)
    assert values(
        footage.find_overlapping_pairs(distinct_airings(sources["hits"]), sources)
    ) == [
        (10, 20, 1, 2, 1, 1, 86_400),
        (20, 99, 2, None, 1, 1, 0.25),
    ]


def test_interpolates_gaps_of_up_to_ten_minutes_across_midnight(audience):
    filled_df = ratings.interpolate_gaps(
        audience("23:50", [0, *[...] * 10, 22, *[...] * 11, 5])
    )
    assert values(filled_df, "event_minute", "filled_audience") == make_minute_series(
        "23:51", range(2, 22, 2)
    )


@pytest.mark.parametrize(
    ("figure", "found"),
    [(50, []), (50.0001, [("spike",)]), (2, []), (1.9999, [("dropout",)])],
)
def test_outliers_differ_from_median_by_more_than_factor_of_five(
    audience, figure, found
):
    assert (
        values(ratings.find_outliers(audience("23:58", [9, 9, figure, 11, 11])), "kind")
        == found
    )


def test_unrated_runs_cross_midnight_and_end_at_rated_or_missing_minute(fact):
    runs_df = schedule.find_unrated_runs(
        fact("23:58", [None, None, None, 0, None, ..., None])
    )
    assert values(
        runs_df, "first_minute", "minutes", "clients", "channel_ever_rated"
    ) == [
        (at("23:58"), 3, 2, True),
        (at("+00:02"), 1, 1, True),
        (at("+00:04"), 1, 1, True),
    ]


def test_peak_window_can_span_midnight_but_not_gaps(fact):
    peaks_df = schedule.find_peak_windows(
        fact("23:50", [1, *[2] * 16, None, *[9] * 14])
    )
    assert values(peaks_df, "start_minute", "audience_avg", "live_minutes") == [
        (at("23:51"), 2, 15)
    ]


def test_channel_aliases_are_grouped_transitively(make_sources):
    aliases = [
        ("One", "a"),
        ("Uno", "A "),
        ("Uno", "b"),
        ("Eins", "b"),
        ("Two", ""),
        ("Three", ""),
    ]
    sources = make_sources(
        channel_map=[(*entry, "Same display") for entry in aliases],
        hits=[make_hit(1, 10, "10:00", "10:01")] * 2,
    )
    assert values(channels.build_alias_groups(sources)) == [
        ("eins", "eins", 3, 2),
        ("one", "eins", 3, 2),
        ("three", "three", 1, 0),
        ("two", "two", 1, 0),
        ("uno", "eins", 3, 2),
    ]
