"""Test the built-in queries against hand-calculated results for a small, one-evening dataset.

Hit 1 (client 1, Aquatics, live medal coverage) runs from 20:00:30 to 20:02:10. Hit 2 (client 2,
Judo) wins the overlap at 20:02 with 40 seconds against 10. Hit 3 (client 1) ends exactly at
20:04, and hit 4 (client 2) has no rating. The resulting minute fact table is:

    minute  hit  seconds  audience
    20:00   1    30       120
    20:01   1    60       180
    20:02   2    40       90
    20:03   3    15       60
    21:00   4    60
    21:01   4    60
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from airtime.queries import QUERIES
from tests.tables import (
    BASE_TABLES,
    at,
    make_metadata_rows,
    make_hit,
    make_rating,
    values,
    write_tables,
)

DAY = at("00:00").date()
HITS = [
    make_hit(1, 10, "20:00:30", "20:02:10", recorded="20:03:10"),
    make_hit(2, 20, "20:02:10", "20:02:50", recorded="22:02:50"),
    make_hit(3, 11, "20:03:45", "20:04:00"),
    make_hit(4, 20, "21:00:50", "21:01:05"),
]
AUDIENCES = {"20:00": 120, "20:01": 180, "20:02": 90, "20:03": 60, "20:04": 30}
RATINGS = [make_rating(*entry) for entry in AUDIENCES.items()]
SHOWN = ("Great Britain", "Channel One")
FOLDED = ("great britain", "channel one")
LIVE = ("Prime", "LIVE", "Medal")
REPLAY = ("Prime", "OTHER", "Non-Medal")


def make_delivery(**audiences: int) -> list[tuple]:
    """Build one ratings text file from audiences keyed by minute, e.g. ``m01`` for 20:01."""
    lines = (
        f'"1","GB","ONE","{DAY}","20:{minute[1:]}","{audience}","1","1"\n'
        for minute, audience in audiences.items()
    )
    return [("output/a.txt", at("23:00"), "".join(lines).encode())]


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that collects selected or all columns, rounded to four decimals."""

    def run_query(name: str, *columns: str, **overrides: list[tuple]) -> list[tuple]:
        tables = BASE_TABLES | {"hits": HITS, "audience_minutes": RATINGS} | overrides
        rows = values(QUERIES[name](spark, write_tables(tmp_path, tables)), *columns)
        return [
            tuple(
                round(float(value), 4) if isinstance(value, (float, Decimal)) else value
                for value in row
            )
            for row in rows
        ]

    return run_query


def test_minutes_unmapped_joins_on_raw_market_name(run):
    ratings = [
        *RATINGS,
        make_rating("20:00", 5, "britain ", "one"),
        make_rating("20:04", 7, "Britain"),
    ]
    columns = ("hit_id", "event_minute", "detection_seconds", "average_audience")
    assert run(
        "minutes_unmapped", *columns, hits=HITS[::2], audience_minutes=ratings
    ) == [
        (1, at("20:00"), 30, 5),
        (1, at("20:01"), 60, None),
        (1, at("20:02"), 60, None),
        (3, at("20:03"), 60, None),
        (3, at("20:04"), 0, 7),
    ]


def test_interval_join_and_overlap_resolution_by_country(run):
    columns = (
        "hit_id",
        "event_minute",
        "viewer_seconds",
        "viewer_seconds_with_audience",
    )
    dropped_rows = [(1, at("20:02"), 10, 10), (3, at("20:04"), 0, 0)]
    resolved_rows = [
        (1, at("20:00"), 30, 30),
        (1, at("20:01"), 60, 60),
        (2, at("20:02"), 40, 40),
        (3, at("20:03"), 15, 15),
        (4, None, 15, None),
    ]
    assert run("audience_interval_join", *columns) == sorted(
        resolved_rows + dropped_rows
    )
    assert run("resolve_overlaps_by_country", *columns) == resolved_rows


def test_only_fully_unrated_hits_fall_back_to_clock_minutes(run):
    hits = [
        HITS[3],
        make_hit(5, 11, "20:04:20", "20:06:00"),
        make_hit(6, 11, "23:59:00", "+00:01:00"),
    ]
    columns = ("hit_id", "event_minute", "detection_seconds", "average_audience")
    assert run("minutes_with_fallback", *columns, hits=hits) == [
        (4, at("21:00"), 10, None),
        (4, at("21:01"), 5, None),
        (5, at("20:04"), 40, 30),
    ]


def test_country_from_market(run):
    ratings = [*RATINGS, make_rating("21:01", 1, "Britain")]
    assert run("country_from_market", audience_minutes=ratings) == [
        (1, "gb", "britain", 2, 2, 0),
        (2, "gb", "britain", 2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("name", "depth"),
    [("report_sport", 1), ("report_discipline", 2), ("report_event", 3)],
)
def test_report_levels(run, name, depth):
    assert run(name) == [
        (
            1,
            *SHOWN,
            *("Aquatics", "Pool", "100m")[:depth],
            *LIVE,
            0.03,
            150,
            180,
            5,
            0.03,
            15,
        ),
        (
            1,
            *SHOWN,
            *("Aquatics", "Pool", "200m")[:depth],
            *REPLAY,
            0.02,
            60,
            60,
            1,
            0.02,
            6,
        ),
        (2, *SHOWN, *("Judo", None, None)[:depth], *REPLAY, 0.05, 90, 90, 1.5, 0.02, 9),
    ]


def test_unapproved_assets_are_filtered_before_overlap_resolution(run):
    statuses = make_metadata_rows(10, approval_status="APPROVED ") + make_metadata_rows(
        20, approval_status="draft"
    )
    metadata = BASE_TABLES["metadata_values"] + statuses
    assert run("report_approved_assets", metadata_values=metadata) == [
        (1, *SHOWN, "Aquatics", *LIVE, 0.05, 130, 180, 6.5, 0.05, 13)
    ]


def test_median_client_load_ignores_overlaps_with_other_clients(run):
    hits = [*HITS, make_hit(5, 30, "20:01:00", "20:01:05")]
    channel_map = [("One", "ONE", "Aurvel One")]
    columns = ("report_level", "client_id", "sport", "viewer_hours")
    assert run("load_one_client", *columns, hits=hits, channel_map=channel_map) == [
        (level, 3, "Golf" if level else None, 3) for level in range(4)
    ]


def test_exact_minutes_break_rating_ties_by_share_not_date(run):
    rating_key = ("GB", "ONE", at("20:02"))
    audience = Decimal(100)
    tied_ratings = [
        (*rating_key, audience, None, Decimal(30), DAY.replace(day=9)),
        (*rating_key, audience, None, Decimal(10), DAY),
    ]
    tables = {"hits": [HITS[1]], "audience_minutes": tied_ratings}
    assert run("minute_fact_exact", "share", **tables) == [(10,)]
    assert run("report_by_seconds", "share_avg", **tables) == [(10,)]


def test_report_by_seconds(run):
    # Client 1 has 30 + 60 + 15 seconds; client 2 has 40 rated and 10 + 5 unrated seconds.
    assert run("report_by_seconds") == [
        (1, *FOLDED, "aquatics", 0.05, 0.0292, 0.0292, 4.25, 145.7143, 14.5714),
        (2, *FOLDED, "judo", 0.05, 0.0153, 0.0111, 1, 90, 9),
    ]


def test_daily_trend_counts_missing_days_as_zero(run):
    later_starts = ["+20:00", "+++++++20:00"]
    hits = [HITS[0], *(make_hit(9, 10, start, f"{start}:10") for start in later_starts)]
    ratings = [
        *RATINGS,
        make_rating(later_starts[0], 60),
        make_rating(later_starts[1], 120),
    ]
    rows = run("daily_channel_trend", hits=hits, audience_minutes=ratings)
    assert [(row[3].day, *row[4:]) for row in rows] == [
        (10, 3, 3, 6.5, 6.5, 6.5, 3),
        (11, 1, 1, 1, 7.5, 7.5, -2),
        (17, 1, 1, 2, 9.5, 3, 1),
    ]


def test_region_rollup_distinguishes_null_channel_from_subtotal(run):
    assert run(
        "region_rollup", hits=[HITS[0], make_hit(5, 11, "09:00:00", "09:00:10", feed=2)]
    ) == [
        (1, 0, None, None, None, 4, 3, 3, 2, 6.5, None),
        (1, 1, "europe", None, None, 4, 3, 3, 2, 6.5, 1),
        (1, 2, "europe", "great britain", None, 4, 3, 3, 2, 6.5, 1),
        (1, 3, "europe", "great britain", None, 1, 0, 0, 1, None, 0.25),
        (1, 3, "europe", *FOLDED, 3, 3, 3, 1, 6.5, 0.75),
    ]


def test_top_events(run):
    assert run("top_events_by_market") == [
        (1, "great britain", 1, "aquatics", "pool", "100m", 2, 5, 180, at("20:01")),
        (1, "great britain", 2, "aquatics", "pool", "200m", 1, 1, 60, at("20:03")),
    ]


def test_hit_audience(run):
    assert run(
        "hit_audience", hits=[*HITS, make_hit(5, 30, "20:01:00", "20:01:05")]
    ) == [
        (1, 1, 2, 90, 160, 180, 2.4),
        (1, 3, 1, 15, 60, 60, 0.15),
        (2, 2, 1, 40, 90, 90, 0.6),
        (2, 4, 2, 120, None, None, None),
        (3, 5, 0, 0, None, None, None),
    ]


def test_worldwide_audience_curve_uses_utc(run):
    utc_plus_two_hit = (*HITS[0][:6], at("18:00:30"), at("18:02:10"), None)
    assert run("worldwide_audience_curve", hits=[utc_plus_two_hit, HITS[3]]) == [
        (1, at("18:00"), 1, 1, 1, 120, False),
        (1, at("18:01"), 1, 1, 1, 180, True),
        (1, at("18:02"), 1, 1, 1, 90, False),
        (2, at("21:00"), 1, 0, 1, None, False),
        (2, at("21:01"), 1, 0, 1, None, False),
    ]


def test_daypart_uses_event_minute_and_prime_flag_uses_start_time(run):
    assert run(
        "daypart_report", hits=[HITS[0], make_hit(5, 11, "18:59:30", "19:00:30")]
    ) == [
        (1, *FOLDED, "early evening", 1, 0, None, None),
        (1, *FOLDED, "prime", 4, 3, 130, 6.5),
    ]


def test_shared_minute_credit_is_prorated_by_seconds(run):
    assert run("shared_minute_credit") == [
        (1, *FOLDED, 4, 1, 3.2, 6.3),
        (2, *FOLDED, 3, 1, 2.8, 1.2),
    ]


def test_sport_switches(run):
    assert run("sport_switch_audience") == [
        ("great britain", "aquatics", "aquatics", 1, 0.5, 1, 1.5),
        ("great britain", "aquatics", "judo", 1, 0.5, 1, 0.5),
        ("great britain", "judo", "aquatics", 1, 0.5, 1, 0.6667),
        ("great britain", "judo", "judo", 1, 0.5, 0, None),
    ]


def test_audience_lift(run):
    assert run("audience_lift") == [("gb", "one", 20, 4, 1, 112.5, 30, 3.75)]


def test_asset_exposure_deduplicates_airings_across_hit_ids(run):
    assert run("asset_exposure", hits=[*HITS, (9, *HITS[0][1:])]) == [
        (10, 1, "Aquatics", 1, 1, 1, 1, 100, at("20:00:30"), at("20:02:10")),
        (11, 1, "Aquatics", 1, 0, 1, 1, 15, at("20:03:45"), at("20:04:00")),
        (12, 1, "Rowing", 0, 0, 0, 0, 0, None, None),
        (20, 2, "Judo", 2, 0, 1, 1, 55, at("20:02:10"), at("21:01:05")),
        (30, 3, "Golf", 0, 0, 0, 0, 0, None, None),
    ]


def test_replay_delay_and_live_flag_audit(run):
    # The two sessions began 3,630 and 68,625 seconds before their first airings.
    assert run("replay_delay") == [(1, "britain", "aquatics", 2, 1, 36127.5, 62125.5)]
    assert run("audit_live_flags") == [
        (1, "live", 1, 1),
        (1, "replay", 1, 1),
        (2, "no_session", 2, 1),
    ]


def test_assets_sharing_two_intervals_form_connected_components(run):
    asset_pairs = [(10, 11), (10, 11), (11, 12), (11, 12), (20, 30)]
    hits = [
        make_hit(1, asset_id, f"10:0{n}", "11:00")
        for n, pair in enumerate(asset_pairs)
        for asset_id in pair
    ]
    assert run("shared_footage_groups", hits=hits * 2) == [
        (10, 10, 3, 1),
        (11, 10, 3, 2),
        (12, 10, 3, 1),
        *((asset_id, asset_id, 1, 0) for asset_id in (13, 20, 30, 40)),
    ]


def test_stream_hourly_airtime(run):
    hits = [*HITS, make_hit(5, 20, "20:59:50", "21:00:20"), (9, *HITS[0][1:])]
    assert run("stream_hourly_airtime", hits=hits) == [
        (1, 1, at("20:00"), 2, 115),
        (2, 1, at("20:00"), 2, 50),
        (2, 1, at("21:00"), 2, 35),
    ]


def test_stream_hits_with_ratings(run):
    assert run("stream_hits_with_ratings") == [
        (1, 1, "gb", "one", at("20:00"), 120, 30),
        (1, 1, "gb", "one", at("20:01"), 180, 60),
        (1, 1, "gb", "one", at("20:02"), 90, 10),
        (1, 3, "gb", "one", at("20:03"), 60, 15),
        (2, 2, "gb", "one", at("20:02"), 90, 40),
    ]


def test_validate_hits_reports_each_rule_violation(run):
    invalid_hits_by_rule = {
        "null_visible": [make_hit(1, 10, "10:00", "10:01", visible=None)],
        "unknown_asset": [make_hit(2, 99, "10:00", "10:01")],
        "unknown_feed": [make_hit(3, 10, "10:00", "10:01", feed=None)],
        "null_time": [make_hit(4, 10, "10:00", None)],
        "reversed": [make_hit(5, 10, "10:01", "10:00")],
        "empty": [make_hit(6, 10, "10:00", "10:00")],
        "multi_day": [make_hit(7, 10, "23:59", "++00:00")],
        "clocks_disagree": [
            (*make_hit(8, 10, "10:00", "10:01")[:7], at("10:01:00.500"), None)
        ],
        "repeated_row": [make_hit(9, 10, "10:00", "10:01")] * 2,
        "conflicting_id": [
            make_hit(10, 10, "10:00", "10:01"),
            make_hit(10, 11, "10:00", "10:01"),
        ],
    }
    hits = [
        make_hit(11, 10, "23:59", "+00:01"),
        *(row for rows in invalid_hits_by_rule.values() for row in rows),
    ]
    assert run("validate_hits", hits=hits) == [
        (rows[0][0], rule, len(rows)) for rule, rows in invalid_hits_by_rule.items()
    ]


def test_hit_funnel_reports_each_outcome(run):
    dropped_hits = [
        make_hit(5, 10, "10:00:00", "10:00:10", visible=False),
        make_hit(6, 40, "10:00:00", "10:00:10"),
        make_hit(7, 10, "10:00:00", "10:00:10", feed=99),
        make_hit(8, 13, "10:00:00", "10:00:10"),
        make_hit(9, 10, "10:05:00", "10:00:00"),
        make_hit(10, 30, "20:01:00", "20:01:05"),
        make_hit(11, 12, "10:00:00", "10:00:10"),
    ]
    client_1_drop_reasons = (
        "hidden",
        "no_geography",
        "no_label",
        "no_metadata",
        "no_minutes",
    )
    assert run("hit_funnel", hits=HITS + dropped_hits) == [
        (None, "no_client", 1),
        *((1, reason, 1) for reason in client_1_drop_reasons),
        (1, "reported", 2),
        (2, "reported", 2),
        (3, "displaced", 1),
    ]


def test_overlap_losses(run):
    boundary_hits = [
        make_hit(5, 11, "09:59:50", "10:00:00"),
        make_hit(6, 30, "10:00:00", "10:00:25"),
    ]
    assert run("overlap_losses", hits=HITS + boundary_hits) == [
        (1, 1, 4, 165),
        (1, 2, 1, 10),
        (2, 2, 3, 160),
        (3, None, 1, 25),
    ]


def test_reconciliation_separates_unlabelled_minutes_from_rounding_error(run):
    bridges = [
        (bridge, flag, "All") for bridge, flag, _ in BASE_TABLES["label_bridges"]
    ]
    hits = [make_hit(n, 10 + n, f"20:0{n}:00", f"20:0{n}:10") for n in range(3)]
    assert run("reconcile_reports", hits=hits, label_bridges=bridges) == [
        *((1, level, 1, 0.03, 3, 2, 1, -0.2) for level in range(3)),
        (1, 3, 2, 0.04, 3, 2, 1, 0.4),
    ]


def test_unmapped_names_and_lookup_conflicts(run):
    tables = {
        "hits": [
            HITS[0],
            make_hit(5, 10, "09:00", "09:01", 2),
            make_hit(6, 20, "10:00", "10:01", 3),
        ],
        "channel_map": [
            ("One", "ONE", "A"),
            ("ONE ", "one", "B"),
            ("Two", None, "Second"),
        ],
        "audience_minutes": [make_rating("20:00", 1), make_rating("20:00", 1, "gb ")],
    }
    assert run("unmapped_names", **tables) == [
        ("channel", "three", "unmapped", 1, 1, 1, at("10:00"), at("10:00")),
        ("channel", "two", "no_audience_name", 1, 1, 1, at("09:00"), at("09:00")),
    ]
    assert run("lookup_conflicts", **tables) == [
        ("audience_minutes", "gb", "one", None, at("20:00"), 2, 1),
        ("channel_map", "one", None, None, None, 2, 2),
    ]


def test_audit_audience(run):
    invalid_rating = (
        "gb",
        "one ",
        at("20:00:30"),
        None,
        Decimal(9),
        Decimal(8),
        DAY.replace(day=9),
    )
    ratings = [make_rating("20:00", 100), make_rating("20:00", 2000), invalid_rating]
    assert run("audit_audience", audience_minutes=ratings) == [
        ("gb", "one", DAY, 3, 2, *[1] * 5)
    ]


def test_audit_metadata(run):
    sports = [(10, "Judo"), (10, "JUDO "), (11, " "), (12, "Golf"), (12, "Polo")]
    metadata = [
        row
        for asset_id, sport in sports
        for row in make_metadata_rows(asset_id, sports=sport)
    ]
    rows = run("audit_metadata", metadata_values=metadata)
    assert len(rows) == 3 * 6
    assert {(1, "sports", 4, 1, 1, 1, 1), (1, "events", 4, 4, 0, 0, 0)} <= set(rows)


def test_feed_clock_audit_and_hit_arrival_lag(run):
    starts = [
        ("11:00", "10:00"),
        ("13:00", "12:00"),
        ("14:00", "14:00"),
        ("+10:00", "+10:00"),
    ]
    hits = [
        (1, 10, 1, True, at(local), None, at(utc), None, None) for local, utc in starts
    ]
    assert run("audit_feed_clocks", hits=hits) == [
        (1, DAY, 3, 3600, 1, 3600, False),
        (1, DAY.replace(day=11), 1, 0, 0, 0, True),
    ]
    # Two hits have a recorded timestamp, 60 and 7,200 seconds after their end times.
    assert run("hit_arrival_lag") == [(1, DAY, 2, 1, 0, at("22:02:50"), 3630, 7128.6)]
