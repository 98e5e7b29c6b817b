"""Property-based tests of minute fact invariants for hits with start <= stop."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.plans.derived import derive_exact_minute_fact, derive_minute_fact
from tests.tables import BASE_TABLES, at, make_rating, values

RATINGS = [make_rating(minute, 10) for minute in ("23:57", "23:59", "+00:00", "+00:02")]
HALF_SECONDS = st.integers(0, 600).map(lambda count: timedelta(seconds=count / 2))


@st.composite
def hits_around_midnight(draw) -> tuple:
    start = at("23:57") + draw(HALF_SECONDS)
    interval = (start, start + draw(HALF_SECONDS))
    asset_id = draw(st.sampled_from([10, 11, 20]))
    feed = draw(st.integers(1, 3))
    return (draw(st.integers(1, 9)), asset_id, feed, True, *interval, *interval, None)


HITS = st.lists(hits_around_midnight(), min_size=8, max_size=20)


@settings(max_examples=4)
@given(HITS)
def test_minute_fact_has_unique_keys_and_ignores_input_order_and_duplicates(
    make_sources, hits
):
    tables = {
        "hits": hits,
        "audience_minutes": RATINGS,
        "channel_map": BASE_TABLES["channel_map"],
    }
    fact_rows = derive_minute_fact(make_sources(**tables)).collect()
    assert len(
        {(row.market, row.channel, row.event_minute) for row in fact_rows}
    ) == len(fact_rows)
    assert all(0 <= row.detection_seconds <= 60 for row in fact_rows)
    duplicated_tables = {name: rows[::-1] + rows for name, rows in tables.items()}
    rerun_rows = derive_minute_fact(make_sources(**duplicated_tables)).collect()
    assert sorted(rerun_rows, key=str) == sorted(fact_rows, key=str)


@settings(max_examples=4)
@given(HITS)
def test_exact_minute_fact_uses_longest_overlap_per_minute(make_sources, hits):
    max_overlaps = {}
    for _, _, feed, _, start, stop, *_ in hits:
        for minute in (at("23:57") + timedelta(minutes=offset) for offset in range(11)):
            overlap = min(stop, minute + timedelta(minutes=1)) - max(start, minute)
            key = (minute, "Channel One" if feed == 1 else None)
            max_overlaps[key] = max(max_overlaps.get(key, 0), overlap.total_seconds())
    exact_df = derive_exact_minute_fact(
        make_sources(hits=hits, audience_minutes=RATINGS)
    )
    actual = values(exact_df, "event_minute", "channel", "aired_seconds")
    assert set(actual) == {
        (*key, seconds) for key, seconds in max_overlaps.items() if seconds
    }
