"""Test that reports reuse closed-month totals and stay correct when a month is reopened."""

from __future__ import annotations

import pyarrow.parquet as pq

from airtime.operators.reports import LEVELS, REPORT_TABLES, build_report
from airtime.plans.load import Load
from airtime.plans.monthly_totals import closed_months
from airtime.sources.schemas import SOURCE_SCHEMAS
from airtime.streaming.batches import read_source_stream, drain
from airtime.streaming.load import maintain_channel_report
from airtime.threads import map_concurrently
from tests.tables import make_arrow_table, make_hit, make_rating, values

# Day offsets from 10 January: nine in January, eight in February, and the first two of March.
DAYS = [*range(9), *range(22, 30), 51, 52]
RATINGS = [
    make_rating("+" * day + "10:00", 900 if day == 3 else day + 0.25) for day in DAYS
]


def make_hit_on_day(hit_id: int, asset_id: int, day: int, seconds: int) -> tuple:
    return make_hit(
        hit_id, asset_id, "+" * day + "10:00:00", "+" * day + f"10:00:{seconds}"
    )


HISTORICAL_HITS = [make_hit_on_day(day, 11, day, 20) for day in DAYS]
IN_MARCH = make_hit_on_day(98, 11, 53, 20)
TAKING_THE_PEAK = make_hit_on_day(99, 20, 3, 40)


def assert_reports_match_minute_fact(sources, store, levels=LEVELS) -> None:
    def compare(level: int) -> None:
        expected = build_report(
            store.read("minute_fact"), sources["label_bridges"], level
        )
        assert values(store.read(REPORT_TABLES[level])) == values(expected)

    map_concurrently(store.spark, compare, levels)


def test_closed_months_excludes_latest_and_sparse_months():
    november, december = (
        [f"-7/2023-{month}-{day:02}" for day in range(2, 10)] for month in (11, 12)
    )
    assert closed_months([*november, *december, "8/2023-11-30", "8/none", "9"]) == {
        "-7/2023-11-01": november
    }
    assert closed_months([]) == {}


def test_stream_skips_daily_partitions_of_closed_months(
    spark, make_sources, store, traffic, tmp_path_factory
):
    sources = make_sources(audience_minutes=RATINGS)
    input_dir = tmp_path_factory.mktemp("inbox")
    job = maintain_channel_report(
        read_source_stream(spark, "hits", str(input_dir)), sources, store
    )

    def ingest_and_get_months_read(*hits: tuple) -> set[str]:
        pq.write_table(
            make_arrow_table(hits, SOURCE_SCHEMAS["hits"]),
            input_dir / f"{hits[0][0]}.parquet",
        )
        traffic.forget()
        drain(job)
        assert_reports_match_minute_fact(sources, store, [0])
        return {name[:7] for name in traffic.opened["daily_channel_totals"]}

    ingest_and_get_months_read(*HISTORICAL_HITS)
    assert ingest_and_get_months_read(IN_MARCH) == {"2024-03"}
    assert ingest_and_get_months_read(TAKING_THE_PEAK) == {"2024-01", "2024-03"}
