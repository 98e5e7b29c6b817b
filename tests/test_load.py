"""Tests for loads, reloads, restarts and concurrent loads."""

from __future__ import annotations

from datetime import datetime

import pytest

from airtime.operators.overlaps import PER_CLIENT_RULE
from airtime.operators.reports import REPORT_TABLES
from airtime.plans.derived import derive_assets, derive_detections
from airtime.plans.load import Load, full_load, load_sequentially
from airtime.plans.published import PUBLISHED_TABLES
from airtime.plans.stale_reports import refresh_stale_reports
from airtime.scratch import create_scratch_store
from airtime.sources.catalog import MissingColumnsError, Sources
from airtime.sources.schemas import LOAD_SOURCES
from airtime.sources.store import Table
from airtime.threads import map_concurrently
from tests.tables import make_hit, values

LOADED_AT = datetime(2024, 3, 10, 2, 30)

# Clients 1 and 2 overlap at 10:00, where client 2 airs longer. Each has one non-overlapping minute.
OVERLAPPING_HITS = [
    make_hit(1, 11, "10:00:00", "10:00:20"),
    make_hit(2, 11, "11:00:00", "11:00:20"),
    make_hit(3, 20, "10:00:10", "10:00:50"),
    make_hit(4, 20, "12:00:00", "12:00:20"),
]


def collect_tables(store) -> dict[str, list[tuple]]:
    return {name: values(store.read(name)) for name in PUBLISHED_TABLES}


def collect_stored_hit_ids(store) -> list[int]:
    return [hit_id for (hit_id,) in values(store.read("minute_fact"), "hit_id")]


def load_minutes(sources, store, client, **options) -> None:
    detections = derive_detections(sources, derive_assets(sources, client))
    Load(sources, store, client, **options).minute_fact(detections)


def test_full_load_is_idempotent(make_sources, store):
    sources = make_sources(hits=OVERLAPPING_HITS)
    first_run = collect_tables(
        full_load(sources, store.path, ["Channel One"], loaded_at=LOADED_AT)
    )
    assert (
        collect_tables(
            full_load(sources, store.path, ["Channel One"], loaded_at=LOADED_AT)
        )
        == first_run
    )
    assert all(first_run.values())
    assert set(values(store.read("detections"), "created_at", "modified_at")) == {
        (LOADED_AT, None)
    }


def test_client_load_affects_only_overlapping_minutes_of_other_clients(
    make_sources, store
):
    sources = make_sources(hits=OVERLAPPING_HITS)
    before = collect_tables(full_load(sources, store.path, None, clients="1"))
    assert collect_stored_hit_ids(store) == [1, 2]
    full_load(sources, store.path, None, clients=2)
    assert collect_stored_hit_ids(store) == [2, 3, 4]
    for name in set(PUBLISHED_TABLES) - {"minute_fact"}:
        assert values(store.table(name).read([1])) == before[name]

    full_load(make_sources(hits=OVERLAPPING_HITS[:2]), store.path, None, clients=2)
    assert collect_stored_hit_ids(store) == [2]
    assert [
        name for name in PUBLISHED_TABLES if store.table(name).read([2]).count()
    ] == ["assets"]


def test_refreshes_reports_left_stale_by_another_client_load(
    spark, make_sources, store
):
    sources = make_sources(hits=OVERLAPPING_HITS)
    for client in (1, 2):
        full_load(sources, store.path, None, client, loaded_at=LOADED_AT)
    assert refresh_stale_reports(store, sources["label_bridges"], None) == {1: 1}
    expected_store = full_load(
        sources, create_scratch_store(spark).path, None, [1, 2], loaded_at=LOADED_AT
    )
    assert collect_tables(store) == collect_tables(expected_store)
    assert refresh_stale_reports(store, sources["label_bridges"], None) == {}


def test_retried_refresh_clears_reports_of_client_without_minutes(
    make_sources, store, stop_at
):
    sources = make_sources(hits=[OVERLAPPING_HITS[0], *OVERLAPPING_HITS[2:]])
    for client in (1, 2):
        full_load(sources, store.path, ["Channel One"], client)
    client_2_paths = [store.table(name).latest().folders["2"] for name in REPORT_TABLES]
    with stop_at("report_event"):
        refresh_stale_reports(store, sources["label_bridges"], ["Channel One"])
    assert refresh_stale_reports(store, sources["label_bridges"], ["Channel One"]) == {
        1: 1
    }
    assert [store.table(name).latest().folders for name in REPORT_TABLES] == [
        {"2": path} for path in client_2_paths
    ]


def test_per_client_rule_keeps_minutes_that_overlap_across_clients(make_sources, store):
    for client in (1, 2):
        load_minutes(
            make_sources(hits=OVERLAPPING_HITS), store, client, overlaps=PER_CLIENT_RULE
        )
    assert collect_stored_hit_ids(store) == [1, 2, 3, 4]


def test_only_partitions_with_displaced_minutes_are_rewritten(make_sources, store):
    sources = make_sources(
        hits=[*OVERLAPPING_HITS, make_hit(5, 30, "13:00:00", "13:00:20")]
    )
    load_minutes(sources, store, [1, 3])
    before = store.table("minute_fact").latest().folders
    load_minutes(sources, store, 2)
    after = store.table("minute_fact").latest().folders
    assert [name for name in before if after[name] != before[name]] == ["1/2024-01-10"]
    assert "3/2024-01-10" in before


def test_load_retries_conflict_resolution_after_concurrent_commit(
    make_sources, store, monkeypatch
):
    sources = make_sources(hits=OVERLAPPING_HITS)
    original_replace = Table.replace

    def replace_after_concurrent_load(*args, **kwargs):
        monkeypatch.setattr(Table, "replace", original_replace)
        load_minutes(sources, store, 2)
        return original_replace(*args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_after_concurrent_load)
    load_minutes(sources, store, 1)
    assert collect_stored_hit_ids(store) == [2, 3, 4]


def test_independent_loads_can_run_concurrently(spark, make_sources, store):
    sources = make_sources(
        hits=[*OVERLAPPING_HITS, make_hit(5, 30, "10:00:00", "10:00:30")]
    )
    map_concurrently(
        spark, lambda client: full_load(sources, store.path, None, client), [1, 2, 3]
    )
    assert collect_stored_hit_ids(store) == [2, 3, 4]
    assert store.read("detections").count() == 5


@pytest.mark.parametrize("order", [[1, 2, 3], [3, 1, 2]])
def test_load_sequentially_matches_separate_client_loads(
    spark, messy_folder, store, order
):
    sources = Sources.in_folder(spark, messy_folder)
    for client in order:
        load_minutes(sources, store, client)
    actual_df = load_sequentially(sources, create_scratch_store(spark), order)
    assert values(actual_df) == values(store.read("minute_fact"))


def test_restart_skips_completed_steps(spark, make_sources, store, monkeypatch):
    sources = make_sources(hits=OVERLAPPING_HITS)
    original_commit = Table._commit

    def fail_minute_fact_commit(table, *args):
        if table.folder.path.endswith("minute_fact"):
            raise OSError("lost the connection")
        return original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_commit", fail_minute_fact_commit)
        Load(sources, store, run_id="night", loaded_at=LOADED_AT).run(None)
    assert not store.table("minute_fact").exists()

    with pytest.raises(ValueError, match="other clients"):
        Load(sources, store, clients=1, run_id="night")
    restart = Load(sources, store, run_id="night")
    restart.run(None)
    assert restart.loaded_at == LOADED_AT
    assert {store.table(name).latest().number for name in PUBLISHED_TABLES} == {1}
    expected_store = full_load(
        sources, create_scratch_store(spark).path, None, loaded_at=LOADED_AT
    )
    assert collect_tables(store) == collect_tables(expected_store)


def test_restart_succeeds_after_another_client_load(make_sources, store, stop_at):
    sources = make_sources(hits=OVERLAPPING_HITS)
    with stop_at("minute_fact"):
        Load(sources, store, 1, run_id="night", loaded_at=LOADED_AT).run(None)
    full_load(sources, store.path, None, clients=2)
    restart = Load(sources, store, 1, run_id="night")
    restart.run(None)
    assert restart.loaded_at == LOADED_AT and collect_stored_hit_ids(store) == [2, 3, 4]
    assert {store.table(name).latest().number for name in PUBLISHED_TABLES} == {2}


def test_missing_column_fails_load_before_writing(make_sources, store, tmp_path):
    sources = make_sources(hits=OVERLAPPING_HITS)
    sources["label_bridges"].drop("flag_link").write.parquet(str(tmp_path / "bridges"))
    with pytest.raises(MissingColumnsError, match="flag_link"):
        full_load(
            sources.replacing(label_bridges=str(tmp_path / "bridges")), store.path, None
        )
    assert not store.table("assets").exists()


def test_sources_can_be_catalog_tables(spark, make_sources, store):
    file_sources = make_sources(hits=OVERLAPPING_HITS)
    spark.sql("CREATE DATABASE monitoring")
    for name in LOAD_SOURCES:
        file_sources[name].write.saveAsTable(f"monitoring.{name}")
    full_load(Sources.in_database(spark, "spark_catalog.monitoring"), store.path, None)
    assert collect_stored_hit_ids(store) == [2, 3, 4]


def test_staging_tables_are_overwritten_on_each_run(make_sources, store):
    sources = make_sources(hits=OVERLAPPING_HITS)
    for client in (1, 2):
        Load(sources, store, client).stage_extracted()
    assert values(store.read("extracted"), "hit_id") == [(3,), (4,)]
