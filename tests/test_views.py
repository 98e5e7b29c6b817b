"""Tests for the SQL views over published tables."""

from __future__ import annotations

import time
from datetime import date

import pytest

from airtime.plans.load import full_load
from airtime.plans.published import MINUTE_FACT_LAYOUT, PUBLISHED_TABLES, register_views
from airtime.sources import store as store_module
from airtime.sources.store import BY_CLIENT, TOMBSTONE, Store, by_day
from tests.tables import at, make_df, make_hit, values


def publish_assets(store: Store, *asset_ids: int) -> None:
    store.table("assets").replace(
        make_df(store.spark, list(zip(asset_ids)), "asset_id bigint")
    )


def test_views_refresh_after_loads_and_preserve_schema(
    spark, make_sources, store, stop_at
):
    def get_schemas() -> list:
        return [spark.table(name).dtypes for name in PUBLISHED_TABLES]

    def get_hit_ids() -> list:
        return values(
            spark.sql("SELECT hit_id FROM minute_fact JOIN detections USING (hit_id)")
        )

    hits = [
        make_hit(1, 11, "10:00:00", "10:00:20"),
        make_hit(2, 20, "10:00:00", "10:00:50"),
    ]
    with register_views(store):
        initial_schemas = get_schemas()
        assert get_hit_ids() == []
        full_load(
            make_sources(hits=hits[:1]), store.path, ["A channel without minutes"]
        )
        assert (
            get_schemas()
            == initial_schemas
            == [store.read(name).dtypes for name in PUBLISHED_TABLES]
        )
        snapshot_df = spark.sql("SELECT hit_id FROM minute_fact")
        with stop_at("minute_fact"):
            full_load(make_sources(hits=hits), store.path, None, clients=2)
        assert get_hit_ids() == [(1,)]
        full_load(make_sources(hits=hits), f"file:{store.path}/", None, clients=2)
        assert (
            get_hit_ids() == values(spark.table("report_event"), "client_id") == [(2,)]
        )
        assert values(snapshot_df) == [(1,)]
    assert not any(map(spark.catalog.tableExists, PUBLISHED_TABLES))


def test_view_name_resolves_to_last_registered_store(spark, tmp_path):
    first, second = (Store(spark, str(tmp_path / name)) for name in ("first", "second"))
    with register_views(first) as first_views, register_views(second), register_views(
        first, "old_"
    ):
        publish_assets(second, 2)
        publish_assets(first, 1)
        first_views.close()
        assert [values(spark.table(name)) for name in ("assets", "old_assets")] == [
            [(2,)],
            [(1,)],
        ]


@pytest.fixture
def other_application(monkeypatch):
    """Disable publish notifications to simulate writes from another application."""
    monkeypatch.setattr(store_module, "PUBLISH_LISTENERS", [])


def test_refresh_and_polling_detect_external_writes(spark, store, other_application):
    with register_views(store) as views:
        publish_assets(store, 1)
        assert spark.table("assets").isEmpty() and views.refresh()["assets"] == 1
        views.follow(seconds=0.05)
        publish_assets(store, 1, 2)
        deadline = time.monotonic() + 60
        while spark.table("assets").count() < 2:
            assert time.monotonic() < deadline


MINUTE_SCHEMA = "client_id bigint, event_minute timestamp_ntz, hit_id bigint"


@pytest.mark.parametrize(("client", "day", "hit_id"), [(1, 3, 3), (2, 4, 99)])
def test_view_query_prunes_partitions_by_client_and_day(
    spark, store, tmp_path, client, day, hit_id
):
    fact_table = store.table("minute_fact", MINUTE_FACT_LAYOUT)
    air_date = date(2024, 1, 10 + day)
    rows = [
        (client_id, at("+" * offset + "10:00"), offset)
        for client_id in (1, 2)
        for offset in range(20)
    ]
    fact_table.replace(make_df(spark, rows, MINUTE_SCHEMA))
    for offset in (4, 5):
        reloaded_df = make_df(
            spark, [(2, at("+" * offset + "10:00"), 99)], MINUTE_SCHEMA
        )
        fact_table.replace(reloaded_df, fact_table.slices_of(reloaded_df))
    with register_views(store):
        assert values(spark.table("minute_fact")) == values(fact_table.read())
        for file in tmp_path.glob("store/minute_fact/data/**/*.parquet"):
            if not file.match(f"slice={client}/slice_day={air_date}/*"):
                file.write_bytes(b"made unreadable by the test")
        client_df = spark.table("dated_minutes").filter(f"client_id = {client}")
        assert values(
            client_df.filter(f"air_date = '{air_date}'"), "air_date", "hit_id"
        ) == [(air_date, hit_id)]


@pytest.mark.parametrize(
    "layout", [MINUTE_FACT_LAYOUT, BY_CLIENT, by_day("event_minute")]
)
def test_client_id_and_air_date_are_correct_for_each_partition_spec(
    spark, store, layout
):
    fact_table = store.table("minute_fact", layout)
    schema = f"{MINUTE_SCHEMA}, {TOMBSTONE} boolean"
    rows = [
        (-7, at("23:59"), 1, False),
        (None, None, 2, False),
        (3, at("+00:00"), 3, True),
    ]
    deleted_row = (3, at("+00:01"), 4, False)
    version = fact_table.replace(make_df(spark, [*rows, deleted_row], schema))
    fact_table.amend(
        make_df(spark, [(*deleted_row, True)], f"{schema}, goes boolean"),
        "goes",
        version,
    )
    with register_views(store):
        assert values(spark.table("dated_minutes")) == [
            (None, None, 2, None),
            (-7, at("23:59"), 1, date(2024, 1, 10)),
        ]
