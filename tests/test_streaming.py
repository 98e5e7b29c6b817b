"""A stream restarted after a mid-batch failure produces the same rows as an uninterrupted run."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtime import plain_sql
from airtime.plans import upserts
from airtime.sources.catalog import Sources
from airtime.sources.store import Table
from airtime.streaming import hits, load, queries, ratings
from airtime.streaming.batches import read_source_stream, drain, replay_as_stream
from tests.comparison import assert_same_rows, run_sql
from tests.tables import at, make_hit, values

# Number of table commits each stream needs to get partway through its second micro-batch.
STOPS_AFTER = {
    "stream_detections": 2,
    "stream_minute_fact": 2,
    "stream_channel_report": 5,
    "stream_hourly_airtime": 3,
    "stream_latest_hits": 2,
    "stream_coverage_blocks": 4,
    "stream_rating_deliveries": 3,
    "stream_hits_with_ratings": 4,
}


@pytest.fixture
def interrupted(monkeypatch):
    """Return a function that fails a stream after its nth commit, then restarts and drains it."""

    def drain_with_restart(writer, fail_after: int) -> None:
        original_commit = Table._commit
        commit_counter = count(1)

        def failing_commit(*args):
            version = original_commit(*args)
            if next(commit_counter) == fail_after:
                raise OSError("stopped by the test")
            return version

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                drain(writer)
        drain(writer)

    return drain_with_restart


@pytest.fixture
def inbox(spark, make_sources, tmp_path):
    """Return a hits stream and a function that appends source rows and drains a given writer."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest(writer, *rows: tuple) -> None:
        make_sources(hits=list(rows))["hits"].write.mode("append").parquet(
            str(input_dir)
        )
        drain(writer)

    return read_source_stream(spark, "hits", str(input_dir)), ingest


@pytest.mark.parametrize("name", STOPS_AFTER)
def test_restart_writes_rows_exactly_once(
    spark, messy_folder, interrupted, monkeypatch, name
):
    monkeypatch.setattr(
        queries, "drain", lambda writer: interrupted(writer, STOPS_AFTER[name])
    )
    result_df = getattr(queries, name)(spark, messy_folder)
    assert_same_rows(
        result_df.toArrow(), run_sql(plain_sql.statement(name), messy_folder)
    )


@pytest.mark.parametrize("table", ["minute_fact", "latest_hits", "coverage_blocks"])
def test_write_amplification_is_bounded_over_eight_batches(
    spark, data_dir, store, table
):
    sources = Sources.in_folder(spark, str(data_dir / "sf0.01"))
    stream_df = replay_as_stream(sources, "hits", batches=8)
    writer_factories = {
        "minute_fact": lambda: load.maintain_minute_fact(stream_df, sources, store),
        "latest_hits": lambda: hits.maintain_latest_hits(stream_df, store),
        "coverage_blocks": lambda: hits.maintain_coverage_blocks(stream_df, store),
    }
    writer = writer_factories[table]()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    drain(writer)
    files = Path(store.path, table).rglob("*.parquet")
    assert store.table(table).latest().number == 8
    assert (
        sum(pq.read_metadata(file).num_rows for file in files)
        < 2 * store.read(table).count()
    )
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before


@pytest.mark.parametrize("name", ["stream_minute_fact", "stream_latest_hits"])
def test_large_partition_upserts_match_reference_sql(
    spark, messy_folder, monkeypatch, name
):
    monkeypatch.setattr(upserts, "is_small", lambda _: False)
    result_df = getattr(queries, name)(spark, messy_folder)
    assert_same_rows(
        result_df.toArrow(), run_sql(plain_sql.statement(name), messy_folder)
    )


def test_minute_is_inserted_updated_then_permanently_deleted(
    make_sources, store, inbox
):
    stream_df, ingest = inbox
    writer = load.maintain_minute_fact(stream_df, make_sources(), store)
    steps = [
        (make_hit(1, 11, "10:01:00", "10:01:10"), [(1,)]),
        (make_hit(2, 20, "10:01:00", "10:01:30"), [(2,)]),
        (make_hit(3, 11, "10:00:50", "10:01:00"), []),
        (make_hit(4, 11, "10:01:00", "10:01:50"), []),
    ]
    for new_hit, expected_ids in steps:
        ingest(writer, new_hit)
        minute_df = store.read("minute_fact").filter("minute(event_minute) = 1")
        assert values(minute_df, "hit_id") == expected_ids


def test_stale_update_does_not_restore_hidden_hit(store, inbox):
    stream_df, ingest = inbox
    writer = hits.maintain_latest_hits(stream_df, store)
    ingest(writer, make_hit(1, 11, "10:00", "10:01", visible=False, recorded="12:00"))
    ingest(
        writer,
        make_hit(1, 11, "10:00", "10:01", recorded="11:00"),
        make_hit(2, 11, "10:00", "10:01"),
    )
    assert values(store.read("latest_hits"), "hit_id") == [(2,)]


def test_late_airing_merges_blocks_and_rewrites_only_affected_partitions(store, inbox):
    stream_df, ingest = inbox
    writer = hits.maintain_coverage_blocks(stream_df, store)
    midnight_hits = make_hit(1, 10, "23:50", "23:58"), make_hit(
        2, 11, "+00:02", "+00:05"
    )
    ingest(writer, *midnight_hits, make_hit(3, 10, "++09:00", "++09:01"))
    unaffected_folders = store.table("coverage_blocks").latest().folders["2024-01-12"]
    ingest(
        writer, make_hit(4, 10, "23:59", "+00:01"), make_hit(5, 11, "+00:07", "+00:08")
    )
    assert values(store.read("coverage_blocks").drop("media_id")) == [
        (at("23:50"), at("+00:05"), 3, 2),
        (at("+00:07"), at("+00:08"), 1, 1),
        (at("++09:00"), at("++09:01"), 1, 1),
    ]
    assert (
        store.table("coverage_blocks").latest().folders["2024-01-12"]
        == unaffected_folders
    )
