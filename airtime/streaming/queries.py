"""The streaming jobs as ready-to-run queries over a folder of source tables.

Each query replays its input as several micro-batches into a new scratch store and returns the
final contents of the output table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from airtime.operators.minutes import WINNER_COLUMNS
from airtime.scratch import new_scratch_path, create_scratch_store
from airtime.sources.catalog import Sources
from airtime.sources.files import TEXT_FOLDER, UnpackedFolder
from airtime.streaming import hits, load, ratings
from airtime.streaming.batches import REPLAY_BATCHES, drain, replay_as_stream


def stream_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return detections, enriched and appended as hits arrive."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(load.append_detections(replay_as_stream(sources, "hits"), sources, store))
    return store.read("detections").drop("created_at", "modified_at")


def stream_minute_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minute fact table, with rows replaced as longer airings arrive."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(load.maintain_minute_fact(replay_as_stream(sources, "hits"), sources, store))
    return store.read("minute_fact").select(*WINNER_COLUMNS)


def stream_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel report, with superseded minutes retracted as hits arrive."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(
        load.maintain_channel_report(replay_as_stream(sources, "hits"), sources, store)
    )
    return store.read("report_channel")


def stream_hourly_airtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals of airings and seconds per client, feed and UTC hour."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(
        hits.maintain_hourly_airtime(replay_as_stream(sources, "hits"), sources, store)
    )
    return store.read("hourly_airtime")


def stream_latest_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of every hit that hasn't been hidden."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(hits.maintain_latest_hits(replay_as_stream(sources, "hits"), store))
    return store.read("latest_hits").drop("visible")


def stream_coverage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's blocks of continuous coverage, merged as late hits arrive."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    drain(hits.maintain_coverage_blocks(replay_as_stream(sources, "hits"), store))
    return store.read("coverage_blocks")


def stream_rating_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivered record for each rating, upserted as text files arrive."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    text_folder = UnpackedFolder(
        sources["rating_files"], TEXT_FOLDER, new_scratch_path(spark, "files")
    )
    file_stream = text_folder.watch(
        "txt", per_batch=max(1, math.ceil(text_folder.file_count / REPLAY_BATCHES))
    )
    drain(ratings.upsert_deliveries(file_stream, store))
    return store.read("delivered_audience").drop("modified_utc")


def stream_hits_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overlaps between a stream of hits and a stream of minute ratings."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    streams = replay_as_stream(sources, "hits"), replay_as_stream(
        sources, "audience_minutes"
    )
    drain(ratings.match_hits_with_ratings(*streams, sources, store))
    return store.read("rated_hits")
