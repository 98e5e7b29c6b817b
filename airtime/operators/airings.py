"""Extract airings in UTC and sessionize them into blocks of continuous coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import elapsed, interval, to_ticks, to_seconds
from airtime.operators.intervals import to_disjoint_intervals, explode_time_units
from airtime.operators.sizing import is_small

AIRING_KEY = ["media_id", "asset_id", "utc_start", "utc_stop"]
BLOCK_GAP = timedelta(seconds=120)


def extract_airings(hits: DataFrame) -> DataFrame:
    """Return feed, asset and interval of visible hits of positive duration, keeping duplicates."""
    valid_hits = hits.filter("visible").filter(F.col("utc_start") < F.col("utc_stop"))
    return valid_hits.select(*AIRING_KEY).dropna()


def distinct_airings(hits: DataFrame) -> DataFrame:
    """Return airings deduplicated on ``AIRING_KEY``, regardless of their hit IDs."""
    return extract_airings(hits).distinct()


def split_by_time_unit(
    airings: DataFrame, bucket_col: str, unit: timedelta
) -> DataFrame:
    """Explode airings into one row per time bucket, with ``start`` and ``stop`` clipped to it."""
    return explode_time_units(
        airings, bucket_col, "utc_start", "utc_stop", unit
    ).withColumns(
        {
            "start": F.greatest("utc_start", bucket_col),
            "stop": F.least("utc_stop", F.col(bucket_col) + interval(unit)),
        }
    )


def with_blocks(airings: DataFrame, gap: timedelta = BLOCK_GAP) -> DataFrame:
    """Add ``block_start``. Airings on the same feed less than ``gap`` apart share a block.

    Airings that start in the same ``gap``-wide time bucket (``cell``) always share a block, so the
    window runs over one row per bucket, however many airings a feed has. ``reached`` is the latest
    stop time among the airings in earlier buckets.
    """
    bucketed = airings.withColumn("cell", to_ticks("utc_start", gap))
    feed_window = Window.partitionBy("media_id").orderBy("cell")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_block = F.col("first_start") < F.col("reached") + interval(gap)
    boundary = F.when(continues_block, None).otherwise(F.col("first_start"))
    buckets = (
        bucketed.groupBy("cell", "media_id")
        .agg(
            F.min("utc_start").alias("first_start"),
            F.max("utc_stop").alias("last_stop"),
        )
        .withColumn("reached", F.max("last_stop").over(preceding_window))
        .select(
            "cell",
            "media_id",
            "reached",
            F.max(boundary).over(feed_window).alias("block_start"),
        )
    )
    return bucketed.join(buckets, ["cell", "media_id"])


def summarize_blocks(sessionized: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`with_blocks` output per block: stop time, airings and distinct assets."""
    return sessionized.groupBy("media_id", "block_start").agg(
        F.max("utc_stop").alias("block_stop"),
        F.count("*").alias("airings"),
        F.count_distinct("asset_id").alias("assets"),
        *extra_aggs,
    )


def blocks_with_coverage(airings: DataFrame, gap: timedelta = BLOCK_GAP) -> DataFrame:
    """Return blocks with ``covered_seconds``, counting overlaps once and excluding gaps."""
    sessionized = with_blocks(airings, gap)
    block_key = ["media_id", "block_start"]
    if is_small(airings):
        return _blocks_with_coverage_by_cell(sessionized)
    clipped = sessionized.withColumn("utc_start", F.greatest("utc_start", "reached"))
    coverage = (
        to_disjoint_intervals(clipped, ["cell", *block_key], "utc_start", "utc_stop")
        .groupBy(*block_key)
        .agg(
            to_seconds(F.sum(elapsed("utc_start", "utc_stop"))).alias("covered_seconds")
        )
    )
    return summarize_blocks(sessionized).join(coverage, block_key)


def _blocks_with_coverage_by_cell(sessionized: DataFrame) -> DataFrame:
    """Compute block coverage with fewer shuffles, for inputs small enough to sort in one task."""
    window = Window.partitionBy("cell", "media_id").orderBy("utc_start", "utc_stop")
    max_stop = F.max("utc_stop").over(window.rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(
        elapsed(F.greatest("utc_start", "reached", max_stop), "utc_stop"), F.lit(0)
    )
    sessionized = sessionized.withColumn("added", added)
    return summarize_blocks(
        sessionized, to_seconds(F.sum("added")).alias("covered_seconds")
    )
