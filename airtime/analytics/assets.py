"""Asset airing metrics: exposure, first-airing delay and simulcast peaks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import SECOND, elapsed, to_ticks, to_seconds
from airtime.functions.labels import LIVE
from airtime.functions.names import normalize_columns
from airtime.operators.airings import AIRING_KEY, split_by_time_unit
from airtime.operators.intervals import to_disjoint_intervals
from airtime.operators.joins import join_by_key
from airtime.operators.quantiles import exact_quantiles
from airtime.scratch import materialize


def compute_asset_exposure(assets: DataFrame, detections: DataFrame) -> DataFrame:
    """Aggregate airings, feeds, markets and airtime per asset, including unaired assets."""
    airings = (
        detections.filter(F.col("utc_start") < F.col("utc_stop"))
        .select(
            *AIRING_KEY,
            *normalize_columns("market"),
            (F.col("is_live") == LIVE).alias("live"),
        )
        .distinct()
    )
    per_market = airings.groupBy("asset_id", "market").agg(
        F.count("*").alias("airings"),
        F.count_if("live").alias("live_airings"),
        F.count_distinct("media_id").alias("feeds"),
        F.sum(elapsed("utc_start", "utc_stop")).alias("aired"),
        F.min("utc_start").alias("first"),
        F.max("utc_stop").alias("last"),
    )
    # Each feed belongs to one market, so distinct feed counts can be summed across markets.
    count_columns = ("airings", "live_airings", "feeds")
    per_asset = per_market.groupBy("asset_id").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.count("market").alias("markets"),
        to_seconds(F.sum(F.col("aired").cast("decimal(20,0)"))).alias("aired_seconds"),
        F.min("first").alias("first_aired_utc"),
        F.max("last").alias("last_aired_utc"),
    )
    all_assets = assets.select("asset_id", "client_id", "sport")
    exposure = all_assets.join(per_asset, "asset_id", "left")
    return exposure.fillna(0, [*count_columns, "markets", "aired_seconds"])


def compute_first_airing_delays(detections: DataFrame) -> DataFrame:
    """Compute exact quantiles of the seconds from session start to first airing in a market."""
    group_key = ["client_id", "market", "sport"]
    per_asset = (
        detections.filter(F.col("utc_start") >= F.col("source_start"))
        .groupBy("client_id", *normalize_columns("market", "sport"), "asset_id")
        .agg(
            to_seconds(F.min(elapsed("source_start", "utc_start"))).alias("delay"),
            F.max(F.col("is_live") == LIVE).alias("live"),
        )
    )
    delays = materialize(per_asset.drop("asset_id"), "delays")
    counts = delays.groupBy(*group_key).agg(
        F.count("*").alias("assets"), F.count_if("live").alias("shown_live")
    )
    probabilities = {"median_delay": 0.5, "p90_delay": 0.9}
    quantiles = exact_quantiles(delays, group_key, "delay", probabilities)
    return join_by_key(counts, quantiles, group_key, "inner", list(probabilities))


def compute_simulcast_peaks(
    airings: DataFrame, period: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute each asset's peak concurrent feed count and its airtime on two or more feeds.

    Airings are split at period boundaries, so each period starts from zero feeds and can be
    processed independently. The sweep line runs in two levels, across whole seconds and then
    within each second, which distributes a widely aired asset's timeline over many tasks.
    """
    start = F.col("start")
    stop = F.col("stop")
    feed_key = ["period", "asset_id", "media_id"]
    boundary_events = [
        F.struct(start.alias("at"), F.lit(1).alias("step")),
        F.struct(stop.alias("at"), F.lit(-1).alias("step")),
    ]
    deltas = (
        to_disjoint_intervals(
            split_by_time_unit(airings, "period", period), feed_key, "start", "stop"
        )
        .select("period", "asset_id", F.inline(F.array(*boundary_events)))
        .groupBy("period", "asset_id", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("second", to_ticks("at", SECOND))
    )
    bucket_key = ["second", "period", "asset_id"]
    feed_count = F.col("feeds")
    period_window = Window.partitionBy("period", "asset_id").orderBy("second")
    per_second = (
        deltas.groupBy(*bucket_key)
        .agg(F.sum("step").alias("net"), F.min("at").alias("first"))
        .withColumn("before", F.sum("net").over(period_window) - F.col("net"))
        .withColumn("after", F.lead("first").over(period_window))
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("at")
    concurrency = deltas.join(per_second, bucket_key).withColumns(
        {
            "feeds": F.col("before") + F.sum("step").over(bucket_window),
            "lasting": elapsed(
                "at", F.coalesce(F.lead("at").over(bucket_window), "after")
            ),
        }
    )
    simulcast_duration = F.when(feed_count > 1, F.col("lasting")).otherwise(0)
    return (
        concurrency.filter(feed_count > 0)
        .groupBy("asset_id")
        .agg(
            F.max(feed_count).alias("peak_feeds"),
            F.min_by("at", F.struct(-feed_count, "at")).alias("peak_utc"),
            to_seconds(F.sum(simulcast_duration)).alias("simulcast_seconds"),
        )
    )
