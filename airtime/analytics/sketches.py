"""Approximate aggregations using bounded-size sketches that are built per task and merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import date_of
from airtime.functions.names import normalize_columns

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
ASSET_SKETCH_BITS = 14

# The quantile rank error is at most 1/2,000 of a group's row count.
QUANTILE_ACCURACY = 2000
AUDIENCE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_asset_sketches(extracted_hits: DataFrame) -> DataFrame:
    """Count detections and build a mergeable HLL sketch of assets per client, market and day."""
    day = date_of("local_start").alias("day")
    return extracted_hits.groupBy("client_id", *normalize_columns("market"), day).agg(
        F.count("*").alias("detections"),
        F.hll_sketch_agg("asset_id", ASSET_SKETCH_BITS).alias("assets"),
    )


def estimate_distinct_assets(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct assets per client (depth 0), market (1) and day (2)."""
    group_key = ["client_id", "market", "day"]
    totals = sketches.groupingSets(
        [group_key[:1], group_key[:2], group_key], *group_key
    ).agg(
        (2 - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("detections").alias("detections"),
        F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("approx_assets"),
    )
    return totals.select(
        "client_id", "depth", "market", "day", "detections", "approx_assets"
    )


def estimate_audience_quantiles(audience: DataFrame) -> DataFrame:
    """Estimate median and upper quantiles of minute audiences per territory and hour of day."""
    probabilities = list(AUDIENCE_QUANTILES.values())
    quantiles = F.percentile_approx(
        "average_audience", probabilities, QUANTILE_ACCURACY
    )
    return (
        audience.dropna(subset=["territory", "event_minute"])
        .filter(F.col("average_audience") >= 0)
        .groupBy(*normalize_columns("territory"), F.hour("event_minute").alias("hour"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AUDIENCE_QUANTILES)
            ),
        )
    )


def find_frequent_assets(
    hits: DataFrame, feeds: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all assets with at least ``min_share`` of a market's hits, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most 3.5/m of the row count. It
    is sized for an error of ``min_share / 4``, with the cutoff midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(3.5 * 4 / min_share)
    feed_markets = feeds.select("media_id", "market_id").dropna()
    return (
        hits.filter("visible")
        .dropna(subset="asset_id")
        .join(feed_markets, "media_id")
        .groupBy("market_id")
        .agg(
            F.count("*").alias("market_hits"),
            F.call_function(
                "approx_top_k", "asset_id", F.lit(top_k), F.lit(num_counters)
            ).alias("top"),
        )
        .select(
            "market_id", "market_hits", F.inline("top").alias("asset_id", "approx_hits")
        )
        .filter(F.col("approx_hits") >= F.col("market_hits") * (0.75 * min_share))
        .select("market_id", "asset_id", "market_hits", "approx_hits")
    )
