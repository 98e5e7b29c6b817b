"""Build detections by enriching visible hits with owner, location, content and labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.clients import Clients
from airtime.functions.clock import timestamp
from airtime.functions.labels import (
    STANDARD_RULES,
    LabelRules,
    classify_live,
    classify_prime,
    normalize_medal,
)
from airtime.operators.assets import with_owner
from airtime.operators.distances import encode_time_offsets, decode_time_offsets
from airtime.operators.sizing import broadcast_if_allowed, broadcast_if_tiny, is_small
from airtime.sources.catalog import Sources

LOCATION_COLUMNS = ("country", "market", "region")
AIR_TIME_COLUMNS = ("local_start", "local_stop", "utc_start", "utc_stop")

# Encode hit times as a duration and two UTC offsets when the asset join needs a shuffle.
_OFFSET_BASE_COLUMNS = {
    "local_stop": "local_start",
    "utc_start": "local_start",
    "utc_stop": "local_stop",
}


def with_feed(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the feed's name and location, dropping rows whose feed has no region."""
    markets = broadcast_if_tiny(
        sources["markets"].filter(F.col("region_id").isNotNull())
    )
    feeds = broadcast_if_allowed(sources["media_sources"])
    return df.join(feeds, "media_id").join(markets, "market_id")


def extract_hits(sources: Sources, clients: Clients = None) -> DataFrame:
    """Return the clients' visible hits with owner, feed, market and region, keeping duplicates."""
    hits = with_feed(
        with_owner(sources["hits"].filter("visible"), sources, clients), sources
    )
    return hits.select(
        "hit_id",
        "client_id",
        "params_id",
        "asset_id",
        "media_id",
        *LOCATION_COLUMNS,
        "media",
        *AIR_TIME_COLUMNS,
    )


def with_created_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load time as ``created_at``."""
    return df.withColumn("created_at", timestamp(loaded_at))


def with_audit_times(detections: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``created_at`` and a null ``modified_at``, which is reserved for manual corrections."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return with_created_at(detections, loaded_at).withColumn(
        "modified_at", null_timestamp
    )


def with_medal_flag(assets: DataFrame) -> DataFrame:
    """Normalize the assets' ``medal_ceremony`` column to the values used in detections."""
    return assets.withColumn("medal_ceremony", normalize_medal(F.col("medal_ceremony")))


def build_detections(
    sources: Sources, assets: DataFrame, rules: LabelRules = STANDARD_RULES
) -> DataFrame:
    """Return visible hits of ``assets`` with location, content, and medal, prime and live flags.

    Assets already include their client, so hits are joined on the skewed asset key only once,
    before more columns are added. ``assets`` should be a stored table or come from
    ``sizing.prepare_lookup``.
    """
    flagged_assets = with_medal_flag(assets)
    base_columns = {} if is_small(assets) else _OFFSET_BASE_COLUMNS
    visible_hits = encode_time_offsets(sources["hits"].filter("visible"), base_columns)
    hits = with_feed(
        decode_time_offsets(
            visible_hits.join(flagged_assets, "asset_id"), base_columns
        ),
        sources,
    )
    is_live = classify_live(
        F.col("utc_start"),
        F.col("utc_stop"),
        F.col("source_start"),
        F.col("source_stop"),
        rules,
    )
    return hits.select(
        "hit_id",
        "client_id",
        "asset_id",
        "media_id",
        *LOCATION_COLUMNS,
        F.col("media").alias("channel"),
        *AIR_TIME_COLUMNS,
        "sport",
        "discipline",
        "event",
        "medal_ceremony",
        "source_start",
        "source_stop",
        classify_prime(F.col("local_start"), rules).alias("is_prime"),
        is_live.alias("is_live"),
    )
