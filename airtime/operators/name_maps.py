"""Map monitored names to the names used in reports and by ratings providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.names import fold
from airtime.operators.sizing import broadcast_if_allowed, broadcast_if_tiny
from airtime.sources.catalog import Sources


def look_up_name(
    df: DataFrame, name_col: str, name_map: DataFrame, rating_key_col: str
) -> DataFrame:
    """Map ``name_col`` to display names and add the normalized audience name as ``rating_key_col``.

    Each matching map entry produces a row. Unmatched rows get null for both names.
    """
    lookup = name_map.select(
        fold("detection_name").alias("detected_as"),
        fold("audience_name").alias(rating_key_col),
        "display_name",
    )
    joined = df.join(lookup, fold(name_col) == F.col("detected_as"), "left")
    return joined.withColumn(name_col, F.col("display_name")).drop(
        "detected_as", "display_name"
    )


def with_mapped_names(df: DataFrame, sources: Sources) -> DataFrame:
    """Map ``market`` and ``channel``, adding ``rated_territory`` and ``rated_channel``."""
    country_map = broadcast_if_tiny(sources["country_map"])
    channel_map = broadcast_if_allowed(sources["channel_map"])
    df = look_up_name(df, "market", country_map, "rated_territory")
    return look_up_name(df, "channel", channel_map, "rated_channel")
