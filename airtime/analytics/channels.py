"""Entity resolution for renamed channels and secondary feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.names import fold, normalize_columns
from airtime.operators.components import with_connected_components
from airtime.operators.joins import detached
from airtime.sources.catalog import Sources


def build_alias_groups(sources: Sources) -> DataFrame:
    """Group mapped channel names by shared audience names, adding group size and hit count."""
    mappings = (
        sources["channel_map"]
        .select(*normalize_columns("detection_name", "audience_name"))
        .filter(F.col("detection_name") != "")
    )
    rated = mappings.filter(F.col("audience_name") != "")
    # Link each name to the minimum one for its audience name to avoid generating all pairs.
    min_names = rated.groupBy("audience_name").agg(
        F.min("detection_name").alias("first_name")
    )
    edges = rated.join(detached(min_names), "audience_name").select(
        "detection_name", "first_name"
    )
    names = mappings.select("detection_name").distinct()
    components = with_connected_components(names, "detection_name", edges, "group_name")

    hits_per_feed = sources["hits"].filter("visible").groupBy("media_id").count()
    hits_per_name = (
        hits_per_feed.join(sources["media_sources"], "media_id")
        .groupBy(fold("media").alias("detection_name"))
        .agg(F.sum("count").alias("hits"))
    )
    totals = (
        components.join(hits_per_name, "detection_name", "left")
        .groupBy("group_name")
        .agg(
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("hits")).alias("group_hits"),
        )
    )
    return components.join(detached(totals), "group_name").select(
        "detection_name", *totals.columns
    )
