"""Cluster feeds by the mix of sports they air."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.names import normalize_columns
from airtime.models.kmeans import with_clusters
from airtime.scratch import materialize


def cluster_feeds(detections: DataFrame, k: int = 4) -> DataFrame:
    """Cluster feeds with k-means, using each sport's share of a feed's detections as a feature."""
    sport_counts = (
        detections.dropna(subset="sport")
        .groupBy("media_id", *normalize_columns("sport"))
        .count()
    )
    feeds = sport_counts.groupBy("media_id").agg(
        F.sum("count").alias("detections"),
        F.min_by("sport", F.struct(-F.col("count"), "sport")).alias("top_sport"),
        F.map_from_entries(F.collect_list(F.struct("sport", "count"))).alias("counts"),
    )
    feeds = materialize(feeds, "feed-sports")
    sport_shares = F.transform_values(
        "counts", lambda _, count: count / F.col("detections")
    )
    clustered = with_clusters(feeds.withColumn("profile", sport_shares), "profile", k)
    return clustered.drop("counts", "profile")
