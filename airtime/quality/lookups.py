"""Checks on the manually maintained name mappings and other lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.names import fold
from airtime.operators.joins import union_by_name
from airtime.operators.ranking import top_n_per_key
from airtime.operators.similarity import fuzzy_match_names
from airtime.sources.catalog import Sources

# Expected unique key of each lookup table.
LOOKUP_KEYS = {
    "label_bridges": ("bridge", "flag_link", "report_label"),
    "audience_minutes": ("territory", "channel", "event_minute"),
    "country_map": ("detection_name",),
    "channel_map": ("detection_name",),
}

# Kind of name -> (column in the extracted hits, mapping table).
MAPPED_NAMES = {
    "market": ("market", "country_map"),
    "channel": ("media", "channel_map"),
}


def find_mapping_problems(extracted_hits: DataFrame, sources: Sources) -> DataFrame:
    """Find market and channel names with missing or incomplete mappings, and count their hits."""
    per_feed = extracted_hits.groupBy("client_id", "media_id", "market", "media").agg(
        F.count("*").alias("detections"),
        F.min("local_start").alias("first_seen"),
        F.max("local_start").alias("last_seen"),
    )
    name_cols = [fold(column).alias(kind) for kind, (column, _) in MAPPED_NAMES.items()]
    id_cols = ["client_id", "media_id", "detections", "first_seen", "last_seen"]
    per_name = (
        per_feed.unpivot(id_cols, name_cols, "kind", "name")
        .groupBy("kind", "name")
        .agg(
            F.sum("detections").alias("detections"),
            F.count_distinct("media_id").alias("feeds"),
            F.count_distinct("client_id").alias("clients"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    mapping_dfs = [
        sources[table].withColumn("kind", F.lit(kind))
        for kind, (_, table) in MAPPED_NAMES.items()
    ]
    mapping_counts = (
        union_by_name(mapping_dfs)
        .groupBy("kind", fold("detection_name").alias("name"))
        .agg(
            F.count("display_name").alias("displayed"),
            F.count("audience_name").alias("rated"),
        )
    )
    problem = (
        F.when(F.isnull("displayed"), "unmapped")
        .when(F.col("displayed") == 0, "no_display_name")
        .when(F.col("rated") == 0, "no_audience_name")
    )
    return (
        per_name.join(mapping_counts, ["kind", "name"], "left")
        .select("kind", "name", problem.alias("problem"), *per_name.columns[2:])
        .dropna(subset="problem")
    )


def mapping_suggestions(
    feeds: DataFrame, channel_map: DataFrame, top_n: int = 3
) -> DataFrame:
    """Suggest the closest mappings within edit distance 2, if any, for each unmapped feed name."""

    def get_distinct_names(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(fold(column).alias("name")).filter(F.col("name") != "").distinct()
        )

    mapped = get_distinct_names(channel_map, "detection_name")
    unmapped = get_distinct_names(feeds, "media").join(mapped, "name", "left_anti")
    candidates = unmapped.join(fuzzy_match_names(unmapped, mapped), "name", "left")
    top_matches = top_n_per_key(candidates, ["name"], ["distance", "candidate"], top_n)
    return top_matches.select(
        F.col("name").alias("media"), "rank_no", "candidate", "distance"
    )


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate keys in the lookup tables and count their rows and distinct ``variants``."""

    def find_table_duplicates(table: str) -> DataFrame:
        df, key_cols = sources[table], LOOKUP_KEYS[table]
        normalized_cols = [
            fold(name).alias(name) if dtype == "string" else name
            for name, dtype in df.dtypes
        ]
        string_key_cols = [name for name in key_cols if name != "event_minute"]
        return (
            df.dropna(subset=key_cols)
            .groupBy(*normalized_cols)
            .count()
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
            .filter(F.col("row_count") > 1)
            .withColumnsRenamed(
                {name: f"key{i}" for i, name in enumerate(string_key_cols, 1)}
            )
            .withColumn("table_name", F.lit(table))
        )

    return union_by_name(map(find_table_duplicates, LOOKUP_KEYS)).select(
        "table_name", "key1", "key2", "key3", "event_minute", "row_count", "variants"
    )
