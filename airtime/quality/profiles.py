"""Completeness and validity profiles of loaded ratings, new deliveries and asset metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, date_of, floor_to
from airtime.functions.names import fold, normalize_columns
from airtime.operators.assets import (
    ASSET_FIELDS,
    extract_metadata_values,
    assets_with_client,
    with_owner,
)
from airtime.operators.joins import union_by_name
from airtime.operators.ranking import first_row_per_key
from airtime.operators.ratings import newest_first, rating_key
from airtime.sources.catalog import Sources


def profile_audience(audience: DataFrame) -> DataFrame:
    """Count rows, distinct minutes and rule violations per territory, channel and calendar day."""
    measures = ("average_audience", "tv_rating", "share")
    violations = {
        "off_minute": F.col("event_minute") != floor_to("event_minute", MINUTE),
        "missing_measure": F.greatest(*map(F.isnull, measures)),
        "out_of_range": (F.least(*measures) < 0)
        | (F.greatest("tv_rating", "share") > 100),
        "rating_above_share": F.col("tv_rating") > F.col("share"),
        "other_date": F.col("event_date") != date_of("event_minute"),
    }
    day = date_of("event_minute").alias("day")
    return audience.groupBy(*normalize_columns("territory", "channel"), day).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_minute").alias("minutes"),
        *(F.count_if(cond).alias(name) for name, cond in violations.items()),
    )


def profile_metadata(sources: Sources) -> DataFrame:
    """Count assets with missing, blank, single or conflicting values per client and required field."""
    values = (
        extract_metadata_values(sources)
        .filter(F.col("field_name").isin(*ASSET_FIELDS))
        .select("asset_id", "field_name", fold("input_value").alias("value"))
        .dropna()
        .distinct()
    )
    state = (
        F.when(F.count("*") > 1, "conflicting")
        .when(F.every(F.col("value") == ""), "blank")
        .otherwise("single")
    )
    states = values.groupBy("asset_id", "field_name").agg(state.alias("state"))
    state_counts = (
        with_owner(states, sources).groupBy("client_id", "field_name", "state").count()
    )
    asset_counts = (
        assets_with_client(sources)
        .groupBy("client_id")
        .agg(F.count("*").alias("assets"))
        .withColumn("field_name", F.explode(F.lit(list(ASSET_FIELDS))))
    )
    return (
        union_by_name([asset_counts, state_counts])
        .groupBy("client_id", "field_name")
        .agg(
            F.sum("assets").alias("assets"),
            (F.sum("assets") - F.zeroifnull(F.sum("count"))).alias("missing"),
            *(
                F.sum(
                    F.when(F.col("state") == name, F.col("count")).otherwise(0)
                ).alias(name)
                for name in ("blank", "single", "conflicting")
            ),
        )
    )


def preview_delivery_merge(deliveries: DataFrame, audience: DataFrame) -> DataFrame:
    """Dry-run the merge of accepted deliveries and summarize the changes per channel and day.

    A rating is confirmed if every stored row for its key already has the delivered audience value.
    """
    key_cols = ["event_minute", *normalize_columns("territory", "channel")]
    latest_ratings = first_row_per_key(deliveries, rating_key(), newest_first()).select(
        *key_cols, "average_audience"
    )
    stored_ratings = audience.groupBy(*key_cols).agg(
        F.min("average_audience").alias("lowest"),
        F.max("average_audience").alias("highest"),
        F.some(F.isnull("average_audience")).alias("has_null"),
    )
    new_value = F.col("average_audience")
    is_matched = F.isnotnull("has_null")
    max_diff = F.greatest(new_value - F.col("lowest"), F.col("highest") - new_value)
    all_equal = max_diff.eqNullSafe(0) & ~F.col("has_null")
    is_unchanged = F.when(new_value.isNull(), F.isnull("highest")).otherwise(all_equal)
    return (
        latest_ratings.join(
            stored_ratings, ["event_minute", "territory", "channel"], "left"
        )
        .groupBy("territory", "channel", date_of("event_minute").alias("day"))
        .agg(
            F.count_if(~is_matched).alias("new_ratings"),
            F.count_if(is_matched & is_unchanged).alias("confirmed"),
            F.count_if(is_matched & ~is_unchanged).alias("revised"),
            F.max(max_diff).cast("double").alias("largest_revision"),
        )
    )
