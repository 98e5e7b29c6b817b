"""Hit checks: referential integrity, invalid timestamps, duplicates, clock drift and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import DAY, HOUR, SECOND, date_of, elapsed
from airtime.functions.labels import LIVE
from airtime.operators.detections import AIR_TIME_COLUMNS
from airtime.operators.joins import join_by_key
from airtime.operators.quantiles import exact_quantiles
from airtime.sources.catalog import Sources
from airtime.sources.store import Table


def _validation_rules() -> dict[str, Column]:
    start = F.col("local_start")
    stop = F.col("local_stop")
    return {
        "null_visible": F.isnull("visible"),
        "unknown_asset": F.isnull("asset_known"),
        "unknown_feed": F.isnull("feed_known"),
        "null_time": F.greatest(*map(F.isnull, AIR_TIME_COLUMNS)),
        "reversed": stop < start,
        "empty": stop == start,
        "multi_day": F.datediff(date_of(stop), date_of(start)) >= 2,
        "clocks_disagree": elapsed(start, stop) != elapsed("utc_start", "utc_stop"),
        "repeated_row": F.col("copies") > 1,
        "conflicting_id": F.col("versions") > 1,
    }


def find_invalid_hits(sources: Sources) -> DataFrame:
    """Return each distinct invalid hit row with its number of ``copies`` and failed ``rules``."""
    hits = sources["hits"]
    distinct_hits = hits.groupBy(*hits.columns).agg(F.count("*").alias("copies"))
    conflicts = (
        distinct_hits.groupBy("hit_id")
        .agg(F.count("*").alias("versions"))
        .filter("versions > 1")
    )

    def build_key_lookup(table: str, key: str, flag_col: str) -> DataFrame:
        return sources[table].select(key, F.lit(True).alias(flag_col))

    failed_rules = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in _validation_rules().items()))
    )
    return (
        join_by_key(distinct_hits, conflicts, ["hit_id"], "left", ["versions"])
        .join(
            build_key_lookup("source_assets", "asset_id", "asset_known"),
            "asset_id",
            "left",
        )
        .join(
            build_key_lookup("media_sources", "media_id", "feed_known"),
            "media_id",
            "left",
        )
        .filter(F.greatest(*_validation_rules().values()))
        .select(*hits.columns, "copies", failed_rules.alias("rules"))
    )


def quarantine_hits(sources: Sources, quarantine: Table) -> DataFrame:
    """Publish the output of :func:`find_invalid_hits` and count rows per hit ID and failed rule."""
    quarantine.replace(find_invalid_hits(sources))
    violations = quarantine.read().select(
        "hit_id", F.explode("rules").alias("rule"), "copies"
    )
    return violations.groupBy("hit_id", "rule").agg(F.sum("copies").alias("row_count"))


def profile_feed_utc_offsets(hits: DataFrame) -> DataFrame:
    """Find the most common UTC offset in seconds per feed and UTC day, and count deviating hits."""
    offset = F.col("offset")
    modal_offset = F.col("usual_offset")
    per_offset = (
        hits.select(
            "media_id",
            date_of("utc_start").alias("utc_day"),
            elapsed("utc_start", "local_start", SECOND).alias("offset"),
        )
        .dropna()
        .groupBy("media_id", "utc_day", "offset")
        .count()
    )
    per_day = per_offset.groupBy("media_id", "utc_day").agg(
        F.sum("count").alias("hits"),
        F.max_by(offset, F.struct("count", -offset)).alias("usual_offset"),
        (F.sum("count") - F.max("count")).alias("stray_hits"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )
    previous_offset = F.lag(modal_offset).over(
        Window.partitionBy("media_id").orderBy("utc_day")
    )
    return per_day.withColumns(
        {
            "max_deviation": F.greatest(
                modal_offset - F.col("lowest"), F.col("highest") - modal_offset
            ),
            "offset_changed": modal_offset != F.coalesce(previous_offset, modal_offset),
        }
    ).drop("lowest", "highest")


def compute_arrival_lags(hits: DataFrame, feeds: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from a hit's end to its recording, per market and UTC day.

    Use this to decide how long to wait before reporting a day and to size the merge lookback.
    """
    group_cols = ["market_id", "utc_day"]
    lag = F.col("lag")
    lags = (
        hits.dropna(subset=["utc_stop", "recorded_utc"])
        .join(feeds, "media_id", "left")
        .withColumn("utc_day", date_of("utc_stop"))
        .withColumn("lag", elapsed("utc_stop", "recorded_utc", SECOND))
    )
    counts = lags.groupBy(*group_cols).agg(
        F.count("*").alias("hits"),
        F.count_if(lag > HOUR // SECOND).alias("over_an_hour"),
        F.count_if(lag > DAY // SECOND).alias("over_a_day"),
        F.max("recorded_utc").alias("last_recorded_utc"),
    )
    probabilities = {"median_lag": 0.5, "p99_lag": 0.99}
    quantiles = exact_quantiles(lags, group_cols, "lag", probabilities)
    return join_by_key(counts, quantiles, group_cols, "inner", list(probabilities))


def summarize_live_flag_reasons(detections: DataFrame) -> DataFrame:
    """Count each client's detections by the first matching reason they are or aren't live."""
    start = F.col("utc_start")
    stop = F.col("utc_stop")
    reason = (
        F.when(F.col("is_live") == LIVE, "live")
        .when(F.isnull("source_start") | F.isnull("source_stop"), "no_session")
        .when(start.isNull() | stop.isNull(), "no_air_time")
        .when(start >= F.col("source_stop"), "replay")
        .when(stop <= F.col("source_start"), "before_session")
        .when(start <= F.col("source_start"), "starts_too_early")
        .otherwise("runs_too_long")
    )
    return detections.groupBy("client_id", reason.alias("reason")).agg(
        F.count("*").alias("detections"), F.count_distinct("asset_id").alias("assets")
    )
