"""Reconciliation of hit and minute counts from the source tables through to the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.names import fold, normalize_columns
from airtime.operators.joins import union_by_name
from airtime.operators.midnight import HIT_KEY, split_into_day_segments, drop_superseded
from airtime.operators.minutes import (
    minute_range,
    standalone_candidates,
    with_epoch_seconds,
    without_repeats,
)
from airtime.operators.overlaps import SHARED_RULE, on_boundary
from airtime.operators.reports import BRIDGES, union_levels, with_label_count
from airtime.operators.sizing import prepare_lookup, broadcast_if_tiny
from airtime.plans.derived import derive_assets, derive_detections
from airtime.sources.catalog import Sources

# Possible outcomes for a hit, in pipeline stage order.
HIT_OUTCOMES = (
    "hidden",
    "no_client",
    "no_geography",
    "no_metadata",
    "no_minutes",
    "displaced",
    "no_label",
    "reported",
)

# Normalized report label for the total across all values of a flag.
TOTAL_LABEL = "all"


def count_hit_outcomes(sources: Sources) -> DataFrame:
    """Count hit rows by owning client and the pipeline stage at which they drop out.

    The first four outcomes are determined per row. For later stages, all rows with the same hit
    ID are assigned the furthest stage reached by any of that hit's minutes.
    """
    assets = derive_assets(sources)
    detections = drop_superseded(derive_detections(sources, assets))
    first_minute, last_minute = minute_range()
    segments = with_epoch_seconds(split_into_day_segments(detections)).filter(
        first_minute <= last_minute
    )
    minute_fact = SHARED_RULE.resolve(
        standalone_candidates(detections, without_repeats(sources))
    )
    label_stage = F.when(F.col("label_count") > 0, _stage("reported")).otherwise(
        _stage("no_label")
    )
    stage_dfs = [
        _classify_entry_stages(sources, assets),
        segments.select(*HIT_KEY, _stage("displaced").alias("stage")),
        with_label_count(minute_fact, sources["label_bridges"]).select(
            *HIT_KEY, label_stage.alias("stage")
        ),
    ]
    return (
        union_by_name(stage_dfs)
        .groupBy(*HIT_KEY, F.least("stage", _stage("no_minutes")))
        .agg(F.max("stage").alias("stage"), F.count("is_hit").alias("hits"))
        .groupBy("client_id", F.get(F.lit(list(HIT_OUTCOMES)), "stage").alias("fate"))
        .agg(F.sum("hits").alias("hits"))
    )


def _stage(outcome: str) -> Column:
    return F.lit(HIT_OUTCOMES.index(outcome))


def _classify_entry_stages(sources: Sources, assets: DataFrame) -> DataFrame:
    """Assign each hit row its stage before minute expansion. Only detections keep ``hit_id``."""
    stage = (
        F.when(~F.col("visible").eqNullSafe(True), _stage("hidden"))
        .when(F.isnull("client_id"), _stage("no_client"))
        .when(F.isnull("region_id"), _stage("no_geography"))
        .when(F.isnull("described"), _stage("no_metadata"))
        .otherwise(_stage("no_minutes"))
    )
    assets_with_metadata = assets.select("asset_id", F.lit(True).alias("described"))
    all_assets = sources["source_assets"].join(assets_with_metadata, "asset_id", "left")
    asset_lookup = prepare_lookup(all_assets, "known-assets")
    return (
        sources["hits"]
        .join(asset_lookup, "asset_id", "left")
        .join(broadcast_if_tiny(sources["hit_params"]), "params_id", "left")
        .join(sources["media_sources"], "media_id", "left")
        .join(broadcast_if_tiny(sources["markets"]), "market_id", "left")
        .select(
            "client_id",
            F.when(stage == _stage("no_minutes"), F.col("hit_id")).alias("hit_id"),
            stage.alias("stage"),
            F.lit(True).alias("is_hit"),
        )
    )


def claim_outcomes(candidates: DataFrame) -> DataFrame:
    """Count each client's claimed minutes by winning client (null if there is no winner)."""
    seconds = F.col("detection_seconds")
    max_per_client = candidates.groupBy(
        "event_minute", *normalize_columns("market", "channel"), "client_id"
    ).agg(
        F.max(seconds).alias("strongest"),
        F.max(F.when(~on_boundary(), seconds)).alias("claimed"),
    )
    # If a client's longest detection is a boundary row and that row wins, the minute is dropped.
    drops_minute = ~F.col("strongest").eqNullSafe(F.col("claimed"))
    slot_window = Window.partitionBy("event_minute", "market", "channel")
    rank_window = slot_window.orderBy(F.desc("strongest"), drops_minute, "client_id")
    winner = F.first(F.when(~drops_minute, F.col("client_id"))).over(rank_window)
    return (
        max_per_client.withColumn("winner_client_id", winner)
        .dropna(subset="claimed")
        .groupBy("client_id", "winner_client_id")
        .agg(F.count("*").alias("minutes"), F.sum("claimed").alias("claimed_seconds"))
    )


def total_bridges(bridges: DataFrame) -> DataFrame:
    """Return the bridge rows that map to the total label."""
    return bridges.filter(fold("report_label") == TOTAL_LABEL)


def reconcile_report_totals(
    totals: DataFrame, reports: Sequence[DataFrame], bridges: DataFrame
) -> DataFrame:
    """Reconcile each report level's grand total rows against the minute fact table, per client.

    ``totals`` holds the flag totals of the minute fact table. Unlabelled minutes explain part of
    any difference; the remainder, ``drift_minutes``, comes from rounding each row's hours.
    """
    minutes = F.col("minutes")
    label_count = F.col("label_count")
    fact_totals = (
        with_label_count(totals, total_bridges(bridges))
        .groupBy("client_id")
        .agg(
            F.sum(minutes).alias("fact_minutes"),
            F.sum(minutes * label_count).alias("labelled_minutes"),
            F.sum(F.when(label_count == 0, minutes).otherwise(0)).alias(
                "unlabelled_minutes"
            ),
        )
        .withColumn("report_level", F.explode(F.lit(list(range(len(reports))))))
    )
    report_totals = (
        union_levels(reports)
        .filter(F.least(*(fold(flag).eqNullSafe(TOTAL_LABEL) for flag in BRIDGES)))
        .groupBy("client_id", "report_level")
        .agg(F.count("*").alias("report_rows"), F.sum("broadcast_hours").alias("hours"))
    )
    hours = F.zeroifnull("hours")
    return fact_totals.join(
        report_totals, ["client_id", "report_level"], "left"
    ).select(
        "client_id",
        "report_level",
        F.zeroifnull("report_rows").alias("report_rows"),
        hours.cast("decimal(18,2)").alias("reported_hours"),
        "fact_minutes",
        "labelled_minutes",
        "unlabelled_minutes",
        (hours * 60 - F.col("labelled_minutes"))
        .cast("decimal(18,2)")
        .alias("drift_minutes"),
    )
