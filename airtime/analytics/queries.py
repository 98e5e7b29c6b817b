"""Query entry points that run each analysis on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.analytics import (
    assets,
    channels,
    footage,
    ratings,
    schedule,
    sketches,
    viewing,
)
from airtime.operators.airings import blocks_with_coverage, distinct_airings
from airtime.operators.detections import extract_hits
from airtime.operators.minutes import candidate_minutes_for_channels, exact_candidates
from airtime.operators.overlaps import SHARED_RULE
from airtime.plans.derived import (
    derive_detections,
    derive_exact_minute_fact,
    derive_minute_fact,
    saved_assets_of,
)
from airtime.scratch import create_scratch_store
from airtime.sources.catalog import Sources


def report_by_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Report hours and audience weighted by aired seconds, alongside whole-minute totals."""
    return viewing.build_seconds_weighted_report(
        derive_exact_minute_fact(Sources.in_folder(spark, folder))
    )


def daily_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily airtime and viewer hours per client and channel, with running totals."""
    return viewing.compute_daily_trend(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each client's airtime and audience to channel, market, region and global levels."""
    return viewing.build_geographic_rollup(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def top_events_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most watched events per client and market."""
    return viewing.get_top_events(derive_minute_fact(Sources.in_folder(spark, folder)))


def hit_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audience and rating points attributed to each hit."""
    sources = Sources.in_folder(spark, folder)
    detections = derive_detections(sources)
    return viewing.compute_hit_metrics(
        detections,
        SHARED_RULE.resolve(candidate_minutes_for_channels(detections, sources)),
    )


def worldwide_audience_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each client's audience across markets per UTC minute and flag daily peaks."""
    return viewing.compute_global_audience_curve(
        derive_exact_minute_fact(Sources.in_folder(spark, folder))
    )


def daypart_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate airtime and audience by client, channel and the daypart of each minute."""
    return viewing.compute_daypart_totals(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def shared_minute_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's minutes and viewer hours, prorating contested minutes by seconds."""
    sources = Sources.in_folder(spark, folder)
    return viewing.allocate_proportional_credit(
        exact_candidates(derive_detections(sources), sources)
    )


def unrated_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List runs of aired minutes with missing audience data to order from providers."""
    return schedule.find_unrated_runs(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def peak_quarter_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most watched 15 consecutive minutes of coverage per channel and day."""
    return schedule.find_peak_windows(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def sport_switch_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute audience retention when a channel stays on a sport or switches to another."""
    return schedule.compute_sport_transitions(
        derive_minute_fact(Sources.in_folder(spark, folder))
    )


def fill_rating_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate audience values for gaps of up to ten minutes."""
    return ratings.interpolate_gaps(
        Sources.in_folder(spark, folder)["audience_minutes"]
    )


def audience_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find local outliers in the ratings, such as unit errors and meter dropouts."""
    return ratings.find_outliers(Sources.in_folder(spark, folder)["audience_minutes"])


def audience_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's audience with and without footage on air, by hour of day."""
    sources = Sources.in_folder(spark, folder)
    return ratings.compute_hourly_lift(extract_hits(sources), sources)


def asset_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's airtime and its airing, feed and market counts."""
    sources = Sources.in_folder(spark, folder)
    all_assets = saved_assets_of(sources)
    return assets.compute_asset_exposure(
        all_assets, derive_detections(sources, all_assets)
    )


def replay_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay from session start to first airing, by market and sport."""
    return assets.compute_first_airing_delays(
        derive_detections(Sources.in_folder(spark, folder))
    )


def asset_peak_simulcast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's peak number of concurrent feeds."""
    return assets.compute_simulcast_peaks(
        distinct_airings(Sources.in_folder(spark, folder)["hits"])
    )


def coverage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's continuous coverage blocks, counting overlapping airtime once."""
    return blocks_with_coverage(
        distinct_airings(Sources.in_folder(spark, folder)["hits"])
    )


def overlapping_asset_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of assets detected at the same time on the same feed."""
    sources = Sources.in_folder(spark, folder)
    return footage.find_overlapping_pairs(distinct_airings(sources["hits"]), sources)


def shared_footage_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group assets that contain the same footage."""
    sources = Sources.in_folder(spark, folder)
    return footage.build_footage_groups(
        distinct_airings(sources["hits"]), sources["source_assets"]
    )


def channel_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve renamed channels and secondary feeds into alias groups with hit counts."""
    return channels.build_alias_groups(Sources.in_folder(spark, folder))


def approx_distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct aired assets per client, market and day from stored sketches."""
    sketch_table = create_scratch_store(spark).table("asset_sketches")
    sketch_table.replace(
        sketches.build_asset_sketches(extract_hits(Sources.in_folder(spark, folder)))
    )
    return sketches.estimate_distinct_assets(sketch_table.read())


def approx_audience_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and upper quantiles of minute audiences per territory and hour of day."""
    return sketches.estimate_audience_quantiles(
        Sources.in_folder(spark, folder)["audience_minutes"]
    )


def approx_most_aired_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently detected assets in each market, with approximate counts."""
    sources = Sources.in_folder(spark, folder)
    return sketches.find_frequent_assets(sources["hits"], sources["media_sources"])
