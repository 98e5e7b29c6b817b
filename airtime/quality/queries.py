"""Data quality checks as ready-to-run queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.detections import extract_hits
from airtime.operators.ratings import (
    accepted_ratings,
    parse_rating_lines,
    parse_ratings,
)
from airtime.operators.reports import (
    LEVELS,
    flag_totals,
    report_from_totals,
    roll_up_totals,
)
from airtime.plans.derived import (
    derive_candidates,
    derive_detections,
    derive_minute_fact,
)
from airtime.quality import accounting, deliveries, hits, lookups, profiles
from airtime.scratch import materialize, new_scratch_path, create_scratch_store
from airtime.sources.catalog import Sources
from airtime.sources.files import TEXT_FOLDER, UnpackedFolder, filter_files_in_folder


def validate_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and count hits with broken references, invalid timestamps or duplicates."""
    quarantine = create_scratch_store(spark).table("rejected_hits")
    return hits.quarantine_hits(Sources.in_folder(spark, folder), quarantine)


def audit_feed_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each feed's most common UTC offset per day and count the hits that deviate from it."""
    return hits.profile_feed_utc_offsets(Sources.in_folder(spark, folder)["hits"])


def hit_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag between hits airing and being recorded, per market and day."""
    sources = Sources.in_folder(spark, folder)
    return hits.compute_arrival_lags(sources["hits"], sources["media_sources"])


def audit_live_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Count each client's detections by live flag reason, such as replay or missing timestamps."""
    return hits.summarize_live_flag_reasons(
        derive_detections(Sources.in_folder(spark, folder))
    )


def unmapped_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find market and channel names that lack the mappings needed for reports or ratings."""
    sources = Sources.in_folder(spark, folder)
    return lookups.find_mapping_problems(extract_hits(sources), sources)


def suggest_channel_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest channel map entries for unmapped feed names."""
    sources = Sources.in_folder(spark, folder)
    return lookups.mapping_suggestions(sources["media_sources"], sources["channel_map"])


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the mapping, bridge and ratings tables."""
    return lookups.find_duplicate_keys(Sources.in_folder(spark, folder))


def audit_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ratings coverage, missing measures and invalid values per channel and day."""
    return profiles.profile_audience(
        Sources.in_folder(spark, folder)["audience_minutes"]
    )


def audit_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Count each client's assets with missing, blank or conflicting values per required field."""
    return profiles.profile_metadata(Sources.in_folder(spark, folder))


def preview_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings that the delivered text files would insert, leave unchanged or update."""
    sources = Sources.in_folder(spark, folder)
    lines = parse_rating_lines(
        filter_files_in_folder(sources["rating_files"], TEXT_FOLDER, "txt")
    )
    ratings = materialize(parse_ratings(lines), "ratings")
    return profiles.preview_delivery_merge(
        accepted_ratings(ratings), sources["audience_minutes"]
    )


def inventory_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the file store recursively and count files, bytes and duplicates per folder."""
    files = Sources.in_folder(spark, folder)["rating_files"]
    prefixed_files = files.withColumn(
        "file_path", F.concat(F.lit("store/"), "file_path")
    )
    unpacked = UnpackedFolder(prefixed_files, "store", new_scratch_path(spark, "files"))
    listing = unpacked.with_table_paths(
        deliveries.list_files_with_digests(spark, unpacked.path)
    )
    return deliveries.summarize_folders(listing).filter(F.col("depth") > 0)


def detect_delivery_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the date and time formats of each delivered text file."""
    files = filter_files_in_folder(
        Sources.in_folder(spark, folder)["rating_files"], TEXT_FOLDER, "txt"
    )
    return deliveries.infer_datetime_formats(parse_rating_lines(files))


def hit_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each client's hits that drop out at each pipeline stage or reach a report."""
    return accounting.count_hit_outcomes(Sources.in_folder(spark, folder))


def overlap_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count claimed minutes each client keeps, or loses to another client or the boundary rule."""
    return accounting.claim_outcomes(
        derive_candidates(Sources.in_folder(spark, folder))
    )


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each report level with the minute fact, showing unlabelled minutes and rounding."""
    sources = Sources.in_folder(spark, folder)
    bridges = accounting.total_bridges(sources["label_bridges"])
    totals = materialize(flag_totals(derive_minute_fact(sources), LEVELS[-1]), "totals")
    reports = [
        report_from_totals(roll_up_totals(totals, level), bridges, level)
        for level in LEVELS
    ]
    return accounting.reconcile_report_totals(totals, reports, bridges)
