"""The batch jobs as ready-to-run queries over a folder of source tables.

Each query takes ``(spark, folder)``. Queries that publish tables write to a new scratch store and
return the results read back from it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from airtime.functions.clock import timestamp
from airtime.operators import minutes, rated_spans
from airtime.operators.assets import approved_only
from airtime.operators.detections import extract_hits
from airtime.operators.joins import union_by_name
from airtime.operators.overlaps import BY_COUNTRY_RULE, PER_CLIENT_RULE
from airtime.operators.ratings import RATING_VALUES, parse_rating_lines
from airtime.operators.reports import REPORT_TABLES, build_report, union_levels
from airtime.plans import load, stale_reports
from airtime.plans.air_dates import reload_air_dates
from airtime.plans.derived import (
    derive_assets,
    derive_detections,
    derive_exact_minute_fact,
    derive_minute_fact_in_ranges,
    derive_minute_fact,
    derive_time_range_count,
)
from airtime.plans.overview import CLIENT_OVERVIEW_SQL
from airtime.plans.published import client_table, register_views
from airtime.quality.lookups import mapping_suggestions
from airtime.scratch import new_scratch_path, create_scratch_store
from airtime.sources.catalog import Sources
from airtime.sources.files import (
    TEXT_FOLDER,
    WORKBOOK_FOLDER,
    UnpackedFolder,
    filter_files_in_folder,
)
from airtime.sources.schemas import ID, columns
from airtime.sources.store import Store
from airtime.sources.workbooks import (
    decode_workbooks,
    get_workbook_rows,
    get_workbook_statuses,
)

# The display channels that the standard load reports on.
REPORT_CHANNELS = ("Aurvel One", "Tessomar Sport")

CONCURRENT_LOADS = 3

# Jobs that update a populated store seed it with the hits recorded before this time.
LAST_LOAD = datetime(2024, 3, 7)

# Cutoff times for replaying the nightly load. The last run ingests all remaining data.
NIGHTLY_CUT_OFFS = (LAST_LOAD, datetime(2024, 3, 8), None)

BACKFILLED_DATES = (date(2024, 3, 6), date(2024, 3, 8))


def _new_load(spark: SparkSession, folder: str, **options) -> load.Load:
    return load.Load(
        Sources.in_folder(spark, folder), create_scratch_store(spark), **options
    )


def _late_hits(sources: Sources) -> DataFrame:
    return sources["hits"].filter(F.col("recorded_utc") >= timestamp(LAST_LOAD))


def _reload_busiest_client(sources: Sources, store: Store) -> list[int]:
    client_ids = load.find_busiest_client(sources)
    load.Load(sources, store, client_ids).run(REPORT_CHANNELS)
    return client_ids


def _unpack_folder(spark: SparkSession, folder: str, subfolder: str) -> UnpackedFolder:
    files_df = Sources.in_folder(spark, folder)["rating_files"]
    return UnpackedFolder(files_df, subfolder, new_scratch_path(spark, "files"))


def _read_delivered_lines(sources: Sources) -> DataFrame:
    return parse_rating_lines(
        filter_files_in_folder(sources["rating_files"], TEXT_FOLDER, "txt")
    )


def _build_single_report(spark: SparkSession, folder: str, level: int) -> DataFrame:
    job = _new_load(spark, folder)
    return job.reports(derive_minute_fact(job.sources), channels=None, levels=[level])[
        0
    ]


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all seven tables for all clients and return a per-client load summary."""
    job = _new_load(spark, folder)
    job.run(REPORT_CHANNELS)
    return load.summarize_load(job.sources, job.store)


def load_one_client(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the median-sized client into an empty store and return its four reports."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    load.Load(sources, store, load.find_median_client(sources)).run(REPORT_CHANNELS)
    return union_levels([store.read(name) for name in REPORT_TABLES])


def concurrent_client_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load groups of clients concurrently and return the load summary."""
    sources = Sources.in_folder(spark, folder)
    store = create_scratch_store(spark)
    client_ids = load.list_client_ids(sources)
    client_groups = [
        client_ids[offset::CONCURRENT_LOADS] for offset in range(CONCURRENT_LOADS)
    ]
    load.load_concurrently(sources, store, REPORT_CHANNELS, client_groups)
    return load.summarize_load(sources, store)


def load_clients_in_turn(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clients sequentially in ascending ID order and return the minute fact."""
    sources = Sources.in_folder(spark, folder)
    fact_df = load.load_sequentially(
        sources, create_scratch_store(spark), load.list_client_ids(sources)
    )
    return fact_df.select(*minutes.WINNER_COLUMNS)


def extract_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every client's visible hits with their owner, feed, market and region."""
    return _new_load(spark, folder).stage_extracted()


def load_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot key/value metadata into one wide row per asset."""
    return _new_load(spark, folder).assets()


def enrich_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich extracted hits with asset content and medal, prime and live coverage labels."""
    job = _new_load(spark, folder)
    return job.detections(derive_assets(job.sources))


def split_at_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two segments of each detection that ends on the next local day."""
    job = _new_load(spark, folder)
    return job.stage_segments(derive_detections(job.sources))


def stage_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per detection and aired minute, before overlaps are resolved."""
    job = _new_load(spark, folder)
    return job.stage_minutes(derive_detections(job.sources))


def build_minute_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winning detection per market, channel and local minute, with its audience."""
    job = _new_load(spark, folder)
    return job.minute_fact(derive_detections(job.sources))


def minute_fact_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Build the minute fact with overlaps resolved per client, so no client displaces another."""
    job = _new_load(spark, folder, overlaps=PER_CLIENT_RULE)
    return job.minute_fact(derive_detections(job.sources)).select(
        *minutes.WINNER_COLUMNS
    )


def minute_fact_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the minute fact from exact overlap seconds, over any number of days."""
    return derive_exact_minute_fact(Sources.in_folder(spark, folder))


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build all four report levels for the standard channels."""
    job = _new_load(spark, folder)
    fact_df = derive_minute_fact(job.sources, REPORT_CHANNELS)
    return union_levels(job.reports(fact_df, REPORT_CHANNELS))


def report_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hours aired and audience by client, market, channel and labels."""
    return _build_single_report(spark, folder, 0)


def report_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel report broken down by sport."""
    return _build_single_report(spark, folder, 1)


def report_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel report broken down by sport and discipline."""
    return _build_single_report(spark, folder, 2)


def report_event(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel report broken down by individual event."""
    return _build_single_report(spark, folder, 3)


def report_approved_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sport report, filtering to approved assets before overlaps are resolved."""
    sources = approved_only(Sources.in_folder(spark, folder))
    return build_report(derive_minute_fact(sources), sources["label_bridges"], level=1)


def minutes_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Join aired minutes to ratings on monitored names, with no mapping, split or overlap rule."""
    sources = Sources.in_folder(spark, folder)
    minutes_df = minutes.unmapped_minutes(
        derive_detections(sources), sources["audience_minutes"]
    )
    minute_columns = ("market", "channel", "event_minute", "detection_seconds")
    return minutes_df.select(*minutes.HIT_IDS, *minute_columns, *RATING_VALUES)


def audience_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each detection to every rating for its country and channel within its time span."""
    sources = Sources.in_folder(spark, folder)
    return rated_spans.join_ratings_in_span(
        derive_detections(sources), sources["audience_minutes"]
    )


def resolve_overlaps_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one detection per country, channel and rated minute, plus all unrated detections."""
    job = _new_load(spark, folder)
    return job.country_minutes(derive_detections(job.sources))


def minutes_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Build a minute fact by country from rated minutes, or clock minutes for unrated hits."""
    sources = Sources.in_folder(spark, folder)
    audience_df = minutes.without_repeats(sources)["audience_minutes"]
    return BY_COUNTRY_RULE.resolve(
        rated_spans.fallback_candidates(derive_detections(sources), audience_df)
    )


def country_from_market(spark: SparkSession, folder: str) -> DataFrame:
    """Count the detections that match ratings when joined on country versus market name."""
    sources = Sources.in_folder(spark, folder)
    return rated_spans.compare_market_as_country_matches(
        extract_hits(sources), sources["audience_minutes"]
    )


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each workbook in the file store against the expected sheet and header."""
    files_df = _unpack_folder(spark, folder, WORKBOOK_FOLDER).scan("xlsx")
    return get_workbook_statuses(decode_workbooks(files_df))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all valid workbooks as eight string columns."""
    files_df = _unpack_folder(spark, folder, WORKBOOK_FOLDER).scan("xlsx")
    return get_workbook_rows(decode_workbooks(files_df)).drop("modified_utc")


def read_rating_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the ratings text files into eight string columns, or mark it malformed."""
    return parse_rating_lines(
        _unpack_folder(spark, folder, TEXT_FOLDER).scan("txt")
    ).drop("modified_utc")
