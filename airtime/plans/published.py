"""Schemas and partition specs for the seven published tables, plus the store's lookup tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import DateType, DecimalType

from airtime.operators.detections import AIR_TIME_COLUMNS, LOCATION_COLUMNS
from airtime.operators.reports import CONTENT_COLUMNS, REPORT_TABLES, flag_group_columns
from airtime.sources.catalog import Sources
from airtime.sources.schemas import ID, MEASURE, TEXT, TIME, columns
from airtime.sources.store import BY_CLIENT, PartitionSpec, Store, Table, by_day
from airtime.sources.views import ViewDefinition, Views

AUDIENCE, CHANNEL_MAP = "audience", "channel_map"

# Partitioned by client and day, and sorted by time within each partition.
MINUTE_FACT_LAYOUT = PartitionSpec(BY_CLIENT, by_day("event_minute"), ("event_minute",))

# The few detections that start and stop on different days go to an undated partition. Every read
# by day includes it, and a search for split hits needs to scan no other partition.
_FIRST_DAY = by_day("local_start")
_LAST_DAY = by_day("local_stop")
DETECTIONS_LAYOUT = PartitionSpec(
    BY_CLIENT, f"CASE WHEN {_FIRST_DAY} = {_LAST_DAY} THEN {_FIRST_DAY} END"
)

_LAYOUTS = {"minute_fact": MINUTE_FACT_LAYOUT, "detections": DETECTIONS_LAYOUT}

_CONTENT_FIELDS = {
    **dict.fromkeys((*CONTENT_COLUMNS, "medal_ceremony"), TEXT),
    **dict.fromkeys(("source_start", "source_stop"), TIME),
}
_AIRING_FIELDS = {
    **dict.fromkeys((*LOCATION_COLUMNS, "channel"), TEXT),
    **dict.fromkeys(AIR_TIME_COLUMNS, TIME),
    **_CONTENT_FIELDS,
    **dict.fromkeys(("is_prime", "is_live"), TEXT),
}
_RATING_FIELDS = dict.fromkeys(("average_audience", "tv_rating", "share"), MEASURE)
_MINUTE_FIELDS = {
    "event_minute": TIME,
    "detection_seconds": ID,
    **_RATING_FIELDS,
    "event_date": DateType(),
}
_AUDIT_FIELDS = {"created_at": TIME, "modified_at": TIME}
_METRIC_FIELDS = {
    "broadcast_hours": DecimalType(18, 2),
    "audience_avg": DecimalType(18, 2),
    "audience_max": MEASURE,
    "viewer_hours": DecimalType(28, 2),
    "hours_with_audience": DecimalType(18, 2),
    "share_avg": DecimalType(18, 2),
}

PUBLISHED_SCHEMAS = {
    "assets": columns(
        asset_id=ID,
        client_id=ID,
        params_id=ID,
        **_CONTENT_FIELDS,
        last_changed_utc=TIME,
        created_at=TIME,
    ),
    "detections": columns(
        hit_id=ID,
        client_id=ID,
        asset_id=ID,
        media_id=ID,
        **_AIRING_FIELDS,
        **_AUDIT_FIELDS,
    ),
    "minute_fact": columns(
        client_id=ID, hit_id=ID, asset_id=ID, **_AIRING_FIELDS, **_MINUTE_FIELDS
    ),
    **{
        name: columns(
            client_id=ID,
            **dict.fromkeys(flag_group_columns(level)[1:], TEXT),
            **_METRIC_FIELDS,
        )
        for level, name in enumerate(REPORT_TABLES)
    },
}
PUBLISHED_TABLES = tuple(PUBLISHED_SCHEMAS)


def client_table(store: Store, name: str, anew: bool = False) -> Table:
    """Return a client-partitioned table. An existing one keeps its layout unless ``anew`` is set."""
    existing = store.table(name)
    if existing.exists() and existing.layout.slice_by == BY_CLIENT and not anew:
        return existing
    return store.table(name, _LAYOUTS.get(name, BY_CLIENT))


def with_store_lookups(sources: Sources, store: Store) -> Sources:
    """Override the sources with the store's merged ratings and repaired channel map, if present."""
    for source_name, table_name in (
        ("audience_minutes", AUDIENCE),
        ("channel_map", CHANNEL_MAP),
    ):
        if (lookup_table := store.table(table_name)).exists():
            sources = sources.replacing(**{source_name: lookup_table.read()})
    return sources


def register_views(store: Store, prefix: str = "") -> Views:
    """Register the seven tables as session SQL views, queryable even before the first load.

    An extra view, ``dated_minutes``, adds ``air_date`` to the minute fact. Filters on that column
    and on any view's ``client_id`` enable partition pruning.
    """
    views = {
        name: ViewDefinition(name, schema) for name, schema in PUBLISHED_SCHEMAS.items()
    }
    dated_view = replace(
        views["minute_fact"], added={"air_date": MINUTE_FACT_LAYOUT.day_by}
    )
    return Views(store, views | {"dated_minutes": dated_view}, prefix)
