"""Schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MEASURE = DecimalType(18, 4)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_NAME_MAP_SCHEMA = columns(detection_name=TEXT, audience_name=TEXT, display_name=TEXT)

SOURCE_SCHEMAS = {
    "hits": columns(
        hit_id=ID,
        asset_id=ID,
        media_id=ID,
        visible=BooleanType(),
        local_start=TIME,
        local_stop=TIME,
        utc_start=TIME,
        utc_stop=TIME,
        recorded_utc=TIME,
    ),
    "source_assets": columns(asset_id=ID, params_id=ID, last_changed_utc=TIME),
    "hit_params": columns(params_id=ID, client_id=ID),
    "metadata_fields": columns(field_id=ID, field_name=TEXT),
    "metadata_values": columns(asset_id=ID, field_id=ID, input_value=TEXT),
    "media_sources": columns(media_id=ID, market_id=ID, country=TEXT, media=TEXT),
    "markets": columns(market_id=ID, market=TEXT, region_id=ID, region=TEXT),
    "country_map": _NAME_MAP_SCHEMA,
    "channel_map": _NAME_MAP_SCHEMA,
    "audience_minutes": columns(
        territory=TEXT,
        channel=TEXT,
        event_minute=TIME,
        average_audience=MEASURE,
        tv_rating=MEASURE,
        share=MEASURE,
        event_date=DateType(),
    ),
    "label_bridges": columns(bridge=TEXT, flag_link=TEXT, report_label=TEXT),
    "rating_files": columns(file_path=TEXT, modified_utc=TIME, content=BinaryType()),
}

# Source tables read by a load. Raw rating files only feed it indirectly, via the audience table.
LOAD_SOURCES = tuple(name for name in SOURCE_SCHEMAS if name != "rating_files")
