"""Helpers for building small source tables in tests. All names and values are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime.sources.schemas import SOURCE_SCHEMAS


def at(time_str: str | None) -> datetime | None:
    """Parse a time of day as a timestamp on 2024-01-10; each leading ``+`` adds one day."""
    if time_str is None:
        return None
    day_offset = timedelta(days=time_str.count("+"))
    return datetime.fromisoformat(f"2024-01-10 {time_str.lstrip('+')}") + day_offset


def make_hit(
    hit_id, asset_id, start, stop, feed=1, visible=True, recorded=None
) -> tuple:
    """Build a ``hits`` row for a feed whose local time is UTC."""
    return (
        hit_id,
        asset_id,
        feed,
        visible,
        at(start),
        at(stop),
        at(start),
        at(stop),
        at(recorded),
    )


def make_rating(minute: str, audience, territory="GB", channel="ONE") -> tuple:
    """Build an ``audience_minutes`` row, deriving the rating and share from the audience."""
    value = Decimal(str(audience))
    return (
        territory,
        channel,
        at(minute),
        value,
        value / 100,
        value / 10,
        at(minute).date(),
    )


def make_delivery(name: str, modified_at: str, minute: str, audience: int) -> tuple:
    """Build a ``rating_files`` row containing one rating for the mapped feed."""
    day = at("00:00") + timedelta(days=minute.count("+"))
    line = f'"1","GB","ONE","{day:%Y-%m-%d}","{minute.lstrip("+")}","{audience}","1","10"\n'
    return f"output/{name}.txt", at(modified_at), line.encode()


FIELD_NAMES = (
    "sports",
    "disciplines",
    "events",
    "medal_ceremony",
    "source_start",
    "source_stop",
    "approval_status",
    "title",
)


def make_metadata_rows(asset_id: int, **fields: str | None) -> list[tuple]:
    """Build ``metadata_values`` rows for one asset from values keyed by field name."""
    return [
        (asset_id, FIELD_NAMES.index(name), value) for name, value in fields.items()
    ]


# Client 1 owns assets 10-13, client 2 owns asset 20 and client 3 owns asset 30. Feed 1 is mapped
# and rated; feeds 2 and 3 are missing from the channel map.
BASE_TABLES = {
    "hit_params": [(1, 1), (2, 2), (3, 3), (4, None)],
    "source_assets": [
        (asset_id, asset_id // 10, at("00:00"))
        for asset_id in (10, 11, 12, 13, 20, 30, 40)
    ],
    "metadata_fields": list(enumerate(FIELD_NAMES)),
    "metadata_values": [
        *make_metadata_rows(
            10,
            sports="Aquatics",
            disciplines="Pool",
            events="100m",
            medal_ceremony="yes",
        ),
        *make_metadata_rows(
            10, source_start="2024-01-10 19:00:00", source_stop="2024-01-10 20:05:00"
        ),
        *make_metadata_rows(
            11,
            sports="Aquatics",
            disciplines="Pool",
            events="200m",
            medal_ceremony="no",
        ),
        *make_metadata_rows(
            11, source_start="2024-01-10 01:00:00", source_stop="2024-01-10 02:00:00"
        ),
        *make_metadata_rows(12, sports="Rowing"),
        *make_metadata_rows(20, sports="Judo", medal_ceremony="no"),
        *make_metadata_rows(30, sports="Golf", medal_ceremony="no"),
    ],
    "media_sources": [(1, 1, "GB", "One"), (2, 1, "GB", "Two"), (3, 1, "GB", "Three")],
    "markets": [(1, "Britain", 1, "Europe")],
    "country_map": [("Britain", "GB", "Great Britain")],
    "channel_map": [("One", "ONE", "Channel One")],
    "label_bridges": [
        (bridge, flag, flag)
        for bridge, flags in (
            ("prime", ("Prime", "Non-Prime")),
            ("live", ("LIVE", "OTHER")),
            ("medal", ("Medal", "Non-Medal")),
        )
        for flag in flags
    ],
}


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to the folder as Parquet; omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
