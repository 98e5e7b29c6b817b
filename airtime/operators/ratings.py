"""Parse raw ratings text into typed audience rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.functions.clock import date_of
from airtime.functions.formats import ISO_DATE, ISO_MINUTE
from airtime.functions.names import fold
from airtime.functions.parsing import (
    compose_timestamp,
    parse_as,
    parse_date,
    parse_rounded,
)
from airtime.operators.sizing import repartition_if_small
from airtime.sources.quoted_text import numbered_lines, split_fields
from airtime.sources.schemas import MEASURE, SOURCE_SCHEMAS
from airtime.sources.workbooks import RATING_FIELDS

AUDIENCE_COLUMNS = SOURCE_SCHEMAS["audience_minutes"].names
RATING_KEY = ["event_minute", "rated_territory", "rated_channel"]
RATING_VALUES = ("average_audience", "tv_rating", "share", "event_date")
LINEAGE_COLUMNS = ("modified_utc", "file_path", "line_no")


def parse_rating_lines(files: DataFrame) -> DataFrame:
    """Parse each ratings file line into lineage columns and either eight fields or ``bad_line``."""
    return split_fields(repartition_if_small(numbered_lines(files)), RATING_FIELDS)


def sheet_rows_as_lines(df: DataFrame) -> DataFrame:
    """Convert workbook rows to the output schema of :func:`parse_rating_lines`."""
    lines = df.withColumnRenamed("sheet_row", "line_no")
    return lines.withColumn("bad_line", F.lit(None).cast("string"))


def convert_types(
    df: DataFrame,
    schema: StructType,
    source_columns: Mapping[str, str] | None = None,
    allow_truncation: bool = True,
) -> DataFrame:
    """Parse string columns into the fields of ``schema``, counting failures in ``failed_cells``.

    ``source_columns`` maps a target column to its source column where the names differ.
    Unparseable values become null; no rows are dropped.
    """
    raw_cols = {
        name: F.col((source_columns or {}).get(name, name)) for name in schema.names
    }
    typed_cols = {
        field.name: parse_as(raw_cols[field.name], field.dataType, allow_truncation)
        for field in schema
    }

    def count_non_null(columns) -> Column:
        return sum(column.isNotNull().cast("int") for column in columns)

    converted = df.withColumns(
        {**typed_cols, "failed_cells": count_non_null(raw_cols.values())}
    )
    return converted.withColumn(
        "failed_cells", F.col("failed_cells") - count_non_null(map(F.col, typed_cols))
    )


def parse_ratings(
    lines: DataFrame, date_fmt: str = ISO_DATE, time_fmt: str = ISO_MINUTE
) -> DataFrame:
    """Parse each line into lineage columns and either audience values or a ``reject_reason``.

    A line is rejected if it has no valid key, which requires the date and time to match the
    given formats exactly. Non-numeric measures become null without rejecting the line.
    Materialize the result before filtering it: predicate pushdown would repeat the parsing.
    """
    minute = compose_timestamp("date_text", "time_text", date_fmt, time_fmt)
    timestamped = lines.withColumn("event_minute", minute)
    is_minute_null = F.isnull("event_minute")
    has_names = (F.trim("territory") != "") & (F.trim("channel") != "")
    reason = (
        F.when(F.col("bad_line").isNotNull(), "malformed")
        .when(~has_names.eqNullSafe(True), "no_name")
        .when(is_minute_null & parse_date("date_text", date_fmt).isNull(), "bad_date")
        .when(is_minute_null, "bad_time")
    )
    values = {
        "territory": F.col("territory"),
        "channel": F.col("channel"),
        "event_minute": F.col("event_minute"),
        "average_audience": parse_rounded("audience_text", MEASURE),
        "tv_rating": parse_rounded("rating_text", MEASURE),
        "share": parse_rounded("share_text", MEASURE),
        "event_date": date_of("event_minute"),
    }
    is_accepted = F.col("reject_reason").isNull()
    return timestamped.withColumn("reject_reason", reason).select(
        *LINEAGE_COLUMNS,
        "reject_reason",
        *(F.when(is_accepted, value).alias(name) for name, value in values.items()),
    )


def accepted_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_ratings`, with their lineage columns."""
    return ratings.filter(F.col("reject_reason").isNull()).select(
        *AUDIENCE_COLUMNS, *LINEAGE_COLUMNS
    )


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Return the file, line number and reason for each row rejected by :func:`parse_ratings`."""
    rejected = ratings.filter(F.col("reject_reason").isNotNull())
    return rejected.select("file_path", "line_no", "reject_reason")


def rating_key() -> list[Column]:
    """Return a rating's natural key: its minute and normalized territory and channel."""
    return [F.col("event_minute"), fold("territory"), fold("channel")]


def with_rating_join_keys(df: DataFrame, territory_col: str) -> DataFrame:
    """Add the ratings join keys: normalized ``territory_col`` and ``channel``."""
    return df.withColumns(
        {"rated_territory": fold(territory_col), "rated_channel": fold("channel")}
    )


def keyed_ratings(audience: DataFrame) -> DataFrame:
    """Return audience rows keyed by ``RATING_KEY``."""
    return with_rating_join_keys(audience, "territory").select(
        *RATING_KEY, *RATING_VALUES
    )


def newest_first() -> list[Column]:
    """Return the sort order for deduplicating ratings: latest file first, then its last line."""
    return [F.desc(name) for name in LINEAGE_COLUMNS]
