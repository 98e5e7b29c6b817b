"""Dictionary encoding of detection and minute rows to reduce shuffle size.

These rows consist mostly of repeated strings and of timestamps at a round offset from another
timestamp in the row. Shuffle compression sees only a few dozen rows at a time, so it misses most
of this redundancy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.detections import LOCATION_COLUMNS
from airtime.operators.distances import encode_time_offsets, decode_time_offsets
from airtime.operators.reports import CONTENT_COLUMNS
from airtime.scratch import materialize
from airtime.sources.sizes import MEGABYTE

# Maps each code column to the string columns it replaces.
_COLUMN_GROUPS = {
    "_place": (*LOCATION_COLUMNS, "channel"),
    "_series": ("rated_territory", "rated_channel"),
    "_content": (*CONTENT_COLUMNS, "medal_ceremony"),
}

# Maps each offset-encoded timestamp column to its base column.
_OFFSET_BASE_COLUMNS = {
    "utc_start": "local_start",
    "utc_stop": "local_stop",
    "source_stop": "source_start",
}

# Broadcast limits per dictionary. Only the column groups that exceed them are left unencoded.
_MOST_ENTRIES = 1_000_000
_MOST_TEXT_BYTES = 32 * MEGABYTE


class CodeBook:
    """Maps each distinct combination of strings to an integer, preserving spelling and nulls."""

    def __init__(self, rows: DataFrame):
        present_columns = {
            code: [name for name in _COLUMN_GROUPS[code] if name in rows.columns]
            for code in _COLUMN_GROUPS
        }
        groups = {code: columns for code, columns in present_columns.items() if columns}
        value_arrays = [F.array(*columns) for columns in groups.values()]
        distinct_values = rows.select(
            F.posexplode(F.array(*value_arrays)).alias("part", "texts")
        ).distinct()
        entries = materialize(
            distinct_values.withColumn("code", F.monotonically_increasing_id()), "codes"
        )
        text_bytes = F.sum(F.octet_length(F.concat_ws("", "texts")))
        exceeds_limit = (F.count("*") > _MOST_ENTRIES) | (text_bytes > _MOST_TEXT_BYTES)
        too_large = dict(entries.groupBy("part").agg(exceeds_limit).collect())
        self._entries = {
            code: F.broadcast(entries.filter(F.col("part") == group_index).drop("part"))
            for group_index, code in enumerate(groups)
            if not too_large.get(group_index)
        }
        self._groups = {code: groups[code] for code in self._entries}

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode strings and timestamps. Rows with values not in the codebook may be dropped."""
        for code, columns in self._groups.items():
            if {*columns} <= {*rows.columns}:
                entries = self._entries[code].toDF("_texts", code)
                rows = rows.join(entries, F.array(*columns) == F.col("_texts")).drop(
                    "_texts", *columns
                )
        return encode_time_offsets(rows, _OFFSET_BASE_COLUMNS)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Reverse :meth:`encode`. Column order is not preserved."""
        for code, columns in self._groups.items():
            decoded_columns = {
                name: F.get("_texts", index) for index, name in enumerate(columns)
            }
            joined = rows.join(self._entries[code].toDF("_texts", code), code, "left")
            rows = joined.withColumns(decoded_columns).drop("_texts", code)
        return decode_time_offsets(rows, _OFFSET_BASE_COLUMNS)


def shuffled_narrow(
    rows: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode the rows, ``shuffle`` them by ID or local time, and decode. Reads the input twice."""
    codebook = CodeBook(rows)
    return codebook.decode(shuffle(codebook.encode(rows))).select(rows.columns)


def aggregate_by_encoded_keys(
    saved: DataFrame, keys: list[str], aggregates: list[Column]
) -> DataFrame:
    """Aggregate by ``keys``, dictionary-encoding them for the shuffle. Reads the input twice."""
    codebook = CodeBook(saved.select(keys))
    encoded_keys = codebook.encode(saved.select(keys)).columns
    return codebook.decode(
        codebook.encode(saved).groupBy(encoded_keys).agg(*aggregates)
    )
