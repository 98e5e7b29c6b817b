"""Delta-encode timestamps against others in the same row to improve shuffle compression."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import timestamp


def encode_time_offsets(df: DataFrame, base_columns: Mapping[str, str]) -> DataFrame:
    """Replace timestamps with offsets from their ``base_columns``, skipping any not in ``df``."""
    bases = _base_timestamps(df, base_columns)
    return df.withColumns({name: F.col(name) - base for name, base in bases.items()})


def decode_time_offsets(df: DataFrame, base_columns: Mapping[str, str]) -> DataFrame:
    """Reverse :func:`encode_time_offsets`. A column must be listed before any based on it."""
    for name, base in _base_timestamps(df, base_columns).items():
        df = df.withColumn(name, base + F.col(name))
    return df


def _base_timestamps(
    df: DataFrame, base_columns: Mapping[str, str]
) -> dict[str, Column]:
    epoch = timestamp(datetime(1970, 1, 1))
    present_columns = df.columns
    return {
        name: F.coalesce(base_col, epoch)
        for name, base_col in base_columns.items()
        if name in present_columns
    }
