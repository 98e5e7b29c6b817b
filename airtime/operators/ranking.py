"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_no``. Null keys form a group.

    Spark also applies a plain row-number limit before the shuffle, so each task emits at most
    ``n`` rows per key, even for hot keys. Sorting is fastest when the first key is a
    high-cardinality number or timestamp.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, preserving the input schema."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")
