"""Size-based broadcasting and repartitioning. Sizes come from file listings, without a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.scratch import materialize
from airtime.sources.sizes import MEGABYTE, input_bytes

# Maximum input size for broadcasting a lookup table.
SMALL_INPUT_BYTES = 16 * MEGABYTE

# Manually maintained tables are a few kilobytes. Above this size, Spark picks the join strategy.
TINY_TABLE_BYTES = MEGABYTE

# Spark's minimum split size when reading files.
MIN_SPLIT_BYTES = 4 * MEGABYTE


def broadcast_if_tiny(df: DataFrame) -> DataFrame:
    """Broadcast a static reference table, such as markets, if it is within ``TINY_TABLE_BYTES``.

    Shuffling on its few keys would cause severe skew, so this applies even with auto-broadcast off.
    """
    return F.broadcast(df) if input_bytes(df) <= TINY_TABLE_BYTES else df


def is_small(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, assuming it is no larger than its input."""
    return input_bytes(df) <= SMALL_INPUT_BYTES


def broadcast_if_small(saved: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its files are small. Otherwise the join shuffles."""
    return F.broadcast(saved) if is_small(saved) else saved


def broadcast_if_allowed(saved: DataFrame) -> DataFrame:
    """Apply :func:`broadcast_if_small` unless the session has disabled auto-broadcast."""
    return broadcast_if_small(saved) if _is_broadcast_enabled(saved) else saved


def prepare_lookup(df: DataFrame, name: str) -> DataFrame:
    """Prepare a derived table, no larger than its input, for a join with a much larger one.

    Spark overestimates join output sizes and would shuffle the large side unnecessarily. Unless
    its input is small, the table is materialized to get its actual size. It is broadcast if it
    is small and the session allows it. Otherwise a shuffle join is used, with skewed keys split.
    """
    if not _is_broadcast_enabled(df):
        return materialize(df, name)
    return broadcast_if_small(df if is_small(df) else materialize(df, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of a fan-out if the input files yield too few partitions.

    Larger inputs and streaming DataFrames are not shuffled.
    """
    num_partitions = _tasks_for_small_input(df)
    return df.repartition(num_partitions) if num_partitions else df


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` ahead of a fan-out, using several partitions even for small inputs."""
    num_partitions = _tasks_for_small_input(df)
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _tasks_for_small_input(df: DataFrame) -> int | None:
    """Return one task per MB, up to the core count, for input over 1 MB that yields too few splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = 0 if df.isStreaming else input_bytes(df)
    if MEGABYTE < size_bytes < cores * MIN_SPLIT_BYTES:
        return min(cores, math.ceil(size_bytes / MEGABYTE))
    return None
