"""Exact quantiles per group, without collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.joins import join_by_key
from airtime.operators.sizing import prepare_lookup

# Bin width is about 0.1% of the value, so fewer than 90,000 bins cover the 64-bit range.
_BINS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a linearly interpolated quantile for each named probability.

    Spark's ``percentile`` holds all of a group's values in one buffer. Instead, this uses a
    histogram to find the bins containing the target ranks and sorts only their distinct values.
    """
    value = F.col(value_col)
    bin_no = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.filter(value.isNotNull()).withColumn("bin", bin_no)
    count = F.count("*").alias("count")

    def fractional_rank(probability: float) -> Column:
        return (F.col("total") - 1) * probability

    def contains_rank(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))

    def interpolate_quantile(probability: float) -> Column:
        pos = fractional_rank(probability)
        low, high = (
            F.max(F.when(contains_rank(rank), value))
            for rank in (F.floor(pos), F.ceil(pos))
        )
        return low + (high - low) * (pos - F.floor(pos))

    group_window = Window.partitionBy(*keys)
    ranks = [
        round_fn(fractional_rank(p))
        for p in probabilities.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(count)
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
        .filter(F.exists(F.array(*ranks), contains_rank))
    )
    target_bins = prepare_lookup(target_bins, "quantile-bins")
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    return (
        join_by_key(binned, target_bins, ["bin", *keys], "inner", ["below", "total"])
        .groupBy(*keys, "bin", "below", "total", value_col)
        .agg(count)
        .withColumn(
            "below", F.col("below") + F.sum("count").over(bin_window) - F.col("count")
        )
        .groupBy(*keys, "total")
        .agg(
            *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
        )
        .drop("total")
    )
