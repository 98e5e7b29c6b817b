"""Helpers for unions, null-safe joins and snapshot diffs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def detached(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its input.

    Adaptive query execution splits a skewed join key only if both sides come directly from a
    shuffle. An aggregate on the join key needs no further shuffle, so all rows of a hot key would
    otherwise go to one task.
    """
    return aggregate.hint("rebalance")


def join_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[Column | str],
    how: str,
    right_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Null-safe join on ``keys`` evaluated on both sides, adding ``right_columns`` to ``left``."""
    key_exprs = {
        f"_key{index}": F.col(expr) if isinstance(expr, str) else expr
        for index, expr in enumerate(keys)
    }
    keyed_right = right.select(
        *(expr.alias(name) for name, expr in key_exprs.items()), *right_columns
    )
    join_condition = [expr.eqNullSafe(F.col(name)) for name, expr in key_exprs.items()]
    return left.join(keyed_right, join_condition, how).drop(*key_exprs)


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys that were added, removed or changed between two snapshots.

    The result has ``old_`` and ``new_`` value columns and ``in_old`` and ``in_new`` flags. Each
    snapshot must have at most one row per key. Values are compared with null-safe equality.
    """
    key_names = old.select(*keys).columns
    value_struct = F.struct(*value_columns)
    combined = union_by_name(
        [
            old.select(*keys, value_struct.alias("old")),
            new.select(*keys, value_struct.alias("new")),
        ]
    )
    sides = ("old", "new")
    paired = combined.groupBy(*key_names).agg(
        *(
            F.max(f"{side}.{name}").alias(f"{side}_{name}")
            for name in value_columns
            for side in sides
        ),
        *((F.count(side) > 0).alias(f"in_{side}") for side in sides),
    )
    is_unchanged = F.col("in_old") & F.col("in_new")
    for name in value_columns:
        is_unchanged &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return paired.filter(~is_unchanged)
