"""Compute subtree totals in a parent-pointer forest using centroid decomposition.

A component's centroid is the deepest node whose subtree holds more than half of the component's
mass. Removing it leaves one upper component and one lower component per child. The totals of the
centroid and the lower components are added to every node on the path from the centroid to the
component's root, which are exactly the nodes with more than half of the mass. Each new component
is then split recursively. None has over half the mass, so the recursion depth is logarithmic in
the mass, however deep or unbalanced the tree is.

Large components are split in parallel with joins. Small ones finish the recursion within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import union_by_name
from airtime.operators.sizing import broadcast_if_small
from airtime.scratch import materialize

# Components with at most this many nodes are aggregated in memory within a single task.
NODES_PER_TASK = 1024


def with_subtree_totals(
    nodes: DataFrame,
    routes: DataFrame,
    totals: Mapping[str, str],
    task_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Add subtree sums to each node. ``totals`` maps each output column to the column to sum.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``top`` (the tree's root), a ``mass`` greater
    than the sum of the children's masses, and a ``route`` identifying a path from the root through
    the node. ``routes`` has the ``node`` and ``parent`` of each ``route`` at each ``depth``. Both
    are read several times and should be materialized. Values are integers, and only ``parent``
    may be null.
    """
    rows = nodes.withColumns(dict.fromkeys(totals, F.lit(0).cast("long")))
    small_dfs = []
    stats_df = nodes.groupBy("top").agg(
        F.count("*").alias("size"), F.max("mass").alias("whole")
    )
    while True:
        large_df = _materialize_lookup(
            stats_df.filter(F.col("size") > task_nodes).select("top", "whole"),
            "components",
        )
        if large_df.isEmpty():
            break
        small_dfs.append(rows.join(large_df, "top", "left_anti"))
        rows, stats_df = _split(rows.join(large_df, "top"), routes, totals)
    sorted_df = (
        union_by_name([*small_dfs, rows]).repartition("top").sortWithinPartitions("top")
    )
    rollup_df = sorted_df.mapInArrow(
        lambda batches: _aggregate_local_subtrees(batches, totals),
        sorted_df.schema.toNullable(),
    )
    return rollup_df.drop("top", "mass")


def _materialize_lookup(rows: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(materialize(rows, name))


def _split(
    rows: DataFrame, routes: DataFrame, totals: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split at each centroid; return nodes with updated ``top``, and component sizes and masses."""
    on_path = 2 * F.col("mass") > F.col("whole")
    deepest_node = F.max(F.struct("depth", "node", "mass")).alias("centroid")
    centroids_df = _materialize_lookup(
        rows.filter(on_path).groupBy("top").agg(deepest_node), "centroids"
    )

    # A node is a descendant of the centroid if its route continues from the centroid to a child.
    edges_df = routes.select("route", F.col("depth") - 1, F.struct("node", "parent"))
    joined_df = (
        rows.join(centroids_df, "top")
        .withColumn("fork", F.col("centroid.depth"))
        .join(edges_df.toDF("route", "fork", "step"), ["route", "fork"], "left")
    )
    is_descendant = (F.col("depth") > F.col("fork")) & (
        F.col("step.parent") == F.col("centroid.node")
    )
    is_centroid = F.col("node") == F.col("centroid.node")
    lower_root = F.when(is_centroid, F.col("node")).when(
        is_descendant, F.col("step.node")
    )
    removed_mass = F.when(on_path & ~is_centroid, F.col("centroid.mass")).otherwise(0)
    helper_cols = {
        "component": F.col("top"),
        "on_path": on_path,
        "is_lower": lower_root.isNotNull(),
    }
    updated_cols = {
        "top": F.coalesce(lower_root, "top"),
        "mass": F.col("mass") - removed_mass,
    }
    split_df = joined_df.withColumns(helper_cols | updated_cols).drop(
        "whole", "centroid", "fork", "step"
    )
    split_df = materialize(split_df, "split-nodes")

    stats_df = split_df.groupBy("component", "top", "is_lower").agg(
        F.count("*").alias("size"),
        F.max("mass").alias("whole"),
        *(F.sum(value_col).alias(total_col) for total_col, value_col in totals.items()),
    )
    subtree_sums = F.struct(
        *(F.sum(total_col).alias(total_col) for total_col in totals)
    ).alias("below")
    increments_df = _materialize_lookup(
        stats_df.filter("is_lower").groupBy("component").agg(subtree_sums), "gains"
    )
    # Subtract the centroid's own value: it is added later, as a single-node component.
    updated_totals = {
        total_col: F.col(total_col)
        + F.when(F.col("on_path"), F.col("below")[total_col]).otherwise(0)
        - F.when(F.col("on_path") & F.col("is_lower"), F.col(value_col)).otherwise(0)
        for total_col, value_col in totals.items()
    }
    return (
        split_df.join(increments_df, "component")
        .withColumns(updated_totals)
        .drop(*helper_cols, "below"),
        stats_df,
    )


def _aggregate_local_subtrees(
    batches: Iterator[pa.RecordBatch], totals: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_component(batches):
        node_idx = np.arange(len(batch))
        roots = batch["top"].dictionary_encode().indices.to_numpy()
        parents = pc.index_in(batch["parent"], batch["node"]).fill_null(-1).to_numpy()
        parents = np.where(
            (parents >= 0) & (roots[parents] == roots), parents, node_idx
        )
        values = np.stack(
            [batch[value_col].to_numpy() for value_col in totals.values()],
            1,
            dtype=np.int64,
        )
        sums = _compute_subtree_sums(parents, batch["mass"].to_numpy(), values)
        updated_totals = {
            total_col: pc.add(batch[total_col], sums[:, i])
            for i, total_col in enumerate(totals)
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_totals
        )


def _rebatch_by_component(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``top`` so that no component spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_component_start = combined["top"].index(combined["top"][-1]).as_py()
        if last_component_start:
            yield combined[:last_component_start]
        pending = [combined[last_component_start:]]
    yield from pending


def _compute_subtree_sums(
    parents: np.ndarray, mass: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums for an in-memory forest in which each root is its own parent."""
    sums = np.zeros_like(values)
    remaining = np.arange(len(parents))
    while len(remaining):
        node_idx = np.arange(len(remaining))
        roots = _find_roots(parents)
        on_path = 2 * mass > mass[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != node_idx)]] = False
        in_centroid_subtree = is_centroid[
            _find_roots(np.where(is_centroid, node_idx, parents))
        ]
        centroid_sums = np.zeros_like(values)
        removed_mass = np.zeros_like(mass)
        np.add.at(
            centroid_sums, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        removed_mass[roots[is_centroid]] = mass[is_centroid]
        sums[remaining[on_path]] += centroid_sums[roots[on_path]]

        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[
            np.where(is_centroid[parents], node_idx, parents)
        ][keep_mask]
        mass = (mass - on_path * removed_mass[roots])[keep_mask]
        values = values[keep_mask]
        remaining = remaining[keep_mask]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return parents
