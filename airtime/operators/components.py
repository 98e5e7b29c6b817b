"""Connected components for graphs of any diameter.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014), converging in a logarithmic number of iterations. Before each iteration is
materialized, every task merges the edges in its own partition, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import detached
from airtime.scratch import materialize

_BATCHES_PER_CHUNK = 100


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``, the smallest node in each node's connected component.

    ``edges`` has two columns of node values. An isolated node forms its own component.
    """
    roots = component_roots(edges).toDF(node_col, component_col)
    return nodes.join(roots, node_col, "left").withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    links = edges.toDF("node", "root")
    while True:
        links = materialize(
            links.mapInArrow(_build_local_stars, links.schema.toNullable()), "links"
        )
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), "node").alias("least")
    )
    return edges.join(detached(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("root").alias("node"), F.col("least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")
    )
    return new_edges.filter(F.col("node") != F.col("root")).distinct()


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded chunk of edges to star graphs rooted at their smallest nodes."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoint_values = np.concatenate(
            [column.to_numpy() for column in edges.columns]
        )
        nodes, node_indices = np.unique(endpoint_values, return_inverse=True)
        endpoints = node_indices.reshape(2, edges.num_rows)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        is_non_root = parent != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_non_root], nodes[parent[is_non_root]]], schema=edges.schema
        )
