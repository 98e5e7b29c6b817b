"""Build a prefix trie of conversations and measure the savings from sharing common prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.centroid_rollup import NODES_PER_TASK, with_subtree_totals
from airtime.llm.conversations import (
    SEGMENT_KEY,
    TURNS_PER_SEGMENT,
    with_turn_positions,
    running_sha256,
)
from airtime.operators.sizing import broadcast_if_small
from airtime.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A node id is 128 bits: the XOR of the hashes of each (turn, position) pair in its prefix.
_HASH_HALVES = ("high", "low")
_ROOT_HASH = bytes(16)

# Ids of conversations that end at a node are concatenated in ranges of 2 ** 12 before hashing.
_ID_RANGE_BITS = 12


def build_prefix_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    task_nodes: int = NODES_PER_TASK,
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return one row per distinct prefix of turns, starting with the root at ``depth`` 0.

    A node's members are the conversations with that prefix. ``conv_id`` is the minimum member id,
    ``parent_conv_id`` is the parent's, and ``n_convs`` and ``n_children`` count members and
    children. Over the subtree, ``n_leaves`` counts leaf nodes and ``saved_tokens`` counts the words
    duplicated by all members but one. ``ends_sha256`` hashes the ids of the conversations that end
    at the node, sorted ascending and comma-separated.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Ids in
    ``conversations_df`` belong to the root even without turns. Null turns sort first, null roles
    and texts are treated as empty, and texts are compared in full. Ties on ``turn`` are broken
    deterministically by content, and a duplicate row counts as another turn. Rows with a null id
    are dropped. If there are no conversations, there is no root. ``task_nodes`` and
    ``stretch_turns`` affect only the execution plan.
    """
    edges_df = _build_trie_edges(turns_df, conversations_df, stretch_turns)
    remaining_turns = F.col("total_turns") - F.col("depth")
    nodes_df = edges_df.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("route"),
        F.count("*").alias("n_convs"),
        F.sum(remaining_turns + 1).alias("mass"),
        (F.max(remaining_turns) == 0).cast("long").alias("is_leaf"),
        ((F.count("*") - 1) * F.max("words")).alias("repeated_words"),
    )
    nodes_df = materialize(nodes_df.withColumn("top", F.lit(_ROOT_HASH)), "trie-nodes")
    rollup_df = with_subtree_totals(
        nodes_df,
        edges_df.withColumnRenamed("conv_id", "route"),
        {"n_leaves": "is_leaf", "saved_tokens": "repeated_words"},
        task_nodes,
    )
    # Only a node with multiple members can have more members than its child, or multiple children.
    shared_parents_df = (
        nodes_df.filter(F.col("n_convs") > 1)
        .select("node", "route")
        .toDF("parent", "first")
    )
    branch_nodes_df = (
        nodes_df.groupBy(F.col("parent").alias("node"))
        .count()
        .filter(F.col("count") > 1)
    )
    return (
        rollup_df.join(shared_parents_df, "parent", "left")
        .join(branch_nodes_df, "node", "left")
        .join(
            _compute_terminal_digests(edges_df.filter(remaining_turns == 0)),
            "node",
            "left",
        )
        .select(
            F.col("route").alias("conv_id"),
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("first", "route")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            F.coalesce("count", 1 - F.col("is_leaf")).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _build_trie_edges(
    turns_df: DataFrame, conversations_df: DataFrame | None, stretch_turns: int
) -> DataFrame:
    """Return ``node`` and ``parent`` per conversation and ``depth``, without shuffling any text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed_turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long").alias("words"),
        *(F.xxhash64(F.lit(half), role, text).alias(half) for half in _HASH_HALVES),
    )
    running_window = Window.partitionBy(*SEGMENT_KEY).orderBy("position")
    running_hashes_df = (
        with_turn_positions(hashed_turns_df, _HASH_HALVES, stretch_turns)
        .withColumns(
            {f"own_{half}": F.xxhash64(half, "position") for half in _HASH_HALVES}
        )
        .withColumns(
            {
                half: F.bit_xor(f"own_{half}").over(running_window)
                for half in _HASH_HALVES
            }
        )
    )
    running_hashes_df = materialize(running_hashes_df, "turn-digests")
    node_hash = [
        F.col(half).bitwiseXOR(F.zeroifnull(f"earlier_{half}")) for half in _HASH_HALVES
    ]
    parent_hash = [
        bits.bitwiseXOR(F.col(f"own_{half}"))
        for bits, half in zip(node_hash, _HASH_HALVES)
    ]
    edges_df = running_hashes_df.join(
        _compute_segment_prefix_hashes(running_hashes_df, stretch_turns),
        SEGMENT_KEY,
        "left",
    ).select(
        "conv_id",
        "total_turns",
        (F.col("position") + 1).alias("depth"),
        "words",
        _name(*node_hash).alias("node"),
        _name(*parent_hash).alias("parent"),
    )
    members_df = running_hashes_df.filter(F.col("position") == 0).select(
        "conv_id", "total_turns"
    )
    if conversations_df is not None:
        conv_ids_df = conversations_df.select(
            F.col("conv_id").cast("long"), F.lit(0)
        ).dropna()
        members_df = (
            members_df.union(conv_ids_df).groupBy("conv_id").agg(F.max("total_turns"))
        )
    root_df = members_df.select("*", F.lit(0), F.lit(0), F.lit(_ROOT_HASH), F.lit(None))
    return materialize(edges_df.union(root_df), "trie-steps")


def _compute_segment_prefix_hashes(
    running_hashes_df: DataFrame, stretch_turns: int
) -> DataFrame:
    """Return the hash of all preceding turns for each segment of a long conversation."""
    segments = running_hashes_df.filter(F.col("total_turns") > stretch_turns).groupBy(
        *SEGMENT_KEY
    )
    segments = segments.agg(
        *(F.bit_xor(f"own_{half}").alias(half) for half in _HASH_HALVES)
    )
    preceding_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = (
        F.bit_xor(half).over(preceding_window).alias(f"earlier_{half}")
        for half in _HASH_HALVES
    )
    return broadcast_if_small(
        materialize(segments.select(*SEGMENT_KEY, *prefix_hash), "earlier-stretches")
    )


def _name(*halves: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _compute_terminal_digests(terminal_edges_df: DataFrame) -> DataFrame:
    """Return a digest (``ends``) of the ids of the conversations that end at each ``node``."""
    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    id_range = F.shiftright("conv_id", _ID_RANGE_BITS).alias("id_range")
    ranges_df = terminal_edges_df.groupBy("node", id_range).agg(
        F.array_join(sorted_ids, ",").alias("ends")
    )
    is_first = F.row_number().over(Window.partitionBy("node").orderBy("id_range")) == 1
    delimited_df = ranges_df.withColumn(
        "ends", F.concat(F.when(is_first, "").otherwise(","), "ends")
    )
    digests_df = running_sha256(delimited_df, "node", "id_range", ["ends"])
    return digests_df.groupBy("node").agg(F.max_by("ends", "id_range").alias("ends"))
