"""Asset co-occurrence analysis: overlapping detections and shared footage."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import elapsed, to_seconds
from airtime.operators.assets import assets_with_client
from airtime.operators.components import with_connected_components
from airtime.operators.joins import detached
from airtime.operators.meetings import DENSE_MINUTE_THRESHOLD, find_overlap_candidates
from airtime.scratch import materialize
from airtime.sources.catalog import Sources

SPAN_COLUMNS = ["utc_start", "utc_stop", "media_id"]
PAIR_COLUMNS = ["asset_a", "asset_b"]

# Minimum number of identical detection spans required to link two assets.
MIN_SHARED_SPANS = 2

# Spans with more assets than this are hot keys and are excluded from the pairwise self-join.
HOT_SPAN_THRESHOLD = 16

# Target number of airings per block when comparing the assets in hot spans using bitmaps.
BLOCK_AIRINGS = 40_000


def find_overlapping_pairs(
    airings: DataFrame, sources: Sources, dense_threshold: int = DENSE_MINUTE_THRESHOLD
) -> DataFrame:
    """Find pairs of assets that overlap in time on the same feed, along with their clients."""
    asset = F.col("asset_id")
    start = F.col("utc_start")
    stop = F.col("utc_stop")
    next_asset = F.col("next_asset_id")
    next_start = F.col("next_utc_start")
    is_later = (start < next_start) | ((start == next_start) & (asset < next_asset))
    min_asset = F.least(asset, next_asset)
    max_asset = F.greatest(asset, next_asset)
    overlap_duration = elapsed(next_start, F.least(stop, "next_utc_stop"))
    pairs = (
        find_overlap_candidates(airings, dense_threshold)
        .filter(is_later & (next_start < stop) & (asset != next_asset))
        .groupBy(min_asset.alias("asset_a"), max_asset.alias("asset_b"))
        .agg(
            F.count("*").alias("overlap_count"),
            F.count_distinct("media_id").alias("feeds"),
            to_seconds(F.sum(overlap_duration)).alias("overlap_seconds"),
        )
    )
    for side in "ab":
        owners = assets_with_client(sources).toDF(f"asset_{side}", f"client_{side}")
        pairs = pairs.join(owners, f"asset_{side}", "left")
    return pairs.select(
        *PAIR_COLUMNS,
        "client_a",
        "client_b",
        "overlap_count",
        "feeds",
        "overlap_seconds",
    )


def build_footage_groups(
    airings: DataFrame,
    assets: DataFrame,
    hot_threshold: int = HOT_SPAN_THRESHOLD,
    block_size: int = BLOCK_AIRINGS,
) -> DataFrame:
    """Return each asset's connected component and degree in the shared-footage graph."""
    asset_ids = assets.select("asset_id")
    known_airings = airings.join(asset_ids, "asset_id", "left_semi")
    span_sizes = (
        known_airings.groupBy(*SPAN_COLUMNS)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    members = materialize(
        known_airings.join(detached(span_sizes), SPAN_COLUMNS), "shared-spans"
    )
    hot_airings = members.filter(f"crowd > {hot_threshold}")
    regular_airings = members.filter(f"crowd <= {hot_threshold}")
    pairs = _count_shared_spans(regular_airings, regular_airings)
    if hot_airings.isEmpty():
        edges = pairs.filter(F.col("spans") >= MIN_SHARED_SPANS).select(
            *PAIR_COLUMNS, F.lit(1).alias("links")
        )
    else:
        edges = _build_edges_with_hot_spans(pairs, hot_airings, block_size)
    edges = materialize(edges, "asset-links")

    components = with_connected_components(
        asset_ids, "asset_id", edges.select(*PAIR_COLUMNS), "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = edges.groupBy(F.col("asset_a").alias("asset_id")).agg(
        F.sum("links").alias("links")
    )
    return (
        components.join(degrees, "asset_id", "left")
        .join(detached(group_sizes), "group_id")
        .select(
            "asset_id", "group_id", "group_size", F.zeroifnull("links").alias("links")
        )
    )


def _count_shared_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the ``spans`` shared by each pair of different assets from ``left`` and ``right``."""
    left = left.select(*SPAN_COLUMNS, F.col("asset_id").alias("asset_a"))
    right = right.select(*SPAN_COLUMNS, F.col("asset_id").alias("asset_b"))
    joined = left.join(right, SPAN_COLUMNS).filter("asset_a <> asset_b")
    return joined.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("spans"))


def _build_edges_with_hot_spans(
    pairs: DataFrame, hot_airings: DataFrame, block_size: int
) -> DataFrame:
    """Build a reduced edge list that preserves connectivity, weighted by the links represented.

    Assets with identical sets of hot spans form an equivalence class. Links between classes are
    counted without enumerating asset pairs, so n copies of a clip produce O(n) edges, not O(n^2).
    """
    # Fall back to a pairwise join for the few assets that exceed the block size on their own.
    asset_classes = materialize(
        _build_equivalence_classes(hot_airings), "asset-classes"
    )
    fits_in_block = F.col("airings") <= block_size
    oversized = hot_airings.join(
        asset_classes.filter(~fits_in_block), "asset_id", "left_semi"
    )
    within_limit = hot_airings.join(
        asset_classes.filter(~fits_in_block), "asset_id", "left_anti"
    )
    pairs = pairs.union(_count_shared_spans(oversized, hot_airings)).union(
        _count_shared_spans(within_limit, oversized)
    )
    pairs = pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("spans").alias("spans"))
    asset_classes = asset_classes.filter(fits_in_block)
    for side in "ab":
        class_lookup = asset_classes.select("asset_id", F.struct("airings", "leader"))
        pairs = pairs.join(
            class_lookup.toDF(f"asset_{side}", f"class_{side}"), f"asset_{side}", "left"
        )
    class_pair = F.sort_array(F.array("class_a", "class_b"))
    pairs = pairs.select(
        *PAIR_COLUMNS, "spans", class_pair[0]["leader"], class_pair[1]["leader"]
    )
    pairs = materialize(
        pairs.toDF(*PAIR_COLUMNS, "spans", "lighter", "heavier"), "asset-pairs"
    )
    class_spans = materialize(
        hot_airings.join(asset_classes.filter("asset_id = leader"), "asset_id"),
        "leaders",
    )

    # Emit individual edges for pairs that need spans outside the classes to reach the threshold.
    hot_span_count = F.zeroifnull("crowded_spans")
    pairwise_edges = (
        pairs.join(
            _count_shared_hot_spans(pairs, class_spans), ["lighter", "heavier"], "left"
        )
        .filter(hot_span_count < MIN_SHARED_SPANS)
        .filter(F.col("spans") + hot_span_count >= MIN_SHARED_SPANS)
        .select(*PAIR_COLUMNS, F.lit(1).alias("links"))
    )

    # The remaining links connect entire classes. Any linked class is also linked to itself.
    class_edges = materialize(
        _traverse_class_blocks(class_spans, block_size), "class-links"
    )
    degrees = class_edges.groupBy("leader").agg((F.sum("reach") - 1).alias("links"))
    member_edges = asset_classes.join(detached(degrees), "leader").select(
        "asset_id", "leader", "links"
    )
    return pairwise_edges.union(member_edges).union(
        class_edges.select("leader", "found_from", F.lit(0))
    )


def _count_shared_hot_spans(pairs: DataFrame, class_spans: DataFrame) -> DataFrame:
    """Count shared hot spans per class pair, starting from the class with fewer airings."""
    class_pairs = pairs.select("lighter", "heavier").distinct()
    spans = class_spans.select("leader", *SPAN_COLUMNS)
    return (
        class_pairs.join(spans.toDF("lighter", *SPAN_COLUMNS), "lighter")
        .join(
            spans.toDF("heavier", *SPAN_COLUMNS),
            ["heavier", *SPAN_COLUMNS],
            "left_semi",
        )
        .groupBy("lighter", "heavier")
        .agg(F.count("*").alias("crowded_spans"))
        .transform(detached)
    )


def _traverse_class_blocks(class_spans: DataFrame, block_size: int) -> DataFrame:
    """Apply :func:`_traverse_tile` to each pair of class blocks, using only their shared spans."""
    members = class_spans.filter(F.col("airings") >= MIN_SHARED_SPANS)
    num_blocks = max(math.ceil(members.count() / block_size), 1)
    members = members.withColumn("block", F.pmod(F.xxhash64("leader"), num_blocks))
    span_blocks = members.select(
        *SPAN_COLUMNS, F.col("block").alias("partner")
    ).distinct()
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return (
        members.join(detached(span_blocks), SPAN_COLUMNS)
        .select(
            *tile_key,
            "leader",
            "block",
            "size",
            F.concat_ws("/", *SPAN_COLUMNS).alias("span"),
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _traverse_tile(tile),
            "leader long, found_from long, reach long",
        )
    )


def _traverse_tile(tile: pa.Table) -> pa.Table:
    """Traverse the class graph of a tile (block pair) using a bitmap of classes for each span.

    Return each class's traversal parent (``found_from``) and its ``reach``: the number of assets
    in classes that share at least ``MIN_SHARED_SPANS`` spans with it. Only classes in the other
    block are counted, or those in the same block if the tile has just one.
    """
    classes = (
        tile.group_by(["leader", "block", "size"])
        .aggregate([("span", "list")])
        .to_pylist()
    )
    span_masks = defaultdict(int)
    block_masks = defaultdict(int)
    size_bit_masks = defaultdict(int)
    for index, node in enumerate(classes):
        block_masks[node["block"]] |= 1 << index
        for span in node["span_list"]:
            span_masks[span] |= 1 << index
        for bit in range(node["size"].bit_length()):
            size_bit_masks[bit] |= (node["size"] >> bit & 1) << index
    unvisited = (1 << len(classes)) - 1
    stack = []
    rows = []
    while unvisited or stack:
        parent, frontier = (
            stack.pop() if stack else (None, 1 << unvisited.bit_length() - 1)
        )
        unvisited &= ~frontier
        while frontier:
            node = classes[frontier.bit_length() - 1]
            frontier ^= 1 << frontier.bit_length() - 1
            overlap_masks = [
                block_masks[min(block_masks) + max(block_masks) - node["block"]]
            ]
            overlap_masks += [0] * MIN_SHARED_SPANS
            for span in node["span_list"]:
                overlap_masks[1:] = [
                    curr | prev & span_masks[span]
                    for prev, curr in pairwise(overlap_masks)
                ]
            linked_asset_count = sum(
                (overlap_masks[-1] & mask).bit_count() << bit
                for bit, mask in size_bit_masks.items()
            )
            rows.append(
                (node["leader"], (parent or node)["leader"], linked_asset_count)
            )
            if neighbours := overlap_masks[-1] & unvisited:
                stack.append((node, neighbours))
                unvisited ^= neighbours
    return pa.table(list(zip(*rows)), ["leader", "found_from", "reach"])


def _build_equivalence_classes(airings: DataFrame) -> DataFrame:
    """Add ``airings``, ``leader`` and class ``size`` per asset, using a 128-bit span-set hash."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *SPAN_COLUMNS)) for seed in (1, 2)]
    fingerprints = airings.groupBy("asset_id").agg(
        F.count("*").alias("airings"), F.struct(*hashes).alias("fingerprint")
    )
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min("asset_id").alias("leader"), F.count("*").alias("size")
    )
    return fingerprints.join(detached(classes), "fingerprint").drop("fingerprint")
