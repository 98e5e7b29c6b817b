"""Near-duplicate detection using b-bit MinHash, with matches verified on full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact copies never form candidate pairs.
2. Bucket documents by LSH band key. Compare each member only with the bucket's most central member
   (the pivot): first by signature, then by full shingle set if the estimate passes the cutoff. This
   connects a near-duplicate group of any size with about one comparison per document.
3. Members that are still unconnected may be similar to each other. An exact bound prunes those with
   too many exclusive shingles to match. The rest are compared in tiles (pairs of blocks) of bounded
   size, distributed across tasks, which skip already connected pairs and emit only new edges.
4. A merged bucket that would need many tiles, such as pages sharing a template, is first split by
   prefix filtering. This is exact: two similar sets must share one of the rarest shingles of each,
   so only sets that do are compared.

Bucket sizes are not capped, so the result matches an all-pairs comparison within every bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.arrays import lengths_to_offsets, concat_ranges
from airtime.llm.corpus import deduplicate_by_id
from airtime.llm.minhash import MinHash
from airtime.operators.components import component_roots
from airtime.operators.joins import detached
from airtime.operators.sizing import (
    prepare_lookup,
    broadcast_if_small,
    repartition_if_small,
)
from airtime.scratch import materialize
from airtime.sources.sizes import MEGABYTE, input_bytes

# Target number of shingles per block of a tile. Each document counts as at least 500.
BLOCK_SHINGLES = 500_000
_MIN_LOAD = 500

# A merged bucket isn't worth splitting if its sets are sent to at most this many tiles on average.
_TILE_COUNT_THRESHOLD = 2


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of similar documents, and that
    document is kept. A text shorter than a shingle counts as one shingle. Null, empty and blank
    texts have no shingles and never match. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are reduced to the row whose text sorts last. Other columns are
    ignored.
    """
    return _groups(
        deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_shingles
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the row that ``find_near_duplicate_groups`` keeps per group, with all its columns.

    Rows with a null id belong to no group and are retained.
    """
    keyed = deduplicate_by_id(docs)
    duplicate_ids = (
        _groups(keyed, minhash, BLOCK_SHINGLES).filter(~F.col("kept")).select("doc_id")
    )
    deduplicated = keyed.join(
        prepare_lookup(duplicate_ids, "copies"), "doc_id", "left_anti"
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _groups(keyed: DataFrame, minhash: MinHash, block_shingles: int) -> DataFrame:
    texts = keyed.select(F.col("doc_id").cast("long"), "text")
    hashed_docs = materialize(
        minhash.signatures(repartition_if_small(texts)), "signatures"
    )
    signature_aggs = (F.first(name).alias(name) for name in ("bands", "signature"))
    unique_docs = materialize(
        hashed_docs.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *signature_aggs,
        ),
        "distinct-sets",
    )
    members = _get_bucket_members(unique_docs)
    scores = materialize(
        members.groupBy("doc_id").agg(F.sum("bucket_size").alias("centrality")),
        "candidates",
    )
    candidates = broadcast_if_small(scores.select("doc_id"))
    sets = materialize(
        minhash.shingle_sets(texts.join(candidates, "doc_id", "left_semi")), "sets"
    )
    signatures = unique_docs.select("doc_id", "signature").join(
        candidates, "doc_id", "left_semi"
    )

    pivot_edges = materialize(
        _find_pivot_edges(members, scores, signatures, sets, minhash), "links"
    )
    edges = pivot_edges.select("doc_id", "pivot")
    unresolved = _find_unresolved_members(members, pivot_edges, sets, minhash)
    if not unresolved.isEmpty():
        tiled = _select_cheapest_tiles(
            _merge_overlapping_buckets(unresolved), sets, minhash, block_shingles
        )
        tiled = tiled.join(signatures, "doc_id").join(sets, "doc_id")
        edges = materialize(edges.union(_tile_links(tiled, minhash)), "links")

    canonical = unique_docs.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("first")
    )
    component = F.coalesce("root", "node")
    return (
        hashed_docs.join(prepare_lookup(canonical, "first-copies"), "digest", "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(_find_components(edges), "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _materialize_lookup(df: DataFrame, name: str) -> DataFrame:
    """Materialize an aggregate so a join can broadcast it if small, or else split skewed keys."""
    return broadcast_if_small(materialize(df, name))


def _find_components(materialized_edges: DataFrame) -> DataFrame:
    """Find connected components. Coalesce first, since each task merges its own edges locally."""
    num_partitions = max(1, math.ceil(input_bytes(materialized_edges) / (8 * MEGABYTE)))
    return broadcast_if_small(
        component_roots(materialized_edges.coalesce(num_partitions))
    )


def _get_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``bucket_size`` for buckets with multiple documents."""
    band_keys = unique_docs.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_sizes = band_keys.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    shared_buckets = _materialize_lookup(
        bucket_sizes.filter(F.col("bucket_size") > 1), "buckets"
    )
    return materialize(band_keys.join(shared_buckets, "bucket"), "members")


def _find_pivot_edges(
    members: DataFrame,
    scores: DataFrame,
    signatures: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return verified edges from ``doc_id`` to a ``pivot``, with the pivot's ``centrality``.

    A bucket's pivot is its member with the highest centrality score (sum of bucket sizes), as that
    member is closest to the text the others were copied from.
    """
    best = F.max(F.struct("centrality", F.col("doc_id").alias("pivot"))).alias("best")
    pivots = (
        members.join(broadcast_if_small(scores), "doc_id").groupBy("bucket").agg(best)
    )
    pairs = (
        members.join(
            _materialize_lookup(pivots.select("bucket", "best.*"), "pivots"), "bucket"
        )
        .filter(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot", "centrality")
        .distinct()
    )
    estimate = minhash.estimate(F.col("signature"), F.col("pivot_signature"))
    likely_pairs = materialize(
        pairs.join(signatures.toDF("pivot", "pivot_signature"), "pivot")
        .join(signatures, "doc_id")
        .filter(estimate >= minhash.least_estimate)
        .select(*pairs.columns),
        "likely-pairs",
    )
    # Salt the join: a pivot's set is replicated once per salt, with about 100 documents per salt.
    num_salts = F.ceil(F.col("centrality") / (100 * minhash.bands))
    salted_pairs = likely_pairs.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), num_salts)
    )
    used_salts = salted_pairs.select("pivot", "salt").distinct()
    pivot_sets = used_salts.join(sets.toDF("pivot", "other"), "pivot")
    set_cols = (F.array_intersect("shingles", "other"), "shingles", "other")
    return (
        salted_pairs.join(sets, "doc_id")
        .join(pivot_sets, ["pivot", "salt"])
        .filter(minhash.are_alike(*(F.size(col).cast("long") for col in set_cols)))
        .select(*pairs.columns)
    )


def _find_unresolved_members(
    members: DataFrame, pivot_edges: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members that could still match a document from another cluster in their bucket.

    A cluster (``team``) is already known to be connected: a pivot and the documents for which it
    is the most central matching pivot. ``anchor`` is the smallest id in the bucket.
    """
    clusters = pivot_edges.groupBy("doc_id").agg(
        F.max(F.struct("centrality", "pivot"))["pivot"].alias("team")
    )
    clustered = (
        members.filter(F.col("bucket_size") > 2)
        .join(broadcast_if_small(clusters), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("team", "doc_id").alias("team"))
    )
    buckets = clustered.groupBy("bucket").agg(
        (F.min("team") < F.max("team")).alias("mixed")
    )
    candidates = materialize(
        clustered.join(
            _materialize_lookup(buckets.filter("mixed"), "mixed"), "bucket", "left_semi"
        ),
        "contested",
    )
    counts = candidates.join(
        broadcast_if_small(_count_exclusive_shingles(sets, candidates)), "doc_id"
    )
    bucket_bounds = counts.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"),
        F.min("size").alias("least_size"),
        F.min("private").alias("least_private"),
    )
    # The exclusive (``private``) shingles of a pair are always in its union, never its intersection.
    max_intersection = F.col("size") - F.col("private")
    min_union = F.greatest(
        F.col("size") + F.col("least_private"), F.col("private") + F.col("least_size")
    )
    return materialize(
        counts.join(_materialize_lookup(bucket_bounds, "bucket-bounds"), "bucket")
        .filter(100 * max_intersection >= minhash.percent * min_union)
        .select("doc_id", "anchor", "team", "size")
        .distinct(),
        "unsettled",
    )


def _count_exclusive_shingles(sets: DataFrame, among: DataFrame) -> DataFrame:
    """Count total (``size``) and exclusive (``private``) shingles per document within ``among``."""
    selected = sets.join(
        broadcast_if_small(among.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    doc_freq = (
        selected.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("owners"))
    )
    sizes = selected.select(
        "doc_id", F.size("shingles").alias("size"), F.lit(0).alias("private")
    )
    counts = sizes.union(
        doc_freq.filter(F.col("owners") == 1).select("doc_id", F.lit(0), F.lit(1))
    )
    totals = (F.sum(name).alias(name) for name in ("size", "private"))
    return materialize(counts.groupBy("doc_id").agg(*totals), "private-counts")


def _merge_overlapping_buckets(unresolved: DataFrame) -> DataFrame:
    """Merge overlapping buckets under one ``crowd`` id to avoid comparing a pair in each bucket."""
    components = _find_components(unresolved.select("doc_id", "anchor")).toDF(
        "doc_id", "crowd"
    )
    return materialize(
        unresolved.dropDuplicates(["doc_id"])
        .join(components, "doc_id", "left")
        .select("doc_id", "team", "size", F.coalesce("crowd", "doc_id").alias("crowd")),
        "crowds",
    )


def _select_cheapest_tiles(
    docs: DataFrame, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Tile each merged bucket whole or by prefix group, whichever shuffles fewer shingles."""
    unsplit = _build_tiles(docs.withColumn("circle", F.col("crowd")), block_shingles)
    shuffle_cost = F.sum(F.col("size") * F.col("partners"))
    costs = unsplit.groupBy("crowd").agg(
        shuffle_cost.alias("cost"), F.sum("size").alias("once")
    )
    costly = _materialize_lookup(
        costs.filter(F.col("cost") > _TILE_COUNT_THRESHOLD * F.col("once")), "costly"
    )
    if costly.isEmpty():
        return unsplit
    prefix_groups = _group_by_prefix_shingle(
        docs.join(costly, "crowd", "left_semi"), sets, minhash
    )
    split = _build_tiles(prefix_groups, block_shingles)
    comparison = (
        split.groupBy("crowd")
        .agg(shuffle_cost.alias("if_broken"))
        .join(costly, "crowd")
    )
    not_cheaper = comparison.filter(F.col("if_broken") >= F.col("cost"))
    to_split = _materialize_lookup(
        costly.join(not_cheaper, "crowd", "left_anti"), "broken-crowds"
    )
    return unsplit.join(to_split, "crowd", "left_anti").union(
        split.join(to_split, "crowd", "left_semi")
    )


def _group_by_prefix_shingle(
    docs: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Apply prefix filtering, returning one row per document and prefix group (``circle``).

    A prefix group holds the documents of a merged bucket that share a rare shingle. Similar sets
    overlap in at least ``percent`` of each, so under any fixed order (here, rarest first) their
    first common shingle falls in a prefix covering the remaining share of each set (Chaudhuri,
    Ganti and Kaushik, 2006). Shingles that occur in exactly the same documents form a single group.
    """
    exploded = docs.join(sets, "doc_id").select(
        *docs.columns, F.explode("shingles").alias("shingle")
    )
    doc_freq = exploded.groupBy("shingle", "crowd").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("doc_id")).alias("circle")
    )
    rarest_first = Window.partitionBy("doc_id").orderBy("holders", "circle")
    prefixes = (
        exploded.join(detached(doc_freq), ["shingle", "crowd"])
        .withColumn("rarer", F.row_number().over(rarest_first).cast("long") - 1)
        .filter(100 * F.col("rarer") <= (100 - minhash.percent) * F.col("size"))
        .filter(F.col("holders") > 1)
    )
    return materialize(prefixes.select(*docs.columns, "circle").distinct(), "circles")


def _build_tiles(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group (``circle``) into blocks for pairwise comparison.

    ``partners`` is the number of blocks that a block must be compared with. A group's largest
    cluster gets the last blocks, which needn't be compared with each other. A group that fits in
    one block is not split.
    """
    load = F.sum(F.greatest("size", F.lit(_MIN_LOAD))).alias("load")
    layouts = (
        docs.groupBy("circle", "team")
        .agg(load)
        .groupBy("circle")
        .agg(
            (F.sum("load") <= block_shingles).alias("fits"),
            F.max(F.struct("load", "team"))["team"].alias("main_team"),
            F.ceil(F.max("load") / block_shingles).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )
    in_main = (F.col("team") == F.col("main_team")) & ~F.col("fits")
    id_hash = F.xxhash64("doc_id")
    n_main = F.when(F.col("fits"), 0).otherwise(F.col("main_blocks"))
    n_other = F.col("other_blocks")
    return docs.join(_materialize_lookup(layouts, "layouts"), "circle").select(
        *docs.columns,
        F.when(in_main, n_other + F.pmod(id_hash, n_main))
        .otherwise(F.pmod(id_hash, n_other))
        .alias("block"),
        F.when(in_main, n_other).otherwise(n_other + n_main).alias("partners"),
    )


def _tile_links(tiled: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare every required pair of blocks and return the edges that connect clusters."""
    partner = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    return (
        tiled.withColumn("partner", partner)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("circle", "low", "high")
        .applyInArrow(
            lambda tile: _find_connecting_edges(tile, minhash),
            "doc_id long, other long",
        )
    )


def _find_connecting_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges between similar documents in a tile, at most one per pair of clusters."""
    ids, blocks, clusters = (
        tile[name].to_numpy().copy() for name in ("doc_id", "block", "team")
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    sets = tile["shingles"].combine_chunks()
    encoded = sets.flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    edges = []
    pending = blocks == high_block
    for i in np.flatnonzero(blocks == low_block):
        pending[i] = False
        candidates = np.flatnonzero(pending & (clusters != clusters[i]))
        estimates = minhash.estimates(signatures[i], signatures[candidates])
        candidates = candidates[estimates >= minhash.least_estimate]
        if not len(candidates):
            continue
        last_seen_in[shingles[offsets[i] : offsets[i + 1]]] = i
        in_both = (
            last_seen_in[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == i
        )
        overlaps = np.add.reduceat(
            in_both, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for j in candidates[minhash.are_alike(overlaps, sizes[i], sizes[candidates])]:
            if clusters[j] != clusters[i]:
                clusters[clusters == clusters[j]] = clusters[i]
                edges.append((ids[i], ids[j]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
    )
