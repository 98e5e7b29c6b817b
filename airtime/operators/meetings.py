"""Interval self-join that finds overlapping airings of different assets on the same feed.

Two airings overlap if one starts during the other, so matching each start time to the airings
active at that instant finds every overlap, regardless of duration. If a feed has few airings in a
minute, each start is joined to all of them. Dense minutes use a segment tree with microsecond
leaves: an airing is indexed by the few blocks that cover it exactly, and a start by the blocks
that contain it. The two then share a block only if they overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, elapsed, floor_to, interval
from airtime.operators.intervals import explode_time_units, explode_range
from airtime.operators.joins import detached
from airtime.scratch import materialize

DENSE_MINUTE_THRESHOLD = 64

_CELL_KEY = ["minute", "media_id"]
_BLOCK_KEY = [*_CELL_KEY, "block"]

# A minute has fewer than 2**26 microseconds.
_TREE_LEVELS = 26

# Target airings per salt value (the "lane" column). Salting spreads a block across tasks.
_AIRINGS_PER_SALT = 256


def find_overlap_candidates(
    airings: DataFrame, dense_threshold: int = DENSE_MINUTE_THRESHOLD
) -> DataFrame:
    """Pair each airing with the ``next_asset_id`` and interval of those that may start during it.

    Each true match between different assets appears once. False positives are bounded by
    ``dense_threshold`` per airing and minute, plus the number of true matches.
    """
    airing_minutes = explode_time_units(
        airings, "minute", "utc_start", "utc_stop", MINUTE
    )
    has_multiple_assets = (F.min("asset_id") < F.max("asset_id")).alias("is_mixed")
    cells = (
        airing_minutes.groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("crowd"), has_multiple_assets)
        .filter("is_mixed")
    )
    multi_asset_minutes = materialize(
        airing_minutes.join(detached(cells), _CELL_KEY), "contested-minutes"
    )
    sparse, dense = (
        multi_asset_minutes.filter(predicate).select(*airing_minutes.columns)
        for predicate in (
            F.col("crowd") <= dense_threshold,
            F.col("crowd") > dense_threshold,
        )
    )
    sparse_pairs = sparse.join(_select_starting_airings(sparse), _CELL_KEY)
    return (
        sparse_pairs
        if dense.isEmpty()
        else sparse_pairs.unionByName(_overlap_candidates_by_block(dense))
    )


def _select_starting_airings(airing_minutes: DataFrame) -> DataFrame:
    first_minutes = airing_minutes.filter(
        floor_to("utc_start", MINUTE) == F.col("minute")
    )
    columns = ("asset_id", "utc_start", "utc_stop")
    return first_minutes.select(
        *_CELL_KEY, *(F.col(name).alias(f"next_{name}") for name in columns)
    )


def _leaf_index(time: Column) -> Column:
    """Return a timestamp's leaf index in the tree, where block ``n`` has children 2n and 2n + 1."""
    return elapsed("minute", time) + 2**_TREE_LEVELS


def _covering_blocks() -> Column:
    start_leaf = _leaf_index(F.greatest("utc_start", "minute"))
    stop_leaf = _leaf_index(F.least("utc_stop", F.col("minute") + interval(MINUTE)))

    def get_blocks_at_level(level: Column) -> Column:
        low = F.call_function("shiftright", start_leaf - 1, level) + 1
        high = F.call_function("shiftright", stop_leaf, level)
        boundary_blocks = F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
        return F.when(low < high, F.array_compact(F.array(*boundary_blocks)))

    return F.flatten(F.array_compact(F.transform(_tree_levels(), get_blocks_at_level)))


def _ancestor_blocks() -> Column:
    start_leaf = _leaf_index(F.col("next_utc_start"))
    return F.transform(
        _tree_levels(), lambda level: F.call_function("shiftright", start_leaf, level)
    )


def _tree_levels() -> Column:
    return F.sequence(F.lit(0), F.lit(_TREE_LEVELS - 1))


def _overlap_candidates_by_block(airing_minutes: DataFrame) -> DataFrame:
    """Join airings to start times on salted segment tree blocks.

    A block's most frequent asset gets the highest salt values. That asset's own starts skip them
    to avoid pairing the asset with itself.
    """
    airing_blocks = materialize(
        airing_minutes.withColumn("block", F.explode(_covering_blocks())), "covers"
    )
    salt_counts = (
        airing_blocks.groupBy(*_BLOCK_KEY, "asset_id")
        .count()
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.max(F.struct("count", "asset_id"))["asset_id"].alias("main_asset"),
            F.ceil(F.max("count") / _AIRINGS_PER_SALT).alias("main_lanes"),
            F.ceil((F.sum("count") - F.max("count")) / _AIRINGS_PER_SALT).alias(
                "other_lanes"
            ),
        )
    )
    salt_counts = materialize(salt_counts, "lanes")
    main_salts = F.col("main_lanes")
    other_salts = F.col("other_lanes")
    row_hash = F.xxhash64(*airing_minutes.columns)
    salt = F.when(
        F.col("asset_id") == F.col("main_asset"),
        other_salts + F.pmod(row_hash, main_salts),
    )
    salted = airing_blocks.join(salt_counts, _BLOCK_KEY).withColumn(
        "lane", salt.otherwise(F.pmod(row_hash, other_salts))
    )
    probe_salts = F.when(
        F.col("next_asset_id") == F.col("main_asset"), other_salts
    ).otherwise(other_salts + main_salts)
    probes = _select_starting_airings(airing_minutes).withColumn(
        "block", F.explode(_ancestor_blocks())
    )
    probes = explode_range(
        probes.join(salt_counts.hint("merge"), _BLOCK_KEY),
        "lane",
        F.lit(0),
        probe_salts - 1,
    )

    # This join has small inputs but a high fan-out, so don't let AQE choose the partition count.
    num_partitions = int(
        airing_minutes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_key = [*_BLOCK_KEY, "lane"]
    salted, probes = (
        side.drop("main_asset", "main_lanes", "other_lanes").repartition(
            num_partitions, *join_key
        )
        for side in (salted, probes)
    )
    return salted.join(probes.hint("merge"), join_key).drop("block", "lane")
