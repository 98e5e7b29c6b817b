"""Upserts and row-level updates to published tables with minimal write amplification."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.bloom import bloom_split
from airtime.operators.intervals import explode_range
from airtime.operators.joins import join_by_key, union_by_name
from airtime.operators.ranking import first_row_per_key, top_n_per_key
from airtime.operators.sizing import prepare_lookup, broadcast_if_small, is_small
from airtime.scratch import materialized
from airtime.sources.sizes import input_bytes
from airtime.sources.store import TOMBSTONE, Table, TableVersion

Key = Sequence[Column | str]

COUNT_DELTA_COLUMN = "surplus"

# Compact a partition into one folder once small updates have spread it over more than this many.
_FOLDERS_PER_SLICE = 64

# Partitions with more and smaller files than this are shuffled on rewrite to compact the files.
_FILES_PER_SLICE = 8
_LEAST_FILE_BYTES = 256 * 1024


@dataclass(frozen=True)
class MergeResult:
    """An upsert result: the rows it could replace, the incoming rows, and the merged table."""

    before: DataFrame
    fresh: DataFrame
    after: DataFrame
    key: Key

    def actions(self) -> DataFrame:
        """Return one row per incoming key with its ``action``: updated or inserted."""
        matched_df = join_by_key(self.before, self.fresh, self.key, "left_semi")
        dfs_by_action = {"updated": matched_df, "inserted": self.fresh}
        actions_df = union_by_name(
            df.withColumn("action", F.lit(action))
            for action, df in dfs_by_action.items()
        )
        return prepare_lookup(
            first_row_per_key(actions_df, self.key, [F.col("action") != "updated"]),
            "actions",
        )

    def with_actions(self) -> DataFrame:
        """Return the merged table with each row's ``action``: kept, updated or inserted."""
        joined_df = join_by_key(
            self.after, self.actions(), self.key, "left", ["action"]
        )
        return joined_df.fillna({"action": "kept"})


def replace_matching(
    table: Table,
    delete_keys_df: DataFrame,
    incoming_df: DataFrame,
    key: Key,
    slices: Sequence[str] | None = None,
    notes: Mapping | None = None,
    based_on: TableVersion | None = None,
) -> None:
    """Atomically delete the rows whose key is in ``delete_keys_df`` and insert ``incoming_df``.

    Pass ``slices`` when the key determines the affected partitions, to avoid a full table scan.
    """
    version = based_on or table.latest()
    if not version.number:
        table.replace(incoming_df, notes=notes, based_on=version)
        return
    if slices is None:
        removed_df = join_by_key(
            table.read(version=version), delete_keys_df, key, "left_semi"
        )
        slices = table.slices_of(removed_df.unionByName(incoming_df))
    retained_df = join_by_key(
        table.read(slices, version), delete_keys_df, key, "left_anti"
    )
    table.replace(retained_df.unionByName(incoming_df), slices, notes, based_on=version)


def row_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each row whose count differs, with new minus old count in ``COUNT_DELTA_COLUMN``.

    Rows are compared on the columns of ``new_df``. ``shuffle`` optionally co-locates equal rows
    more cheaply than Spark's default shuffle.
    """
    signed_df = old_df.select(
        *new_df.columns, F.lit(-1).alias(COUNT_DELTA_COLUMN)
    ).union(new_df.select("*", F.lit(1)))
    signed_df = shuffle(signed_df) if shuffle else signed_df
    deltas_df = signed_df.groupBy(*new_df.columns).agg(
        F.sum(COUNT_DELTA_COLUMN).alias(COUNT_DELTA_COLUMN)
    )
    return deltas_df.filter(F.col(COUNT_DELTA_COLUMN) != 0)


def differing_slices(table: Table, old_df: DataFrame, new_df: DataFrame) -> list[str]:
    """Return the partitions in which two multisets of rows differ on the columns of ``new_df``.

    Each partition is compared by summing 128 bits of row hashes, so the rows aren't shuffled.
    """
    hash_inputs = [
        expr for name in new_df.columns for expr in (F.isnull(name), F.col(name))
    ]
    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)}

    def hash_with_sign(df: DataFrame, sign: int) -> DataFrame:
        hashed_df = df.select(table.layout.slice_name(), F.lit(sign), *hashes.values())
        return hashed_df.toDF("slice", "sign", *hashes)

    hash_halves = [
        F.shiftright(F.shiftleft(name, bits), 32) for name in hashes for bits in (0, 32)
    ]
    differs = F.greatest(
        *(F.sum(F.col("sign") * half) != 0 for half in hash_halves)
    ).alias("differs")
    comparison_df = (
        hash_with_sign(old_df, -1)
        .union(hash_with_sign(new_df, 1))
        .groupBy("slice")
        .agg(differs)
    )
    return sorted(row.slice for row in comparison_df.filter("differs").collect())


def changed_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Run :func:`row_changes` on differing partitions only. Use when most are unchanged."""
    slices = differing_slices(table, old_df, new_df)
    return row_changes(table.within(old_df, slices), table.within(new_df, slices))


def apply_changes(
    table: Table,
    changes_df: DataFrame,
    group_by_slice: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Apply the materialized output of :func:`row_changes` to the table.

    Columns after ``COUNT_DELTA_COLUMN`` aren't compared and only supply values for inserted rows.
    If there are no deletes, new rows are appended and nothing is rewritten. ``group_by_slice``
    optionally groups those rows by partition more cheaply than the table's default.
    """
    compare_columns = changes_df.columns[: changes_df.columns.index(COUNT_DELTA_COLUMN)]
    version = table.latest()
    deletes_df = changes_df.filter(F.col(COUNT_DELTA_COLUMN) < 0)

    def replicate_rows(df: DataFrame) -> DataFrame:
        return explode_range(df, "copy", F.lit(1), F.col(COUNT_DELTA_COLUMN)).drop(
            "copy", COUNT_DELTA_COLUMN
        )

    if not (slices := table.slices_of(changes_df)):
        return
    if deletes_df.isEmpty():
        inserts_df = replicate_rows(changes_df)
        if group_by_slice:
            table = table.for_grouped(True)
            inserts_df = group_by_slice(inserts_df)
        table.append(inserts_df)
        return
    existing_df = table.read(slices, version)
    extra_aggs = [
        F.min(name).alias(name)
        for name in existing_df.columns
        if name not in compare_columns
    ]

    def apply_deltas(df: DataFrame) -> DataFrame:
        matched_groups = join_by_key(
            df, deletes_df, compare_columns, "inner", [COUNT_DELTA_COLUMN]
        ).groupBy(*compare_columns)
        remaining_df = matched_groups.agg(
            *extra_aggs,
            (F.count("*") + F.min(COUNT_DELTA_COLUMN)).alias(COUNT_DELTA_COLUMN),
        )
        unmatched_df = join_by_key(df, deletes_df, compare_columns, "left_anti")
        return unmatched_df.unionByName(
            replicate_rows(changes_df.unionByName(remaining_df))
        )

    rewrite_keys(table, deletes_df, compare_columns, apply_deltas, slices, version)


def rewrite_keys(
    table: Table,
    saved: DataFrame,
    key: Key,
    transform: Callable[[DataFrame], DataFrame],
    slices: Sequence[str],
    based_on: TableVersion,
) -> None:
    """Rewrite the given partitions with a ``transform`` that affects only the keys in ``saved``.

    For large partitions, ``transform`` receives only the matching rows and a few Bloom filter false
    positives. The remaining rows are copied without a shuffle.
    """
    existing_df = table.read(slices, based_on)
    max_files = (
        _FILES_PER_SLICE * len(slices) + input_bytes(existing_df) / _LEAST_FILE_BYTES
    )
    if is_small(existing_df) or len(existing_df.inputFiles()) > max_files:
        table.replace(transform(existing_df), slices, based_on=based_on)
        return
    candidates_df, unmatched_df = bloom_split(existing_df, saved, key, saved.count())
    result_df = unmatched_df.unionByName(table.grouped(transform(candidates_df)))
    table.for_grouped(True).replace(result_df, slices, based_on=based_on)


def replace_with_diff(
    table: Table, old_df: DataFrame, new_df: DataFrame, based_on: TableVersion
) -> None:
    """Replace the stored rows ``old_df`` with ``new_df``, writing only the difference.

    Use only for distinct rows that never revert to an earlier state, such as increasing totals.
    """
    changes_df = row_changes(old_df, new_df).withColumn(
        COUNT_DELTA_COLUMN, F.col(COUNT_DELTA_COLUMN) < 0
    )
    table.amend(changes_df, COUNT_DELTA_COLUMN, based_on)
    table.compact(_FOLDERS_PER_SLICE)


def upsert_by_rank(
    table: Table,
    incoming_df: DataFrame,
    key: Key,
    order_by: Key,
    slices: Sequence[str],
    deleted: Column | None = None,
) -> None:
    """Upsert into ``slices``, keeping the first stored or incoming row per key by ``order_by``.

    A top-ranked row that matches ``deleted`` becomes a tombstone: hidden from reads but still
    ranked in later upserts. The upsert is idempotent and independent of arrival order. Only new
    top-ranked rows and the rows they supersede are written. Unless the partitions are small, only
    incoming keys are ranked.
    """
    version = table.latest()
    tombstone_flag = {} if deleted is None else {TOMBSTONE: deleted}
    if not version.folders.keys() & set(slices):
        table.replace(
            first_row_per_key(incoming_df, key, order_by).withColumns(tombstone_flag),
            slices,
            based_on=version,
        )
        return
    existing_df = table.read(slices, version, tombstones=True)
    with ExitStack() as stack:
        if not is_small(existing_df):
            incoming_df = stack.enter_context(
                materialized(first_row_per_key(incoming_df, key, order_by), "arrivals")
            )
            existing_df = join_by_key(
                existing_df, broadcast_if_small(incoming_df), key, "left_semi"
            )
        table.amend(
            _find_upsert_changes(existing_df, incoming_df, key, order_by).withColumns(
                tombstone_flag
            ),
            "is_held",
            version,
        )
    table.compact(_FOLDERS_PER_SLICE)


def _find_upsert_changes(
    stored: DataFrame, incoming_df: DataFrame, key: Key, order_by: Key
) -> DataFrame:
    """Return incoming rows that rank first per key, and superseded stored rows (``is_held``)."""
    is_existing = F.col("is_held")
    key_columns = {
        f"_key{i}": F.col(column) if isinstance(column, str) else column
        for i, column in enumerate(key)
    }
    combined_df = stored.withColumn("is_held", F.lit(True)).unionByName(
        incoming_df.withColumn("is_held", F.lit(False))
    )
    candidates_df = top_n_per_key(
        combined_df.withColumns(key_columns),
        list(key_columns),
        [~is_existing, *order_by],
        2,
    )
    is_top_ranked = (
        F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(*order_by, ~is_existing)
        )
        == 1
    )
    return (
        candidates_df.withColumn("wins", is_top_ranked)
        .filter(F.col("wins") != is_existing)
        .select(combined_df.columns)
    )


def append_new_rows(
    table: Table, incoming_df: DataFrame, slices: Sequence[str]
) -> None:
    """Append the distinct incoming rows not already in ``slices``, using null-safe equality."""
    if not table.exists():
        table.append(incoming_df.distinct())
        return
    with materialized(incoming_df.distinct(), "arrivals") as distinct_df:
        existing_df = join_by_key(
            table.read(slices),
            broadcast_if_small(distinct_df),
            distinct_df.columns,
            "left_semi",
        )
        table.append(
            join_by_key(distinct_df, existing_df, distinct_df.columns, "left_anti")
        )


def bulk_append_new_rows(
    table: Table, incoming_df: DataFrame, existing_dfs: Sequence[DataFrame], ranges: int
) -> None:
    """Append new rows like :func:`append_new_rows`, but in a single shuffle.

    ``existing_dfs`` must include every stored row that could also appear in ``incoming_df``.
    """
    flagged_dfs = (df.withColumn("is_held", F.lit(True)) for df in existing_dfs)
    combined_df = union_by_name(
        [incoming_df.withColumn("is_held", F.lit(False)), *flagged_dfs]
    )
    grouped = _repartition_by_slice_range(
        table, combined_df, incoming_df.columns, ranges
    ).groupBy("_slice", *incoming_df.columns)
    new_df = grouped.agg(F.max("is_held").alias("is_held")).filter(~F.col("is_held"))
    table.for_grouped(True).append(new_df.select(incoming_df.columns))


def distinct_by_slice(table: Table, df: DataFrame, ranges: int) -> DataFrame:
    """Deduplicate rows across ``ranges`` tasks, each covering only a few table partitions."""
    return (
        _repartition_by_slice_range(table, df, df.columns, ranges)
        .distinct()
        .drop("_slice")
    )


def _repartition_by_slice_range(
    table: Table, df: DataFrame, range_columns: Sequence[str], ranges: int
) -> DataFrame:
    with_slice_df = df.withColumn("_slice", table.layout.slice_name())
    return with_slice_df.repartitionByRange(ranges, "_slice", *range_columns)
