"""Letting some clients' fresh minutes compete with the minutes that other clients have stored.

The cost follows what can be contested, not the rivals' history. Their slices of other days aren't
opened, a Bloom filter of the fresh slots thins the rest before the shuffle, and only slot and
seconds are shuffled. What is written are the rivals' days that lose a minute and the loaded
clients' days that differ from the stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtime.operators.bloom import bloom_anti_join, bloom_filter
from airtime.operators.intervals import collect_distinct_days
from airtime.operators.joins import join_by_key, union_by_name
from airtime.operators.minutes import in_time_ranges
from airtime.operators.overlaps import OverlapRule
from airtime.plans.upserts import differing_slices, row_changes
from airtime.scratch import materialize
from airtime.sources.store import Table, TableVersion


def resolve_client_conflicts(
    table: Table,
    version: TableVersion,
    clients: Sequence[int] | None,
    incoming_df: DataFrame,
    rule: OverlapRule,
    boundary_table: Table | None = None,
    in_ranges: bool = False,
) -> tuple[DataFrame, Sequence | None]:
    """Resolve conflicts with other clients and return the rows and partitions to overwrite.

    ``incoming_df`` holds the loaded clients' materialized winning rows. ``boundary_table`` holds
    other clients' boundary winners, which also displace lower-ranked incoming rows. Set
    ``in_ranges`` if ``incoming_df`` was materialized in time ranges; the result is then grouped by
    day, ready to be written.
    """
    losers_df, affected_slices = _find_losers(
        table, version, clients, incoming_df, rule, boundary_table, in_ranges
    )
    winners_df = rule.remaining(
        _drop_losers(table, incoming_df, losers_df, rule, in_ranges)
    )
    changed_df, slices = _diff_client_slices(table, version, clients, winners_df)
    if affected_slices:
        retained_df = _drop_losers(
            table, table.read(affected_slices, version), losers_df, rule, in_ranges
        )
        return changed_df.unionByName(retained_df), [*slices, *affected_slices]
    return changed_df, slices


def preview_changes(
    table: Table,
    clients: Sequence[int] | None,
    incoming_df: DataFrame,
    rule: OverlapRule,
    in_ranges: bool = False,
) -> DataFrame:
    """Return the row changes that :func:`resolve_client_conflicts` would produce.

    For other clients, only the losing rows are compared.
    """
    version = table.latest()
    losers_df, affected_slices = _find_losers(
        table, version, clients, incoming_df, rule, None, in_ranges
    )
    winners_df = rule.remaining(
        _drop_losers(table, incoming_df, losers_df, rule, in_ranges)
    )
    new_df, slices = _diff_client_slices(table, version, clients, winners_df)
    old_df = table.read(slices, version)
    join_key = [*rule.slot(), "client_id"]
    if affected_slices:
        candidates_df = bloom_filter(
            table.read(affected_slices, version), losers_df, join_key, losers_df.count()
        )
        old_df = old_df.union(
            join_by_key(candidates_df, losers_df, join_key, "left_semi")
        )
    return row_changes(old_df, new_df, in_time_ranges if in_ranges else None)


def _drop_losers(
    table: Table,
    df: DataFrame,
    losers_df: DataFrame | None,
    rule: OverlapRule,
    in_ranges: bool,
) -> DataFrame:
    join_key = [*rule.slot(), "client_id"]
    if losers_df is None:
        return df
    if not in_ranges:
        return join_by_key(df, losers_df, join_key, "left_anti")
    return bloom_anti_join(df, losers_df, join_key, table.grouped)


def _diff_client_slices(
    table: Table, version: TableVersion, clients: Sequence[int] | None, df: DataFrame
) -> tuple[DataFrame, Sequence | None]:
    """Return the rows and names of the clients' partitions that differ from the stored ones."""
    if not (client_slices := version.slices(clients)):
        return df, clients
    changed_slices = differing_slices(table, table.read(client_slices, version), df)
    return table.within(df, changed_slices), changed_slices


def _find_losers(
    table: Table,
    version: TableVersion,
    clients: Sequence[int] | None,
    incoming_df: DataFrame,
    rule: OverlapRule,
    boundary_table: Table | None,
    in_ranges: bool,
) -> tuple[DataFrame | None, set[str]]:
    """Return both sides' materialized losing rows and the other clients' partitions they affect.

    The DataFrame is ``None`` if there is nothing to conflict with.
    """
    existing_dfs = []
    other_slices = version.folders.keys() - version.slices(clients)
    if other_slices and (
        other_slices := set(
            version.slices(
                other_slices, collect_distinct_days(incoming_df, "event_minute")
            )
        )
    ):
        existing_dfs.append(
            rule.contestable(table.read(other_slices, version), incoming_df)
        )
    if boundary_table:
        existing_dfs.append(
            boundary_table.read(
                boundary_table.latest().folders.keys() - map(str, clients)
            )
        )
    if not existing_dfs:
        return None, set()

    def partition_by_time_range(conflicts_df: DataFrame) -> DataFrame:
        return in_time_ranges(materialize(conflicts_df, "duels"))

    existing_df = union_by_name(existing_dfs)
    losers_df = (
        rule.many_losers(incoming_df, existing_df, partition_by_time_range)
        if in_ranges
        else rule.losers(incoming_df, existing_df)
    )
    losers_df = materialize(losers_df, "losers")
    return losers_df, other_slices and other_slices.intersection(
        table.slices_of(losers_df)
    )
