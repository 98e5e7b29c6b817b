"""Overlap resolution: choose one detection when several cover the same minute."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import DAY, HOUR, MINUTE, to_ticks
from airtime.functions.names import fold
from airtime.operators import bloom
from airtime.operators.assets import ASSET_FIELDS
from airtime.operators.joins import join_by_key
from airtime.operators.ranking import first_row_per_key

# Time granularities for the Bloom filter key, finest first.
_SCREENING_UNITS = (MINUTE, 10 * MINUTE, HOUR, DAY)


def on_boundary() -> Column:
    """Check whether the detection stops exactly as the row's minute starts, covering none of it."""
    return F.coalesce(F.col("local_stop") == F.col("event_minute"), F.lit(False))


@dataclass(frozen=True)
class OverlapRule:
    """Deduplicates rows per *slot* (place, channel and minute); the highest ``seconds`` wins.

    Ties are broken by preferring non-boundary rows, then the lowest client and hit id, then
    the lowest values of the other columns in alphabetical order. A winning boundary row is
    dropped afterwards and is not replaced by the next-ranked row.
    """

    place: str = "market"
    seconds: str = "detection_seconds"
    per_client: bool = False
    has_boundary_rows: bool = True
    has_rows_without_minute: bool = False

    def slot(self) -> list[Column]:
        """Return the deduplication key. Nulls compare as equal."""
        keys = [F.col("event_minute"), fold(self.place), fold("channel")]
        return [*keys, F.col("client_id")] if self.per_client else keys

    def order(self, columns: Sequence[str]) -> list[Column | str]:
        """Return the sort order within a slot, winner first."""
        # Asset fields are determined by asset_id, which sorts before all of them. Excluding them
        # doesn't affect the result and lets Spark prune them when a query doesn't select them.
        excluded = {
            self.seconds,
            "event_minute",
            "client_id",
            "hit_id",
            *ASSET_FIELDS.values(),
        }
        tiebreakers = [
            F.asc_nulls_last(name) for name in sorted(set(columns) - excluded)
        ]
        return [
            F.desc(self.seconds),
            self._removed(),
            "client_id",
            "hit_id",
            *tiebreakers,
        ]

    def winners(self, candidates: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
        """Return the top row per slot, including boundary rows. Rows with a null minute are kept.

        ``dealt_by`` names the columns the input is already partitioned by, which avoids another
        shuffle. They must be functionally dependent on the slot key.
        """
        keys = [*self.slot(), *dealt_by]
        order = self.order(candidates.drop(*dealt_by).columns)
        if not self.has_rows_without_minute:
            return first_row_per_key(candidates, keys, order)
        has_minute = F.col("event_minute").isNotNull()
        return first_row_per_key(
            candidates.filter(has_minute), keys, order
        ).unionByName(candidates.filter(~has_minute))

    def remaining(self, winners: DataFrame) -> DataFrame:
        """Drop boundary rows from the winners."""
        return winners.filter(~self._removed())

    def resolve(self, candidates: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
        """Select the winner of each slot, then drop boundary rows."""
        return self.remaining(self.winners(candidates, dealt_by))

    def contestable(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Filter existing rows to those that may share a slot with the materialized incoming rows.

        A Bloom filter is applied before any shuffle, so a few false positives remain. If
        per-minute keys would exceed its capacity, it uses the finest time granularity that fits.
        """
        minute, *other_keys = self.slot()
        keys = [[to_ticks(minute, unit), *other_keys] for unit in _SCREENING_UNITS]
        counts = incoming.agg(
            *(F.approx_count_distinct(F.xxhash64(*key)) for key in keys)
        ).first()
        index = next(
            (i for i, count in enumerate(counts) if count <= bloom.CAPACITY), -1
        )
        return bloom.bloom_filter(existing, incoming, keys[index], counts[index])

    def losers(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """The slot and losing ``client_id`` wherever fresh winners meet other clients' rows."""
        output_cols = ("client_id", self.place, "channel", "event_minute")

        def with_rank(df: DataFrame) -> DataFrame:
            rank = F.struct(-F.col(self.seconds), self._removed(), "client_id")
            return df.filter(F.col("event_minute").isNotNull()).select(
                *output_cols, rank.alias("rank")
            )

        existing_rank = F.col("rank").alias("held")
        joined = join_by_key(
            with_rank(incoming),
            with_rank(existing),
            self.slot(),
            "inner",
            [existing_rank],
        )
        return joined.withColumn(
            "client_id", F.greatest("rank", "held")["client_id"]
        ).select(*output_cols)

    def many_losers(
        self,
        incoming: DataFrame,
        existing: DataFrame,
        shuffle: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return :meth:`losers` without duplicates. ``shuffle`` must co-locate each minute's rows."""
        output_cols = ("client_id", self.place, "channel", "event_minute")

        def with_flags(df: DataFrame, is_existing: bool) -> DataFrame:
            flags = self._removed().alias("is_removed"), F.lit(is_existing).alias(
                "is_held"
            )
            return df.filter(F.col("event_minute").isNotNull()).select(
                *output_cols, self.seconds, *flags
            )

        rank = F.struct(-F.col(self.seconds), "is_removed", "client_id")
        is_existing = F.col("is_held")
        window = Window.partitionBy(*self.slot())
        best_existing, best_incoming = (
            F.min(F.when(side, rank)).over(window)
            for side in (is_existing, ~is_existing)
        )
        combined = shuffle(
            with_flags(incoming, False).union(with_flags(existing, True))
        )
        is_outranked = rank > F.when(is_existing, best_incoming).otherwise(
            best_existing
        )
        return (
            combined.withColumn("loses", is_outranked)
            .filter("loses")
            .select(*output_cols)
        )

    def _removed(self) -> Column:
        return on_boundary() if self.has_boundary_rows else F.lit(False)


SHARED_RULE = OverlapRule()
PER_CLIENT_RULE = OverlapRule(per_client=True)
EXACT_RULE = OverlapRule(seconds="aired_seconds", has_boundary_rows=False)
BY_COUNTRY_RULE = OverlapRule(place="country")
RATED_BY_COUNTRY_RULE = OverlapRule(
    "country", "viewer_seconds", has_rows_without_minute=True
)


def resolve_sequentially(candidates: DataFrame, clients: Sequence[int]) -> DataFrame:
    """Resolve overlaps as if ``clients`` were loaded one by one, in order, into an empty table.

    Order matters because a winning boundary row clears its slot for the next client. Slots are
    independent, so the loads are simulated per slot, over one row per client, and the table
    is written once instead of once per client.
    """
    window = Window.partitionBy(*SHARED_RULE.slot()).orderBy(
        *SHARED_RULE.order(candidates.columns)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load_order = F.array_position(
        F.lit(list(clients)).cast("array<bigint>"), F.col("client_id")
    )
    candidate = F.struct(
        load_order.alias("turn"), "rank", on_boundary().alias("empties")
    )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        return F.when(acc < candidate["rank"], acc).when(
            ~candidate["empties"], candidate["rank"]
        )

    winning_rank = F.aggregate(
        F.sort_array("claims"), F.lit(None).cast("int"), merge_candidate
    )
    return (
        PER_CLIENT_RULE.winners(candidates.filter(load_order > 0))
        .withColumn("rank", F.row_number().over(window))
        .withColumn("claims", F.collect_list(candidate).over(full_window))
        .filter(F.col("rank") == winning_rank)
        .drop("rank", "claims")
    )
