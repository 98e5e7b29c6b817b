"""Streaming jobs over ratings: upserting delivered files and joining ratings with hits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtime.functions.clock import DAY, HOUR, MINUTE, interval, to_ticks
from airtime.functions.seconds import overlap_seconds
from airtime.operators.bloom import bloom_filter
from airtime.operators.codes import CodeBook
from airtime.operators.detections import extract_hits
from airtime.operators.intervals import explode_time_units
from airtime.operators.joins import union_by_name
from airtime.operators.minutes import range_count_for_rows
from airtime.operators.name_maps import with_mapped_names
from airtime.operators.ratings import (
    accepted_ratings,
    keyed_ratings,
    newest_first,
    rating_key,
    parse_rating_lines,
    rejected_ratings,
    parse_ratings,
)
from airtime.operators.sizing import broadcast_if_small
from airtime.plans.deliveries import QUARANTINE
from airtime.plans.upserts import bulk_append_new_rows, append_new_rows, upsert_by_rank
from airtime.scratch import materialized
from airtime.sources.catalog import Sources
from airtime.sources.store import Store, Table, by_day
from airtime.streaming.batches import (
    JournaledBatch,
    append_idempotent,
    for_each_batch,
    append_to_journal,
)

_SERIES_KEYS = ["rated_territory", "rated_channel"]
_JOIN_KEYS = ["minute", *_SERIES_KEYS]
_HIT_COLUMNS = ["client_id", "hit_id", "local_start", "local_stop"]
_RATING_COLUMNS = ["event_minute", "average_audience"]

# Minimum batch size at which the savings from fewer, narrower shuffles outweigh the setup cost.
_LARGE_BATCH_ROWS = 200_000


def upsert_deliveries(files: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the latest delivered record for each rating into ``delivered_audience``.

    Stored rows track their source file and line, so a late older file can't overwrite newer data.
    """
    ratings = parse_ratings(parse_rating_lines(files))
    table = store.table("delivered_audience", by_day("event_minute"))
    table.ensure(accepted_ratings(ratings).schema)
    quarantine = store.table(QUARANTINE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, "ratings") as parsed_ratings:
            append_idempotent(quarantine, rejected_ratings(parsed_ratings), batch_id)
            valid_ratings = accepted_ratings(parsed_ratings)
            upsert_by_rank(
                table,
                valid_ratings,
                rating_key(),
                newest_first(),
                table.slices_of(valid_ratings),
            )

    return for_each_batch(ratings, store, "delivered_audience", process_batch)


def match_hits_with_ratings(
    hits: DataFrame, audience: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Append each distinct hit-rating overlap to ``rated_hits``, regardless of arrival order.

    Both streams are exploded to one row per overlapped minute and journaled. Each batch joins its
    new hits to all ratings so far, and its new ratings to the hits from earlier batches.
    """
    journal = store.table("hits_and_ratings", by_day("minute"))
    matches_table = store.table("rated_hits", by_day("event_minute"))
    mapped_hits = with_mapped_names(
        extract_hits(sources.replacing(hits=hits)).withColumnRenamed(
            "media", "channel"
        ),
        sources,
    )
    ratings = keyed_ratings(audience).withColumn(
        "until", F.col("event_minute") + interval(MINUTE)
    )
    combined = union_by_name(
        [
            _select_hits(
                explode_time_units(
                    mapped_hits, "minute", "local_start", "local_stop", MINUTE
                )
            ),
            _select_ratings(
                explode_time_units(ratings, "minute", "event_minute", "until", MINUTE)
            ),
        ]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        num_rows = batch.count()
        num_ranges = (
            range_count_for_rows(num_rows, store.spark)
            if num_rows >= _LARGE_BATCH_ROWS
            else None
        )
        journaled = append_to_journal(
            journal,
            batch.select(*_SERIES_KEYS, "minute", *_HIT_COLUMNS, *_RATING_COLUMNS),
            batch_id,
            num_ranges,
        )
        # A rating that starts in the last minute of a day can overlap a hit on the next day.
        previous_days = [str(date.fromisoformat(day) - DAY) for day in journaled.slices]
        days = sorted({*journaled.slices, *previous_days})
        if num_ranges:
            _match_large_batch(journaled, matches_table, days, num_ranges)
            return
        with materialized(journaled.new, "arrivals") as incoming:
            earlier = journaled.earlier.join(
                broadcast_if_small(incoming), _JOIN_KEYS, "left_semi"
            )
            pairs = _join_by_minute(incoming, earlier.unionByName(incoming)).union(
                _join_by_minute(earlier, incoming)
            )
            append_new_rows(matches_table, _select_matches(pairs), days)

    return for_each_batch(
        combined.dropna(subset=_JOIN_KEYS), store, "rated_hits", process_batch
    )


def _match_large_batch(
    batch: JournaledBatch, matches_table: Table, days: list[str], num_ranges: int
) -> None:
    """Find and append a large batch's overlaps with a single join on dictionary-encoded names.

    A Bloom filter prunes most rows from hours outside the batch.
    """
    series_hour_key = [to_ticks("minute", HOUR), *_SERIES_KEYS]
    approx_num_keys = batch.new.agg(
        F.approx_count_distinct(F.xxhash64(*series_hour_key))
    ).first()[0]

    def prune_to_batch_hours(df: DataFrame) -> DataFrame:
        return bloom_filter(df, batch.new, series_hour_key, approx_num_keys)

    codebook = CodeBook(batch.new)
    encoded = codebook.encode(
        union_by_name(
            [
                batch.new.withColumn("is_new", F.lit(True)),
                prune_to_batch_hours(batch.earlier),
            ]
        )
    )
    join_keys = encoded.drop(*_HIT_COLUMNS, *_RATING_COLUMNS, "is_new").columns
    hits = (
        encoded.dropna(subset="hit_id")
        .drop(*_RATING_COLUMNS)
        .withColumnRenamed("is_new", "is_new_hit")
    )
    ratings = encoded.dropna(subset="event_minute").drop(*_HIT_COLUMNS)
    matches = _select_matches(
        codebook.decode(hits.join(ratings, join_keys).filter("is_new_hit OR is_new"))
    )
    existing_dfs = []
    if matches_table.exists():
        series_columns = dict(zip(_SERIES_KEYS, map(F.col, ("territory", "channel"))))
        until = F.col("event_minute") + interval(MINUTE)
        existing_matches = matches_table.read(days).withColumns(
            series_columns | {"until": until}
        )
        existing_minutes = explode_time_units(
            existing_matches, "minute", "event_minute", "until", MINUTE
        )
        existing_dfs = [prune_to_batch_hours(existing_minutes).select(matches.columns)]
    bulk_append_new_rows(matches_table, matches, existing_dfs, num_ranges)


def _select_hits(df: DataFrame) -> DataFrame:
    return df.dropna(subset="hit_id").select(*_JOIN_KEYS, *_HIT_COLUMNS)


def _select_ratings(df: DataFrame) -> DataFrame:
    return df.dropna(subset="event_minute").select(*_JOIN_KEYS, *_RATING_COLUMNS)


def _join_by_minute(hits: DataFrame, ratings: DataFrame) -> DataFrame:
    return _select_hits(hits).join(_select_ratings(ratings), _JOIN_KEYS)


def _select_matches(pairs: DataFrame) -> DataFrame:
    aired_seconds = overlap_seconds(
        F.col("local_start"), F.col("local_stop"), F.col("event_minute")
    )
    return pairs.filter(aired_seconds > 0).select(
        "client_id",
        "hit_id",
        F.col("rated_territory").alias("territory"),
        F.col("rated_channel").alias("channel"),
        "event_minute",
        "average_audience",
        aired_seconds.alias("aired_seconds"),
    )
