"""Expand detections into one candidate row per aired minute, with display names and ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    date_of,
    from_ticks,
    to_ticks,
    integer_divide,
)
from airtime.functions.names import fold
from airtime.functions.seconds import credited_seconds, overlap_seconds
from airtime.operators.bucketed_ratings import BucketedRatings
from airtime.operators.codes import CodeBook, shuffled_narrow
from airtime.operators.detections import (
    AIR_TIME_COLUMNS,
    LOCATION_COLUMNS,
    with_feed,
    with_medal_flag,
)
from airtime.operators.distances import encode_time_offsets, decode_time_offsets
from airtime.operators.intervals import explode_time_units, prune_to_days
from airtime.operators.joins import union_by_name
from airtime.operators.midnight import split_into_day_segments, drop_superseded
from airtime.operators.name_maps import with_mapped_names
from airtime.operators.ranking import first_row_per_key
from airtime.operators.ratings import (
    RATING_KEY,
    RATING_VALUES,
    keyed_ratings,
    with_rating_join_keys,
    rating_key,
)
from airtime.operators.reports import filter_channels
from airtime.operators.sizing import prepare_lookup, broadcast_if_small, is_small
from airtime.scratch import materialize
from airtime.sources.catalog import Sources

MINUTES_PER_DAY = DAY // MINUTE
HIT_IDS = ("client_id", "hit_id", "asset_id")
FACT_COLUMNS = (
    *HIT_IDS,
    *LOCATION_COLUMNS,
    "channel",
    *AIR_TIME_COLUMNS,
    "sport",
    "discipline",
    "event",
    "medal_ceremony",
    "source_start",
    "source_stop",
    "is_prime",
    "is_live",
    "event_minute",
    "detection_seconds",
    *RATING_VALUES,
)
# The subset of fact columns that identifies a minute's winning hit and its measures.
WINNER_COLUMNS = (
    "market",
    "channel",
    "event_minute",
    *HIT_IDS,
    "detection_seconds",
    "average_audience",
)

# Hot key threshold and sample fraction. A rating key sampled this often has hundreds of duplicates.
_FLOOD_SIGHTINGS, _FLOOD_SAMPLE = 4, 0.01

# Minute and rating rows per partition (about 200 MB to sort), and the sample fraction to count them.
_ROWS_PER_RANGE, _RANGE_SAMPLE = 500_000, 0.01

# Holds the ID of a row's time range, which determines its partition.
RANGE_ID_COLUMN = "_part"

# Sentinel bound beyond the epoch minute of any timestamp.
_UNBOUNDED = 2**40


def with_epoch_seconds(rows: DataFrame) -> DataFrame:
    """Add the local start and stop as epoch seconds, so per-minute work uses integer arithmetic."""
    return rows.withColumns(
        {
            "start_second": to_ticks("local_start", SECOND),
            "stop_second": to_ticks("local_stop", SECOND),
        }
    )


def minute_range() -> tuple[Column, Column]:
    """Return the first and last epoch minute of a row from :func:`with_epoch_seconds`.

    Both fall on the start date, because only the stop's time of day is used.
    """
    start_minute = integer_divide(F.col("start_second"), 60)
    stop_minute = integer_divide(F.col("stop_second"), 60)
    return (
        start_minute,
        start_minute - start_minute % MINUTES_PER_DAY + stop_minute % MINUTES_PER_DAY,
    )


def seconds_in_minute(minute_start: Column) -> Column:
    """Return the seconds credited to a minute, for a row from :func:`with_epoch_seconds`."""
    return credited_seconds(F.col("start_second"), F.col("stop_second"), minute_start)


def expand_minutes(rows: DataFrame) -> DataFrame:
    """Emit one row per ``event_minute`` in :func:`minute_range`, including both bounds."""
    first_minute, last_minute = minute_range()
    return (
        with_epoch_seconds(rows)
        .withColumn(
            "minute_no",
            F.explode(
                F.when(
                    first_minute <= last_minute, F.sequence(first_minute, last_minute)
                )
            ),
        )
        .withColumn("event_minute", from_ticks("minute_no", MINUTE))
    )


def rated_minutes(
    segments: DataFrame, audience: DataFrame | BucketedRatings
) -> DataFrame:
    """Expand segments into minutes, left join their ratings and add ``detection_seconds``.

    A partially aired first or last minute is prorated only if it has a rating. An unrated minute
    of a multi-minute segment counts as 60 seconds.
    """
    seconds_columns = {
        "if_rated": seconds_in_minute(F.col("minute_no") * 60),
        "if_not": seconds_in_minute(F.lit(None)),
    }
    minutes = expand_minutes(segments).withColumns(seconds_columns)
    if isinstance(audience, BucketedRatings):
        minutes = audience.attach_to(minutes)
    else:
        ratings = keyed_ratings(audience).withColumn("is_rated", F.lit(True))
        minutes = minutes.join(ratings, RATING_KEY, "left")
    seconds = F.when(F.col("is_rated"), F.col("if_rated")).otherwise(F.col("if_not"))
    return minutes.withColumn("detection_seconds", seconds).select(*FACT_COLUMNS)


def estimate_time_range_count(airings: DataFrame, audience: DataFrame) -> int | None:
    """Estimate how many time range partitions are needed to sort minutes and ratings in memory.

    ``airings`` holds the local times of the relevant hits, or of a superset. Returns ``None`` for
    small input, or if a single minute would overflow a partition: only a join can split that skew.
    """
    if is_small(airings):
        return None
    sample = _sample_minutes(airings, audience)
    total, max_per_minute = (
        sample.groupBy("event_minute")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not total or max_per_minute / _RANGE_SAMPLE > _ROWS_PER_RANGE:
        return None
    return range_count_for_rows(total / _RANGE_SAMPLE, airings.sparkSession)


def _sample_minutes(airings: DataFrame, audience: DataFrame) -> DataFrame:
    sampled_airings = airings.select("local_start", "local_stop").sample(
        _RANGE_SAMPLE, seed=0
    )
    sampled_ratings = (
        audience.select("event_minute").dropna().sample(_RANGE_SAMPLE, seed=0)
    )
    return (
        expand_minutes(split_into_day_segments(sampled_airings))
        .select("event_minute")
        .union(sampled_ratings)
    )


def _compute_range_bounds(sources: Sources, ranges: int) -> list[int]:
    """Return epoch-minute bounds that split all time into about ``ranges`` balanced partitions."""
    sample = _sample_minutes(sources["hits"], sources["audience_minutes"])
    epoch_minutes = sample.select(to_ticks("event_minute", MINUTE).alias("minute_no"))
    probabilities = [index / ranges for index in range(ranges)]
    quantiles = epoch_minutes.approxQuantile(
        "minute_no", probabilities, relativeError=0.05 / ranges
    )
    return [-_UNBOUNDED, *sorted({*map(int, quantiles[1:])} or {0}), _UNBOUNDED]


def _with_range_id(
    rows: DataFrame, name: str, epoch_minute: Column, bounds: Sequence[int]
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=bounds, inputCol="_minute", outputCol=name, handleInvalid="keep"
    )
    bucketed = bucketizer.transform(rows.withColumn("_minute", epoch_minute))
    return bucketed.withColumn(name, F.col(name).cast("int")).drop("_minute")


def in_time_ranges(saved: DataFrame) -> DataFrame:
    """Range-partition materialized minutes by ``event_minute``. Assumes few rows per slot."""
    ranges = range_count_for_rows(saved.count(), saved.sparkSession)
    return shuffled_narrow(
        saved, lambda rows: rows.repartitionByRange(ranges, "event_minute")
    )


def range_count_for_rows(rows: float, spark: SparkSession) -> int:
    """Return a partition count that uses all cores and lets each task sort its rows in memory."""
    return max(math.ceil(rows / _ROWS_PER_RANGE), spark.sparkContext.defaultParallelism)


def rated_candidates(
    segments: DataFrame,
    audience: DataFrame,
    ranges: int,
    existing_facts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the :func:`rated_minutes` that can win, partitioned into ``ranges`` time ranges.

    A minute's rating and all its candidates share a partition, so one shuffle is enough to attach
    ratings, rank candidates and write the winners by day. ``existing_facts`` pass through
    unchanged, with extra partitions added to fit them. See :func:`estimate_time_range_count` for
    choosing ``ranges``.
    """
    codebook = CodeBook(union_by_name([segments, *existing_facts]))
    ranges += sum(df.count() for df in existing_facts) // _ROWS_PER_RANGE
    candidates = expand_minutes(codebook.encode(segments)).withColumn(
        "detection_seconds", F.lit(None)
    )
    ratings = (
        keyed_ratings(audience)
        .dropna(subset=RATING_KEY)
        .withColumn("is_rating", F.lit(True))
    )
    encoded = union_by_name(
        [candidates, *map(codebook.encode, (ratings, *existing_facts))]
    )
    partitioned = codebook.decode(encoded.repartitionByRange(ranges, "event_minute"))
    return _with_detection_seconds(_with_lowest_rating(partitioned, RATING_KEY))[
        list(FACT_COLUMNS)
    ]


def rated_candidates_by_range(
    detections: DataFrame, assets: DataFrame, sources: Sources, ranges: int
) -> DataFrame:
    """Return :func:`rated_candidates` for detections of stored assets, with ``RANGE_ID_COLUMN``.

    The encoding dictionaries are built from feeds and assets, so detections are computed only
    once. Each is shuffled to every range it overlaps and only then exploded into minutes.
    """
    bounds = _compute_range_bounds(sources, ranges)
    sources = without_repeats(sources)
    feeds = _index_feeds(sources)
    codebook = CodeBook(with_medal_flag(assets))
    name_columns = [*LOCATION_COLUMNS, "channel"]
    series_key = ["rated_territory", "rated_channel"]
    first_minute, last_minute = minute_range()
    base_columns = {"local_stop": "local_start"}

    mapped = detections.drop(*name_columns).join(
        feeds.select("media_id", "_feed"), "media_id"
    )
    segments = codebook.encode(split_into_day_segments(mapped.drop("media_id")))
    with_first_range = _with_range_id(
        with_epoch_seconds(segments), "_first", first_minute, bounds
    )
    range_id = F.explode(
        F.when(first_minute <= last_minute, F.sequence("_first", "_last"))
    )
    segments = _with_range_id(with_first_range, "_last", last_minute, bounds).select(
        *segments.columns, range_id.alias(RANGE_ID_COLUMN)
    )

    canonical_feeds = feeds.filter(F.col("_feed") == F.col("_rated_with")).select(
        *series_key, "_feed"
    )
    ratings = keyed_ratings(sources["audience_minutes"]).dropna(subset=RATING_KEY)
    ratings = (
        ratings.join(canonical_feeds, series_key)
        .drop(*series_key)
        .withColumn("is_rating", F.lit(True))
    )
    ratings = _with_range_id(
        ratings, RANGE_ID_COLUMN, to_ticks("event_minute", MINUTE), bounds
    )

    range_start, range_stop = (
        F.get(F.lit(bounds), F.col(RANGE_ID_COLUMN) + offset) for offset in (0, 1)
    )
    aired_minutes = F.sequence(
        F.greatest(first_minute, range_start), F.least(last_minute, range_stop - 1)
    )
    encoded = union_by_name([encode_time_offsets(segments, base_columns), ratings])
    partitioned = (
        with_epoch_seconds(
            decode_time_offsets(
                encoded.repartitionById(len(bounds) - 1, RANGE_ID_COLUMN), base_columns
            )
        )
        .join(feeds.select("_feed", "_rated_with"), "_feed", "left")
        .withColumn(
            "minute_no", F.explode_outer(F.when(F.isnull("is_rating"), aired_minutes))
        )
        .withColumn(
            "event_minute", F.coalesce("event_minute", from_ticks("minute_no", MINUTE))
        )
    )
    rated = _with_lowest_rating(
        partitioned, ["event_minute", "_rated_with", RANGE_ID_COLUMN]
    )
    decoded = codebook.decode(rated).join(
        feeds.select("_feed", *name_columns), "_feed", "left"
    )
    minutes = _with_detection_seconds(
        decoded.withColumn("detection_seconds", F.lit(None))
    )
    return minutes.select(*FACT_COLUMNS, RANGE_ID_COLUMN)


def _index_feeds(sources: Sources) -> DataFrame:
    """Assign a surrogate key, ``_feed``, to each combination of feed and mapped names.

    ``_rated_with`` is the smallest ``_feed`` among those that share a ratings series.
    """
    locations = with_feed(
        sources["media_sources"].select("media_id").distinct(), sources
    )
    locations = locations.select(
        "media_id", *LOCATION_COLUMNS, F.col("media").alias("channel")
    )
    mapped = with_mapped_names(locations, sources).distinct()
    feeds = materialize(
        mapped.withColumn("_feed", F.monotonically_increasing_id()), "feeds"
    )
    canonical_feed = F.min("_feed").over(
        Window.partitionBy("rated_territory", "rated_channel")
    )
    return broadcast_if_small(
        materialize(feeds.withColumn("_rated_with", canonical_feed), "rated-feeds")
    )


def _with_lowest_rating(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Given a union of minutes and ratings, return each minute with its key's lowest rating."""
    rating_window = (
        Window.partitionBy(*key)
        .orderBy(*map(F.asc_nulls_last, ("is_rating", *sorted(RATING_VALUES))))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_rated = F.first("is_rating").over(rating_window)
    rating_columns = {
        name: F.when(is_rated, F.first(name).over(rating_window)).otherwise(F.col(name))
        for name in RATING_VALUES
    }
    return rows.withColumns(rating_columns | {"is_rated": is_rated}).filter(
        F.isnull("is_rating")
    )


def _with_detection_seconds(minutes: DataFrame) -> DataFrame:
    credited = seconds_in_minute(
        F.when(F.col("is_rated"), to_ticks("event_minute", SECOND))
    )
    seconds = F.coalesce("detection_seconds", credited)
    return with_epoch_seconds(minutes).withColumn("detection_seconds", seconds)


def mapped_day_segments(detections: DataFrame, sources: Sources) -> DataFrame:
    """Map display names, then split at midnight, so that names are looked up once per hit."""
    return split_into_day_segments(with_mapped_names(detections, sources))


def standalone_candidates(detections: DataFrame, sources: Sources) -> DataFrame:
    """Return candidate minutes for every detection, including superseded versions of a hit."""
    return rated_minutes(
        mapped_day_segments(detections, sources), sources["audience_minutes"]
    )


def candidate_minutes(detections: DataFrame, sources: Sources) -> DataFrame:
    """Return candidate minutes for non-superseded detections, before overlaps are resolved."""
    return standalone_candidates(drop_superseded(detections), sources)


def without_repeats(
    sources: Sources, ties: Sequence[str] = RATING_VALUES, saved: bool = False
) -> Sources:
    """Deduplicate the ratings and channel map, dropping rows that can't win a minute.

    If a minute has several ratings, the lowest by the ``ties`` columns wins. Deduplicating first
    prevents join fan-out but costs an extra shuffle, so a large ratings table is deduplicated only
    if it has hot keys. Set ``saved`` to materialize the deduplicated tables for jobs that read
    them repeatedly.
    """
    audience, deduplicated = sources["audience_minutes"], {}
    if is_small(audience) or _has_hot_keys(audience):
        sort_order = list(map(F.asc_nulls_last, sorted(ties)))
        deduplicated["audience_minutes"] = first_row_per_key(
            audience, rating_key(), sort_order
        )
    deduplicated["channel_map"] = sources["channel_map"].distinct()
    if saved:
        deduplicated = {
            name: materialize(df, name) for name, df in deduplicated.items()
        }
    return sources.replacing(**deduplicated)


def _has_hot_keys(audience: DataFrame) -> bool:
    keyed = audience.dropna(subset=["event_minute", "territory", "channel"])
    key_counts = keyed.sample(_FLOOD_SAMPLE, seed=0).groupBy(*rating_key()).count()
    return not key_counts.filter(F.col("count") >= _FLOOD_SIGHTINGS).isEmpty()


def filter_referenced_ratings(mapped: DataFrame, audience: DataFrame) -> DataFrame:
    """Filter ratings to the territory and channel pairs referenced by ``mapped``."""
    series = prepare_lookup(
        mapped.select("rated_territory", "rated_channel").distinct(), "series"
    )
    join_condition = [
        fold(name) == F.col(f"rated_{name}") for name in ("territory", "channel")
    ]
    return audience.join(series, join_condition, "left_semi")


def candidate_minutes_for_channels(
    detections: DataFrame,
    sources: Sources,
    channels: Sequence[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Return the :func:`candidate_minutes` needed to select the winners on ``channels``.

    Candidates are ranked within a display channel, so other channels needn't be expanded or rated.
    For ``ranges``, see :func:`rated_candidates`.
    """
    if channels is not None:
        channel_map = filter_channels(sources["channel_map"], channels, "display_name")
        join_condition = fold("channel") == fold("audience_name")
        audience = sources["audience_minutes"].join(
            channel_map, join_condition, "left_semi"
        )
        sources = sources.replacing(audience_minutes=audience)
    sources = without_repeats(sources)
    mapped = filter_channels(
        with_mapped_names(drop_superseded(detections), sources), channels
    )
    segments = split_into_day_segments(mapped)
    ratings = sources["audience_minutes"]
    return (
        rated_candidates(segments, ratings, ranges)
        if ranges
        else rated_minutes(segments, ratings)
    )


def rate_minutes_from_buckets(
    detections: DataFrame,
    sources: Sources,
    ratings: BucketedRatings,
    ranges: int | None = None,
) -> DataFrame:
    """Compute :func:`candidate_minutes_for_channels` using bucketed ratings.

    Outdated days fall back to the source ratings. With ``ranges``, only the minutes' keys are
    joined to the buckets, so full rows are shuffled once.
    """
    mapping_sources = sources.replacing(channel_map=sources["channel_map"].distinct())
    segments = up_to_date_segments = mapped_day_segments(
        drop_superseded(detections), mapping_sources
    )
    if outdated_days := ratings.outdated_days:
        source_ratings = prune_to_days(
            sources["audience_minutes"], "event_minute", outdated_days
        )
        source_ratings = without_repeats(
            sources.replacing(audience_minutes=source_ratings)
        )["audience_minutes"]
        is_outdated = date_of("local_start").isin(
            *map(date.fromisoformat, outdated_days)
        )
        up_to_date_segments = segments.filter(~is_outdated)
    if ranges:
        matched_ratings = ratings.claimed_by(expand_minutes(up_to_date_segments))
        return rated_candidates(
            segments,
            (
                matched_ratings.unionByName(source_ratings)
                if outdated_days
                else matched_ratings
            ),
            ranges,
        )
    rated = rated_minutes(up_to_date_segments, ratings)
    return (
        rated.union(rated_minutes(segments.filter(is_outdated), source_ratings))
        if outdated_days
        else rated
    )


def unmapped_minutes(detections: DataFrame, audience: DataFrame) -> DataFrame:
    """Rate minutes by monitored market and channel name, without name mapping or midnight split."""
    return rated_minutes(with_rating_join_keys(detections, "market"), audience)


def exact_candidates(detections: DataFrame, sources: Sources) -> DataFrame:
    """Return candidate minutes with exact ``aired_seconds``, across any number of days."""
    sources = without_repeats(sources, ties=("average_audience", "share"))
    mapped = with_mapped_names(detections, sources)
    minutes = explode_time_units(
        mapped, "event_minute", "local_start", "local_stop", MINUTE
    )
    aired_seconds = overlap_seconds(
        F.col("local_start"), F.col("local_stop"), F.col("event_minute")
    )
    return minutes.join(
        keyed_ratings(sources["audience_minutes"]), RATING_KEY, "left"
    ).select(
        "market",
        "channel",
        "event_minute",
        *HIT_IDS,
        "sport",
        "local_start",
        "utc_start",
        aired_seconds.alias("aired_seconds"),
        "average_audience",
        "share",
    )
