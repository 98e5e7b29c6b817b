"""Range joins of whole detections to ratings by country and channel, without the name mappings.

A detection matches every rating whose timestamp is between its floored start and floored stop.
Full timestamps are compared, so no midnight split is needed and ratings need not be minute-aligned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import (
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_to,
    seconds_between,
    to_ticks,
)
from airtime.functions.names import fold
from airtime.operators.intervals import explode_range
from airtime.operators.joins import detached
from airtime.operators.minutes import (
    HIT_IDS,
    expand_minutes,
    minute_range,
    seconds_in_minute,
    with_epoch_seconds,
)
from airtime.operators.ratings import (
    RATING_VALUES,
    keyed_ratings,
    with_rating_join_keys,
)

_BUCKET_WIDTH = 10 * MINUTE
_SERIES_KEY = ["rated_territory", "rated_channel"]
_SPAN_KEY = ["first_minute", "last_minute", *_SERIES_KEY]
_DETECTION_COLUMNS = (*HIT_IDS, "country", "channel", "local_start", "local_stop")


def join_ratings_in_span(detections: DataFrame, audience: DataFrame) -> DataFrame:
    """Return one row per detection and matching rating, with the seconds viewed.

    An unmatched detection produces one row with its full duration and a null minute.
    """
    rated, unrated = _split_rated_and_unrated(with_epoch_seconds(detections), audience)
    duration = seconds_between("local_start", "local_stop")
    combined = rated.unionByName(
        unrated.withColumn("seconds", duration), allowMissingColumns=True
    )
    seconds_with_audience = F.when(
        F.col("average_audience").isNotNull(), F.col("seconds")
    )
    return combined.select(
        *_DETECTION_COLUMNS,
        "event_minute",
        F.col("seconds").alias("viewer_seconds"),
        seconds_with_audience.alias("viewer_seconds_with_audience"),
        *RATING_VALUES,
    )


def fallback_candidates(detections: DataFrame, audience: DataFrame) -> DataFrame:
    """Return each detection's rated minutes, falling back to clock minutes if it has none."""
    first, last = minute_range()
    valid_detections = with_epoch_seconds(detections).filter(first <= last)
    rated, unrated = _split_rated_and_unrated(valid_detections, audience)
    fallback = expand_minutes(unrated).withColumn(
        "seconds", seconds_in_minute(F.col("minute_no") * 60)
    )
    return rated.unionByName(fallback, allowMissingColumns=True).select(
        *_DETECTION_COLUMNS,
        "event_minute",
        F.col("seconds").alias("detection_seconds"),
        *RATING_VALUES,
    )


def market_as_country(detections: DataFrame) -> DataFrame:
    """Overwrite the feed's country with its market name, for providers that rate by market."""
    return detections.withColumn("country", F.col("market"))


def compare_market_as_country_matches(
    extracted: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count the extracted hits that match a rating before and after :func:`market_as_country`."""
    country_cols = ["old_country", "country"]
    remapped = market_as_country(extracted.withColumn("old_country", F.col("country")))
    candidates = (
        _with_span(remapped)
        .withColumns(
            {
                "rated_channel": fold("media"),
                **{name: fold(name) for name in country_cols},
            }
        )
        .withColumn(
            "rated_territory", F.explode(F.array_distinct(F.array(*country_cols)))
        )
    )
    rated_spans = _spans_with_ratings(candidates, audience).withColumn(
        "is_rated", F.lit(True)
    )
    matches_old, matches_new = (
        F.col("rated_territory").eqNullSafe(F.col(name)) for name in country_cols
    )
    return (
        candidates.join(rated_spans, _SPAN_KEY, "left")
        .groupBy("client_id", *country_cols)
        .agg(
            F.count_if(matches_new).alias("detections"),
            F.count_if(matches_old & F.col("is_rated")).alias("rated_before"),
            F.count_if(matches_new & F.col("is_rated")).alias("rated_after"),
        )
    )


def _with_span(df: DataFrame) -> DataFrame:
    first = floor_to("local_start", MINUTE)
    last = floor_to("local_stop", MINUTE)
    return df.withColumns({"first_minute": first, "last_minute": last})


def _bucketed_range_join(spans: DataFrame, ratings: DataFrame, how: str) -> DataFrame:
    """Run the range join as an equi-join on time buckets. Each rating is in exactly one bucket."""
    first = F.col("first_minute")
    last = F.col("last_minute")
    bucketed_spans = explode_range(
        spans, "bucket", to_ticks(first, _BUCKET_WIDTH), to_ticks(last, _BUCKET_WIDTH)
    )
    keys = {name: f"{name}_of_rating" for name in ("bucket", *_SERIES_KEY)}
    bucketed_ratings = ratings.withColumn(
        "bucket", to_ticks("event_minute", _BUCKET_WIDTH)
    ).withColumnsRenamed(keys)
    keys_match = [F.col(left) == F.col(right) for left, right in keys.items()]
    return bucketed_spans.join(
        bucketed_ratings, [*keys_match, F.col("event_minute").between(first, last)], how
    )


def _spans_with_ratings(spans: DataFrame, audience: DataFrame) -> DataFrame:
    rating_keys = keyed_ratings(audience).drop(*RATING_VALUES).distinct()
    return detached(
        _bucketed_range_join(spans, rating_keys, "left_semi")
        .select(*_SPAN_KEY)
        .distinct()
    )


def _split_rated_and_unrated(
    detections: DataFrame, audience: DataFrame
) -> tuple[DataFrame, DataFrame]:
    spans = _with_span(with_rating_join_keys(detections, "country"))
    epoch_micros = to_ticks("event_minute", MICROSECOND).cast("decimal(18,0)")
    epoch_seconds = epoch_micros / (SECOND // MICROSECOND)
    rated = _bucketed_range_join(spans, keyed_ratings(audience), "inner")
    return (
        rated.withColumn("seconds", seconds_in_minute(epoch_seconds)),
        spans.join(_spans_with_ratings(spans, audience), _SPAN_KEY, "left_anti"),
    )
