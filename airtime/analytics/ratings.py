"""Ratings analysis: gap interpolation, outlier detection and audience lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, from_ticks, integer_divide
from airtime.functions.measures import ratio
from airtime.operators.intervals import explode_time_units
from airtime.operators.name_maps import with_mapped_names
from airtime.operators.ratings import RATING_KEY
from airtime.operators.series import (
    RATED_SERIES_KEY,
    with_series_windows,
    audience_series,
)
from airtime.sources.catalog import Sources


def interpolate_gaps(audience: DataFrame, max_gap: int = 10) -> DataFrame:
    """Linearly interpolate each missing minute in gaps of at most ``max_gap`` minutes."""

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "distance": F.lead("minute_no").over(window) - F.col("minute_no"),
            "next_audience": F.lead("average_audience").over(window),
        }

    distance, step = F.col("distance"), F.col("step")
    weighted_sum = (
        F.col("average_audience") * (distance - step) + F.col("next_audience") * step
    )
    return (
        with_series_windows(
            audience_series(audience),
            RATED_SERIES_KEY,
            build_lead_columns,
            after=max_gap + 1,
        )
        .filter(distance.between(2, max_gap + 1))
        .withColumn("step", F.explode(F.sequence(F.lit(1), distance - 1)))
        .select(
            *RATED_SERIES_KEY,
            from_ticks(F.col("minute_no") + step, MINUTE).alias("event_minute"),
            from_ticks("minute_no", MINUTE).alias("previous_minute"),
            from_ticks(F.col("minute_no") + distance, MINUTE).alias("next_minute"),
            ratio(weighted_sum, distance).alias("filled_audience"),
        )
    )


def find_outliers(
    audience: DataFrame, radius: int = 5, factor: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Find minutes whose audience is more than ``factor`` times above or below the rolling median.

    The median covers ``radius`` minutes on each side, excluding the current minute. Minutes with
    fewer than ``min_neighbours`` measured neighbours or a median of zero are skipped.
    """
    value = F.col("average_audience")
    neighbour_count = F.size("around")

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        preceding = F.collect_list(value).over(window.rangeBetween(-radius, -1))
        following = F.collect_list(value).over(window.rangeBetween(1, radius))
        return {"around": F.concat(preceding, following)}

    median_low, median_high = (
        F.get("around", integer_divide(n, 2).cast("int"))
        for n in (neighbour_count - 1, neighbour_count)
    )
    twice_median = median_low + median_high
    is_spike = value * 2 > twice_median * factor
    is_dropout = value * 2 * factor < twice_median
    return (
        with_series_windows(
            audience_series(audience),
            RATED_SERIES_KEY,
            collect_neighbours,
            before=radius,
            after=radius,
        )
        # Wrap the sort in explode so it is not re-evaluated for each reference in the filter below.
        .withColumn("around", F.explode(F.array(F.sort_array("around"))))
        .filter(
            (neighbour_count >= min_neighbours)
            & (is_spike | is_dropout)
            & (twice_median > 0)
        )
        .select(
            *RATED_SERIES_KEY,
            "event_minute",
            F.when(is_spike, "spike").otherwise("dropout").alias("kind"),
            value,
            (twice_median.cast("double") / 2).alias("local_median"),
            neighbour_count.alias("neighbours"),
        )
    )


def compute_hourly_lift(extracted_hits: DataFrame, sources: Sources) -> DataFrame:
    """Compare mean audience with and without footage on air, per series and hour of day."""
    mapped_hits = with_mapped_names(
        extracted_hits.withColumnRenamed("media", "channel"), sources
    )
    join_key = ["event_minute", *RATED_SERIES_KEY]
    on_air_minutes = (
        explode_time_units(
            mapped_hits, "event_minute", "local_start", "local_stop", MINUTE
        )
        .select(*RATING_KEY)
        .toDF(*join_key)
        .distinct()
        .withColumn("on_air", F.lit(True))
    )
    audience = F.col("average_audience")
    on_air_audience = F.when(F.col("on_air"), audience)
    off_air_audience = F.when(F.isnull("on_air"), audience)
    return (
        audience_series(sources["audience_minutes"])
        .join(on_air_minutes, join_key, "left")
        .groupBy(*RATED_SERIES_KEY, F.hour("event_minute").alias("hour"))
        .agg(
            F.count(on_air_audience).alias("on_minutes"),
            F.count(off_air_audience).alias("off_minutes"),
            ratio(F.sum(on_air_audience), F.count(on_air_audience)).alias("on_avg"),
            ratio(F.sum(off_air_audience), F.count(off_air_audience)).alias("off_avg"),
        )
        .withColumn("lift", ratio(F.col("on_avg"), F.col("off_avg")))
    )
