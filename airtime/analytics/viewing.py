"""Airtime and audience from the minute fact table by day, region, event, hit and UTC minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, date_of, floor_to, to_ticks
from airtime.functions.labels import LIVE, PRIME
from airtime.functions.measures import ratio, viewer_hours
from airtime.functions.names import fold, normalize_columns
from airtime.operators.joins import join_by_key, union_by_name
from airtime.operators.midnight import HIT_KEY
from airtime.operators.ranking import top_n_per_key
from airtime.operators.reports import CONTENT_COLUMNS
from airtime.scratch import materialize

# Local start hour of each daypart.
DAYPARTS = {
    "night": 0,
    "morning": 6,
    "afternoon": 12,
    "early evening": 17,
    "prime": 19,
    "late": 23,
}


def _weighted_mean(value_column: str, weight_column: str) -> Column:
    effective_weight = F.when(F.isnotnull(value_column), F.col(weight_column))
    return ratio(
        F.sum(F.col(value_column) * F.col(weight_column)), F.sum(effective_weight)
    )


def build_seconds_weighted_report(exact_fact: DataFrame) -> DataFrame:
    """Report hours and audience weighted by aired seconds.

    ``counted_hours`` is the whole-minute total for comparison, which overstates short airings.
    """
    seconds = F.col("aired_seconds")
    audience = F.col("average_audience")

    def sum_as_hours(duration_seconds: Column) -> Column:
        return F.sum(duration_seconds).cast("double") / 3600

    return exact_fact.groupBy(
        "client_id", *normalize_columns("market", "channel", "sport")
    ).agg(
        (F.count("*") / 60).alias("counted_hours"),
        sum_as_hours(seconds).alias("aired_hours"),
        sum_as_hours(F.when(audience.isNotNull(), seconds).otherwise(0)).alias(
            "rated_hours"
        ),
        sum_as_hours(audience * seconds).alias("viewer_hours"),
        _weighted_mean("average_audience", "aired_seconds").alias("audience_avg"),
        _weighted_mean("share", "aired_seconds").alias("share_avg"),
    )


def compute_daily_trend(fact: DataFrame) -> DataFrame:
    """Compute daily airtime per client and channel, with cumulative and 7-day viewer hours."""
    channel_key = ["client_id", "market", "channel"]
    day = date_of("event_minute").alias("day")
    daily = fact.groupBy("client_id", *normalize_columns("market", "channel"), day).agg(
        F.count("*").alias("aired_minutes"),
        F.count("average_audience").alias("rated_minutes"),
        F.zeroifnull(F.sum("average_audience")).alias("audience"),
    )
    window = Window.partitionBy(*channel_key).orderBy(F.unix_date("day"))
    previous_day_minutes = F.zeroifnull(
        F.sum("aired_minutes").over(window.rangeBetween(-1, -1))
    )
    return daily.withColumns(
        {
            "viewer_hours": viewer_hours(F.col("audience")),
            "viewer_hours_to_date": viewer_hours(F.sum("audience").over(window)),
            "viewer_hours_7d": viewer_hours(
                F.sum("audience").over(window.rangeBetween(-6, 0))
            ),
            "minutes_change": F.col("aired_minutes") - previous_day_minutes,
        }
    ).drop("audience")


def build_geographic_rollup(fact: DataFrame) -> DataFrame:
    """Roll up client totals globally (depth 0) and by region (1), market (2) and channel (3)."""
    dimensions = ["region", "market", "channel"]
    counts = {
        "aired_minutes": F.count("*"),
        "live_minutes": F.count_if(F.col("is_live") == LIVE),
        "prime_minutes": F.count_if(F.col("is_prime") == PRIME),
    }
    per_asset = fact.groupBy(
        "client_id", *normalize_columns(*dimensions), "asset_id"
    ).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("average_audience").alias("audience"),
    )
    grouping_sets = [
        ["client_id", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    totals = per_asset.groupingSets(grouping_sets, "client_id", *dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in counts),
        F.count_distinct("asset_id").alias("assets"),
        viewer_hours(F.sum("audience")).alias("viewer_hours"),
    )
    totals = materialize(totals, "rollup")
    depth = F.col("depth")
    parents = totals.filter(depth < len(dimensions)).withColumn("depth", depth + 1)
    parent_dimensions = [
        F.when(depth > level, F.col(name)) for level, name in enumerate(dimensions, 1)
    ]
    join_key = ["client_id", "depth", *parent_dimensions]
    joined = join_by_key(
        totals, parents, join_key, "left", [F.col("aired_minutes").alias("of_parent")]
    )
    share = ratio(F.col("aired_minutes"), F.col("of_parent")).alias("share_of_parent")
    return joined.select(
        "client_id", "depth", *dimensions, *counts, "assets", "viewer_hours", share
    )


def get_top_events(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most watched events per client and market, with their peak minutes."""
    peak_sort_key = F.struct("average_audience", -to_ticks("event_minute", MINUTE))
    events = (
        fact.dropna(subset=["market", "event", "average_audience"])
        .groupBy("client_id", *normalize_columns("market", *CONTENT_COLUMNS))
        .agg(
            F.count("*").alias("rated_minutes"),
            F.sum("average_audience").alias("audience"),
            F.max("average_audience").alias("peak_audience"),
            F.max_by("event_minute", peak_sort_key).alias("peak_minute"),
        )
    )
    order_by = [F.desc("audience"), *map(F.asc_nulls_last, CONTENT_COLUMNS)]
    return top_n_per_key(events, ["client_id", "market"], order_by, top_n).select(
        "client_id",
        "market",
        "rank_no",
        *CONTENT_COLUMNS,
        "rated_minutes",
        viewer_hours(F.col("audience")).alias("viewer_hours"),
        "peak_audience",
        "peak_minute",
    )


def compute_hit_metrics(detections: DataFrame, fact: DataFrame) -> DataFrame:
    """Aggregate audience and rating points per hit, including hits with no credited minutes."""
    seconds = F.col("detection_seconds")
    credited = fact.filter(seconds > 0).select(
        *HIT_KEY, seconds, "average_audience", "tv_rating"
    )
    return (
        union_by_name([credited, detections.select(*HIT_KEY)])
        .groupBy(*HIT_KEY)
        .agg(
            F.count(seconds).alias("minutes_won"),
            F.zeroifnull(F.sum(seconds)).alias("seconds_won"),
            _weighted_mean("average_audience", "detection_seconds").alias(
                "audience_avg"
            ),
            F.max("average_audience").alias("audience_max"),
            (F.sum(F.col("tv_rating") * seconds).cast("double") / 60).alias(
                "rating_points"
            ),
        )
    )


def compute_global_audience_curve(exact_fact: DataFrame) -> DataFrame:
    """Sum each client's audience across markets per UTC minute and flag daily peaks."""
    utc_offset = F.col("local_start") - F.col("utc_start")
    utc_minute = floor_to(F.col("event_minute") - utc_offset, MINUTE).alias(
        "utc_minute"
    )
    curve = (
        exact_fact.dropna(subset="utc_start")
        .groupBy("client_id", utc_minute)
        .agg(
            F.count("*").alias("channel_minutes"),
            F.count("average_audience").alias("rated_minutes"),
            F.count_distinct(fold("market")).alias("markets"),
            F.sum("average_audience").alias("total_audience"),
        )
    )
    total = F.col("total_audience")
    daily_window = Window.partitionBy("client_id", date_of("utc_minute")).orderBy(
        total.desc(), "utc_minute"
    )
    flagged = curve.withColumn(
        "is_daily_peak", total.isNotNull() & (F.row_number().over(daily_window) == 1)
    )
    return flagged.withColumn("total_audience", total.cast("double"))


def compute_daypart_totals(fact: DataFrame) -> DataFrame:
    """Aggregate airtime and audience by the daypart of each aired minute.

    The prime flag is based on the airing's start time, so ``flagged_prime`` shows where it
    differs from the minute's daypart.
    """
    hour = F.hour("event_minute")
    daypart_cases = [
        F.when(hour >= start_hour, name) for name, start_hour in DAYPARTS.items()
    ]
    daypart = F.coalesce(*reversed(daypart_cases))
    return fact.groupBy(
        "client_id", *normalize_columns("market", "channel"), daypart.alias("daypart")
    ).agg(
        F.count("*").alias("aired_minutes"),
        F.count_if(F.col("is_prime") == PRIME).alias("flagged_prime"),
        ratio(F.sum("average_audience"), F.count("average_audience")).alias(
            "audience_avg"
        ),
        viewer_hours(F.sum("average_audience")).alias("viewer_hours"),
    )


def allocate_proportional_credit(exact_candidates: DataFrame) -> DataFrame:
    """Allocate minutes and viewer hours among clients in proportion to their aired seconds.

    A client's weight for a minute is the duration of its longest airing within that minute.
    """
    slot_key = ["event_minute", "market", "channel"]
    seconds = F.col("seconds")
    client_slot_key = [
        "event_minute",
        *normalize_columns("market", "channel"),
        "client_id",
    ]
    client_minutes = exact_candidates.groupBy(*client_slot_key).agg(
        F.max("aired_seconds").alias("seconds"),
        F.min("average_audience").alias("audience"),
    )
    credit_share = ratio(seconds, F.sum(seconds).over(Window.partitionBy(*slot_key)))
    return (
        client_minutes.withColumn("part", credit_share)
        .groupBy("client_id", "market", "channel")
        .agg(
            F.count("*").alias("claimed_minutes"),
            F.count_if(F.col("part") < 1).alias("contested_minutes"),
            F.sum("part").alias("credited_minutes"),
            viewer_hours(F.sum(F.col("audience") * F.col("part"))).alias(
                "viewer_hours"
            ),
        )
    )
