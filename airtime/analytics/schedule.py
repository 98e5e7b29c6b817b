"""Time series analysis of consecutive aired minutes on each channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, date_of, from_ticks, integer_divide
from airtime.functions.labels import LIVE
from airtime.functions.measures import ratio
from airtime.functions.names import fold
from airtime.operators.minutes import MINUTES_PER_DAY
from airtime.operators.ranking import first_row_per_key
from airtime.operators.series import AIRED_SERIES_KEY, aired_series, with_series_windows


def find_unrated_runs(fact: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive aired minutes with no audience data (gaps and islands).

    Runs are computed per day and then merged across midnight. Each day's rated minutes are
    aggregated into a single row, which is used to derive ``channel_ever_rated``.
    """
    minute = F.col("minute_no")
    series = aired_series(
        fact, "client_id", F.isnotnull("average_audience").alias("rated")
    )
    daily_key = [integer_divide(minute, MINUTES_PER_DAY), *AIRED_SERIES_KEY, "rated"]
    daily_run_id = minute - F.row_number().over(
        Window.partitionBy(*daily_key).orderBy(minute)
    )
    daily_runs = (
        series.withColumn("run", F.when(~F.col("rated"), daily_run_id))
        .groupBy(*daily_key, "run")
        .agg(
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            F.count("*").alias("minutes"),
            F.collect_set("client_id").alias("clients"),
        )
    )
    series_window = Window.partitionBy(*AIRED_SERIES_KEY)
    unrated_minutes = F.when(~F.col("rated"), F.col("minutes"))
    run_id = F.col("last") - F.sum(unrated_minutes).over(series_window.orderBy("first"))
    clients = F.array_distinct(F.flatten(F.collect_set("clients")))
    return (
        daily_runs.withColumns(
            {"run": run_id, "ever": F.max("rated").over(series_window)}
        )
        .filter(~F.col("rated"))
        .groupBy(*AIRED_SERIES_KEY, "run")
        .agg(
            from_ticks(F.min("first"), MINUTE).alias("first_minute"),
            from_ticks(F.max("last"), MINUTE).alias("last_minute"),
            F.sum("minutes").alias("minutes"),
            F.size(clients).cast("bigint").alias("clients"),
            F.max("ever").alias("channel_ever_rated"),
        )
        .drop("run")
    )


def find_peak_windows(fact: DataFrame, window_size: int = 15) -> DataFrame:
    """Find the most watched ``window_size`` consecutive rated minutes per channel and day."""
    rated = aired_series(
        fact.dropna(subset="average_audience"), "average_audience", "is_live"
    )

    def build_rolling_totals(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(0, window_size - 1)
        return {
            "minutes": F.count("*").over(frame),
            "audience": F.sum("average_audience").over(frame),
            "live_minutes": F.count_if(F.col("is_live") == LIVE).over(frame),
        }

    full_windows = (
        with_series_windows(
            rated, AIRED_SERIES_KEY, build_rolling_totals, after=window_size - 1
        )
        .filter(F.col("minutes") == window_size)
        .withColumn("start_minute", from_ticks("minute_no", MINUTE))
        .withColumn("day", date_of("start_minute"))
    )
    peaks = first_row_per_key(
        full_windows, [*AIRED_SERIES_KEY, "day"], [F.desc("audience"), "start_minute"]
    )
    average = (F.col("audience").cast("double") / window_size).alias("audience_avg")
    return peaks.select(
        *AIRED_SERIES_KEY, "day", "start_minute", average, "live_minutes"
    )


def compute_sport_transitions(fact: DataFrame) -> DataFrame:
    """Compute minute-to-minute sport transition probabilities and audience retention."""
    audience = F.col("average_audience")
    series = aired_series(
        fact.dropna(subset="sport"),
        fold("sport").alias("from_sport"),
        F.when(audience >= 0, audience).alias("before"),
    )

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        leads = {
            "next_minute": "minute_no",
            "to_sport": "from_sport",
            "after": "before",
        }
        return {name: F.lead(column).over(window) for name, column in leads.items()}

    both_rated = F.isnotnull("before") & F.isnotnull("after")
    audience_before, audience_after = (
        F.sum(F.when(both_rated, F.col(name))) for name in ("before", "after")
    )
    transitions = (
        with_series_windows(series, AIRED_SERIES_KEY, build_lead_columns, after=1)
        .filter(F.col("next_minute") == F.col("minute_no") + 1)
        .groupBy("market", "from_sport", "to_sport")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(both_rated).alias("rated_steps"),
            ratio(audience_after, audience_before).alias("retention"),
        )
    )
    probability = F.col("steps") / F.sum("steps").over(
        Window.partitionBy("market", "from_sport")
    )
    return transitions.withColumn("probability", probability).select(
        "market",
        "from_sport",
        "to_sport",
        "steps",
        "probability",
        "rated_steps",
        "retention",
    )
