"""Audience models. Effects are multiplicative, so every model is additive on the log scale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import HOUR, date_of, floor_to, timestamp
from airtime.functions.labels import LIVE, MEDAL
from airtime.functions.measures import ratio
from airtime.functions.names import fold
from airtime.models.effects import fit_effects
from airtime.operators.series import RATED_SERIES_KEY, audience_series
from airtime.scratch import materialize

# Free-text sport names are hashed into this many buckets to bound the size of the model.
SPORT_EFFECTS = 512


def _audience_from_log(log_audience: Column) -> Column:
    """Invert ``log1p``, clamp at zero and round to four decimals to match measured audiences."""
    return F.round(F.expm1(F.greatest(log_audience, F.lit(0.0))), 4)


def fit_baseline(audience: DataFrame) -> DataFrame:
    """Fit series, day and hour effects, and return the observed and expected hourly audience."""
    time_cols = [
        date_of("event_minute").alias("day"),
        F.hour("event_minute").alias("hour"),
    ]
    hourly = (
        audience_series(audience)
        .filter(F.col("average_audience") > 0)
        .groupBy(*RATED_SERIES_KEY, *time_cols)
        .agg(
            F.count("*").alias("weight"),
            F.avg(F.log("average_audience")).alias("target"),
        )
    )
    hourly = materialize(hourly.withColumn("day_no", F.unix_date("day")), "cells")
    model = fit_effects(hourly, RATED_SERIES_KEY, ["day_no", "hour"])
    return hourly.join(model.levels, RATED_SERIES_KEY).select(
        *RATED_SERIES_KEY,
        "day",
        "hour",
        F.col("weight").alias("minutes"),
        F.exp("target").alias("observed"),
        F.exp(F.col("level") + model.shared).alias("expected"),
    )


def forecast_hourly(audience: DataFrame, train_until: datetime) -> DataFrame:
    """Forecast hourly audience from ``train_until`` on by series, hour and weekday, with actuals.

    The target is each hour's mean log audience, which is robust to a minute in the wrong unit.
    """
    audience_col = F.col("average_audience")
    hourly = (
        audience_series(audience)
        .groupBy(*RATED_SERIES_KEY, floor_to("event_minute", HOUR).alias("hour_start"))
        .agg(
            ratio(F.sum(audience_col), F.count("*")).alias("actual_audience"),
            F.avg(F.log1p(audience_col)).alias("target"),
            F.lit(1).alias("weight"),
        )
        .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    )
    hourly = materialize(hourly, "hours")
    is_train = F.col("hour_start") < timestamp(train_until)
    model = fit_effects(
        hourly.filter(is_train), RATED_SERIES_KEY, ["hour", "weekday"], ridge=0.1
    )
    return (
        hourly.filter(~is_train)
        .join(model.levels, RATED_SERIES_KEY)
        .select(
            *RATED_SERIES_KEY,
            "hour_start",
            F.col("cells").alias("history_hours"),
            "actual_audience",
            _audience_from_log(F.col("level") + model.shared).alias(
                "forecast_audience"
            ),
        )
    )


def estimate_minute_audience(
    minute_fact: DataFrame, train_until: datetime
) -> DataFrame:
    """Estimate the audience of every aired minute that is unrated or after the training period.

    Features are channel, hour, weekday, sport and the live and medal flags. A channel with no
    training data falls back to its market's mean intercept, then to the mean over all markets.
    """
    audience_col = F.col("average_audience")
    channel_key = ["market_key", "channel_key"]
    factors = {
        "hour": F.hour("event_minute"),
        "weekday": F.weekday("event_minute"),
        "sport": F.pmod(F.xxhash64(fold("sport")), SPORT_EFFECTS),
        "live": F.col("is_live") == LIVE,
        "medal": F.col("medal_ceremony").eqNullSafe(MEDAL),
    }
    output_cols = ["market", "channel", "event_minute", "client_id"]
    minutes = minute_fact.dropna(subset=["market", "channel"]).select(
        *output_cols,
        fold("market").alias("market_key"),
        fold("channel").alias("channel_key"),
        F.when(audience_col >= 0, audience_col).alias("actual_audience"),
        *(expr.cast("int").alias(name) for name, expr in factors.items()),
    )
    minutes = materialize(minutes, "minutes")
    is_rated = F.isnotnull("actual_audience")
    is_train = is_rated & (F.col("event_minute") < timestamp(train_until))
    train_df = (
        minutes.filter(is_train)
        .groupBy(*channel_key, *factors)
        .agg(
            F.count("*").alias("weight"),
            F.avg(F.log1p("actual_audience")).alias("target"),
        )
    )
    model = fit_effects(
        materialize(train_df, "cells"), channel_key, list(factors), ridge=2.0
    )
    market_means = model.levels.groupBy("market_key").agg(
        F.avg("level").alias("market_level")
    )
    global_mean = market_means.agg(F.avg("market_level")).first()[0] or 0.0
    intercept = F.coalesce("level", "market_level", F.lit(global_mean))
    return (
        minutes.filter(~is_train)
        .join(model.levels, channel_key, "left")
        .join(market_means, "market_key", "left")
        .select(
            *output_cols,
            F.when(is_rated, "test").otherwise("unrated").alias("role"),
            "actual_audience",
            _audience_from_log(intercept + model.shared).alias("estimated_audience"),
        )
    )
