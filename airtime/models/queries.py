"""Ready-to-run model queries over a folder of source tables.

Each predictive model trains on data before a cut-off and also scores the held-out data after it,
so its error can be measured from the output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtime.models import audience, feeds, medals
from airtime.operators.assets import build_assets, extract_metadata_values
from airtime.plans.derived import derive_detections, derive_minute_fact
from airtime.scratch import create_scratch_store
from airtime.sources.catalog import Sources

RATINGS_CUT_OFF = datetime(2024, 3, 11)
LABELS_CUT_OFF = datetime(2024, 3, 10)


def fit_audience_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed audience and a baseline fitted on channel, hour and date."""
    return audience.fit_baseline(Sources.in_folder(spark, folder)["audience_minutes"])


def forecast_hourly_audience(
    spark: SparkSession, folder: str, cut_off: datetime = RATINGS_CUT_OFF
) -> DataFrame:
    """Forecast each channel's hourly audience after the cut-off from its earlier ratings."""
    return audience.forecast_hourly(
        Sources.in_folder(spark, folder)["audience_minutes"], cut_off
    )


def estimate_unrated_audience(
    spark: SparkSession, folder: str, cut_off: datetime = RATINGS_CUT_OFF
) -> DataFrame:
    """Estimate audiences for unrated aired minutes and write them to a separate table."""
    minute_fact = derive_minute_fact(Sources.in_folder(spark, folder))
    estimates = create_scratch_store(spark).table("audience_estimates")
    estimates.replace(audience.estimate_minute_audience(minute_fact, cut_off))
    return estimates.read()


def cluster_feeds_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Group feeds into four clusters with similar programming."""
    return feeds.cluster_feeds(derive_detections(Sources.in_folder(spark, folder)))


def predict_medal_flag(
    spark: SparkSession, folder: str, cut_off: datetime = LABELS_CUT_OFF
) -> DataFrame:
    """Predict medal probabilities for assets that reports exclude for lack of a valid flag."""
    sources = Sources.in_folder(spark, folder)
    return medals.predict_medal_probabilities(
        build_assets(sources), extract_metadata_values(sources), cut_off
    )
