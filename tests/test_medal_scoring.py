"""Tests for scoring assets in a Spark session already used by other jobs."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from airtime.models.medals import predict_medal_probabilities
from airtime.operators.assets import build_assets, extract_metadata_values
from tests.tables import at, make_metadata_rows, values


def test_assets_are_scored_after_a_job_has_observed_metrics(spark, make_sources):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    # The events and medal flags are synthetic test data.
    samples = [("Final", "yes"), ("Heat", "no")] * 3 + [
        ("Final", "?"),
        ("Heat", "?"),
        (None, "?"),
    ]
    sources = make_sources(
        source_assets=[(asset_id, 1, at("00:00")) for asset_id in range(len(samples))],
        metadata_values=[
            row
            for asset_id, (event, flag) in enumerate(samples)
            for row in make_metadata_rows(asset_id, events=event, medal_ceremony=flag)
        ],
    )
    scored_df = predict_medal_probabilities(
        build_assets(sources), extract_metadata_values(sources), at("12:00")
    )
    final, heat, blank = (
        prob for _, prob in values(scored_df, "asset_id", "medal_probability")
    )
    assert final > 0.9 and heat < 0.1 and blank == 0.5
