"""Derive the load's tables directly from the sources, for jobs that publish other outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtime.clients import Clients
from airtime.functions.labels import STANDARD_RULES, LabelRules
from airtime.operators.assets import build_assets
from airtime.operators.detections import build_detections
from airtime.operators.midnight import is_split, drop_superseded
from airtime.operators.minutes import (
    RANGE_ID_COLUMN,
    rated_candidates_by_range,
    candidate_minutes_for_channels,
    exact_candidates,
    estimate_time_range_count,
)
from airtime.operators.overlaps import EXACT_RULE, SHARED_RULE
from airtime.operators.sizing import (
    prepare_lookup,
    broadcast_if_allowed,
    repartition_if_small,
)
from airtime.scratch import materialize
from airtime.sources.catalog import Sources


def derive_assets(sources: Sources, clients: Clients = None) -> DataFrame:
    """Build the assets as a lookup table for joining to hits."""
    return prepare_lookup(build_assets(sources, clients), "assets")


def saved_assets_of(sources: Sources, clients: Clients = None) -> DataFrame:
    """Build and materialize the assets for jobs that reuse them."""
    return materialize(build_assets(sources, clients), "assets")


def derive_detections(
    sources: Sources,
    assets: DataFrame | None = None,
    rules: LabelRules = STANDARD_RULES,
) -> DataFrame:
    """Build the detections for the given assets, defaulting to all clients' assets."""
    assets = derive_assets(sources) if assets is None else broadcast_if_allowed(assets)
    return build_detections(
        sources.replacing(hits=repartition_if_small(sources["hits"])), assets, rules
    )


def derive_time_range_count(sources: Sources) -> int | None:
    """Estimate how many time-range partitions, if any, to use to resolve all hits' minutes."""
    return estimate_time_range_count(sources["hits"], sources["audience_minutes"])


def derive_candidates(sources: Sources) -> DataFrame:
    """Build the candidate minutes, before overlap resolution."""
    return candidate_minutes_for_channels(derive_detections(sources), sources)


def derive_minute_fact(
    sources: Sources, channels: Sequence[str] | None = None
) -> DataFrame:
    """Select one detection per market, channel and minute, for some or all display channels."""
    if channels is not None or not (num_ranges := derive_time_range_count(sources)):
        return SHARED_RULE.resolve(
            candidate_minutes_for_channels(
                derive_detections(sources), sources, channels
            )
        )
    assets = saved_assets_of(sources)
    # Filter to split hits first, so that finding them doesn't join every hit to the assets.
    split_detections = derive_detections(
        sources.replacing(hits=sources["hits"].filter(is_split())), assets
    )
    detections = drop_superseded(
        derive_detections(sources, assets), among=split_detections
    )
    candidates = rated_candidates_by_range(detections, assets, sources, num_ranges)
    return SHARED_RULE.resolve(candidates, dealt_by=[RANGE_ID_COLUMN]).drop(
        RANGE_ID_COLUMN
    )


def derive_minute_fact_in_ranges(sources: Sources, num_ranges: int | None) -> DataFrame:
    """Like :func:`derive_minute_fact`, but partitioned by time range as in a load.

    Use :func:`derive_time_range_count` to choose ``num_ranges``.
    """
    return SHARED_RULE.resolve(
        candidate_minutes_for_channels(
            derive_detections(sources), sources, ranges=num_ranges
        )
    )


def derive_exact_minute_fact(sources: Sources) -> DataFrame:
    """Build the minute fact from exact overlap seconds, ignoring midnight and boundary rules."""
    return EXACT_RULE.resolve(exact_candidates(derive_detections(sources), sources))
