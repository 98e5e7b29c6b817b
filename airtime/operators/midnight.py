"""Split detections at local midnight so that each segment belongs to one broadcast date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import (
    DAY,
    SECOND,
    at_time,
    crosses_midnight,
    interval,
    start_of_day,
)
from airtime.operators.sizing import prepare_lookup, is_small
from airtime.scratch import materialize

HIT_KEY = ["client_id", "hit_id"]


def is_split() -> Column:
    """Return whether a detection stops exactly one local calendar day after it starts."""
    return crosses_midnight("local_start", "local_stop")


def midnight_segments(detections: DataFrame) -> DataFrame:
    """Return two rows per split detection, bounded by ``segment_start`` and ``segment_stop``.

    The first segment ends at 23:59:59 and the second starts at 00:00:00.
    """
    return _split_detections(
        detections.filter(is_split()), "segment_start", "segment_stop"
    )


def split_into_day_segments(detections: DataFrame) -> DataFrame:
    """Return all detections, replacing split ones with two segments with adjusted local times."""
    return _split_detections(detections, "local_start", "local_stop")


def split_hit_ids(detections: DataFrame) -> DataFrame:
    """Return the distinct ``client_id`` and ``hit_id`` of split detections."""
    return detections.filter(is_split()).select(*HIT_KEY).distinct()


def drop_superseded(detections: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Drop unsplit versions of hits that have a split version in ``among`` (default: the input).

    Detection rows are wide, so the anti join should use a broadcast. If there are too many split
    hits to broadcast, an ID-only shuffle first reduces them to the few with an unsplit version.
    """
    split_ids = prepare_lookup(split_hit_ids(among or detections), "split-hits")
    if not is_small(split_ids):
        unsplit_ids = detections.filter(~is_split()).select(*HIT_KEY).distinct()
        split_ids = materialize(
            split_ids.join(unsplit_ids, HIT_KEY, "left_semi"), "superseded-hits"
        )
    prefixed_ids = split_ids.toDF(*(f"split_{name}" for name in HIT_KEY))
    same_hit = [F.col(name) == F.col(f"split_{name}") for name in HIT_KEY]
    return detections.join(prefixed_ids, [*same_hit, ~is_split()], "left_anti")


def _split_detections(
    detections: DataFrame, start_col: str, stop_col: str
) -> DataFrame:
    """Explode split detections into segments 1 and 2. Others pass through as segment 0."""
    segment_ids = F.when(is_split(), F.lit([1, 2])).otherwise(F.lit([0]))
    segment_id = F.col("half")
    end_of_day = at_time("local_start", interval(DAY - SECOND))
    bounds = {
        start_col: F.when(segment_id == 2, start_of_day("local_stop")).otherwise(
            F.col("local_start")
        ),
        stop_col: F.when(segment_id == 1, end_of_day).otherwise(F.col("local_stop")),
    }
    return (
        detections.withColumn("half", F.explode(segment_ids))
        .withColumns(bounds)
        .drop("half")
    )
