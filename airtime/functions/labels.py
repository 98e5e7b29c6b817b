"""Derive the medal, prime-time and live flags of a detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.clock import interval, time_of_day
from airtime.functions.names import fold

# Flag values stored on detections and referenced by the label bridge tables.
MEDAL, NON_MEDAL = "Medal", "Non-Medal"
PRIME, NON_PRIME = "Prime", "Non-Prime"
LIVE, NOT_LIVE = "LIVE", "OTHER"


@dataclass(frozen=True)
class LabelRules:
    """The local prime-time window and the grace period for live airings after a session ends."""

    prime_after: timedelta = timedelta(hours=19)
    prime_before: timedelta = timedelta(hours=22, minutes=59)
    live_grace: timedelta = timedelta(seconds=5)


STANDARD_RULES = LabelRules()


def normalize_medal(value: Column) -> Column:
    """Map ``yes`` to ``MEDAL`` and ``no`` or blank to ``NON_MEDAL``; pass other values through."""
    flag = fold(value)
    return (
        F.when(flag == "yes", MEDAL)
        .when(flag.isin("no", ""), NON_MEDAL)
        .otherwise(value)
    )


def classify_prime(local_start: Column, rules: LabelRules = STANDARD_RULES) -> Column:
    """Label an airing as prime if it starts strictly within prime time, regardless of duration."""
    start = time_of_day(local_start)
    is_prime = (start > interval(rules.prime_after)) & (
        start < interval(rules.prime_before)
    )
    return F.when(is_prime, PRIME).otherwise(NON_PRIME)


def classify_live(
    start: Column,
    stop: Column,
    session_start: Column,
    session_stop: Column,
    rules: LabelRules = STANDARD_RULES,
) -> Column:
    """Label an airing as live if strictly within its session plus grace period. Times are UTC."""
    is_live = (start > session_start) & (
        stop < session_stop + interval(rules.live_grace)
    )
    return F.when(is_live, LIVE).otherwise(NOT_LIVE)
