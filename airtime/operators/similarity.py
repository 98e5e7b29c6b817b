"""Fuzzy matching of names within edit distance 2, using equi-joins on blocking keys.

Two such names can be made equal by deleting at most two characters from each, so names are joined
on their deletion variants, which few unrelated names share. The number of variants is quadratic
in the length, so long names are split into three segments and joined on those instead: two edits
leave at least one segment intact, shifted by at most two positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import integer_divide

MAX_EDITS = 2
LONG_NAME_LENGTH = 128


def fuzzy_match_names(
    names: DataFrame, candidates: DataFrame, length_threshold: int = LONG_NAME_LENGTH
) -> DataFrame:
    """Return every match between two single-column tables as ``name``, ``candidate`` and edit ``distance``."""
    names = names.toDF("text")
    candidates = candidates.toDF("text")
    length = F.length("text")
    name_keys = _deletion_keys(
        names.filter(length <= length_threshold + MAX_EDITS)
    ).union(
        _segment_keys(
            names.filter(length > length_threshold - MAX_EDITS), slack=MAX_EDITS
        )
    )
    candidate_keys = _deletion_keys(
        candidates.filter(length <= length_threshold)
    ).union(_segment_keys(candidates.filter(length > length_threshold), slack=0))
    # Spark's size estimates ignore explode, so force a sort-merge join to prevent a broadcast.
    pairs = name_keys.toDF("name", "key").join(
        candidate_keys.toDF("candidate", "key").hint("merge"), "key"
    )
    distance = F.levenshtein("name", "candidate", MAX_EDITS)
    scored = (
        pairs.select("name", "candidate").distinct().withColumn("distance", distance)
    )
    return scored.filter(F.col("distance") >= 0)


def _explode_sequence(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Hash each deletion variant. Positions ascend, and deleting past the end is a no-op."""
    df = texts.withColumns({"variant": F.col("text"), "at": F.lit(1)})
    for _ in range(MAX_EDITS):
        df = df.withColumn(
            "at", _explode_sequence(F.col("at"), F.length("variant") + 1)
        )
        df = df.withColumn("variant", F.overlay("variant", F.lit(""), "at", F.lit(1)))
    return df.select("text", F.xxhash64("variant"))


def _segment_keys(texts: DataFrame, slack: int) -> DataFrame:
    """Hash each text's three segments for every candidate length and offset within ``slack``."""
    length, segment = F.col("size"), F.col("part")
    start, stop = (
        integer_divide(length * bound, MAX_EDITS + 1)
        for bound in (segment, segment + 1)
    )
    return (
        texts.withColumn(
            "size",
            _explode_sequence(F.length("text") - slack, F.length("text") + slack),
        )
        .withColumn("part", _explode_sequence(0, MAX_EDITS))
        .withColumn(
            "at", _explode_sequence(F.greatest(start - slack, F.lit(0)), start + slack)
        )
        .select(
            "text",
            F.xxhash64(
                length, segment, F.substr("text", F.col("at") + 1, stop - start)
            ),
        )
    )
