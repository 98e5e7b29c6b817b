"""Collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import integer_divide
from airtime.llm.phrase_counting import (
    PHRASE_KEY,
    CountingConfig,
    take_words,
    find_frequent_phrases,
)
from airtime.operators.ranking import top_n_per_key
from airtime.operators.sizing import broadcast_if_small
from airtime.scratch import materialize

# Number of salt buckets for the first ranking pass, so no single task sorts an entire language.
_RANKING_GROUPS = 512


def mine_collocations(
    docs: DataFrame,
    config: CountingConfig = CountingConfig(),
    contained_percent: int = 100,
) -> DataFrame:
    """Find each language's frequent multi-word phrases and score them by their minimum split score.

    A split divides a phrase with count ``a`` into parts with counts ``l`` and ``r``. Given ``n``
    total words, its score is ``floor(1000 a n / (l r))``, computed exactly; ties go to the first
    split. A phrase is dropped if a frequent phrase containing it has at least ``contained_percent``
    percent of its occurrences. See :func:`find_frequent_phrases` for tokenization and the handling
    of nulls, duplicates and other columns.
    """
    phrases = materialize(find_frequent_phrases(docs, config), "phrases")
    counts = broadcast_if_small(phrases.select(*PHRASE_KEY, "occurrences"))
    phrase = F.col("phrase")
    n_words = F.col("n_words")
    split_pos = F.col("cut")
    splits = _filter_maximal_phrases(
        phrases.filter(n_words > 1), contained_percent
    ).select(
        *PHRASE_KEY,
        n_words,
        F.col("occurrences").alias("a"),
        F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut"),
    )
    for name, signed_length in (("l", split_pos), ("r", split_pos - n_words)):
        splits = splits.withColumn("part", take_words(phrase, signed_length))
        splits = splits.join(counts.toDF("lang", "part", name), ["lang", "part"])
    word_totals = materialize(
        phrases.filter(n_words == 0).select("lang", "occurrences"), "languages"
    )
    decimals = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    score = integer_divide(
        1000 * decimals["a"] * decimals["n"], decimals["l"] * decimals["r"]
    ).alias("score")
    return (
        splits.join(broadcast_if_small(word_totals).toDF("lang", "n"), "lang")
        .groupBy(*PHRASE_KEY, "a", "n")
        .agg(F.min(F.struct(score, split_pos, "l", "r")).alias("weakest"))
        .select(
            *PHRASE_KEY,
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut",
        )
    )


def get_top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top phrases by score, count and byte order, with a 1-based ``rank``."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.hash("phrase") % _RANKING_GROUPS
    candidates = top_n_per_key(scored, [F.abs(salt), "lang"], order, top_n)
    rank = F.col("rank_no").cast("long").alias("rank")
    other_columns = scored.drop("lang").columns
    return top_n_per_key(candidates, ["lang"], order, top_n).select(
        "lang", rank, *other_columns
    )


def _filter_maximal_phrases(candidates: DataFrame, contained_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer phrase at the ``contained_percent`` threshold.

    Only one-word extensions are compared, since longer extensions cannot be more frequent.
    """
    phrase = F.col("phrase")
    n_words = F.col("n_words")
    subphrases = F.array(
        take_words(phrase, n_words - 1), take_words(phrase, 1 - n_words)
    )
    extension_counts = (
        candidates.filter(n_words > 2)
        .select("lang", F.explode(subphrases).alias("phrase"), "occurrences")
        .groupBy(*PHRASE_KEY)
        .agg(F.max("occurrences").alias("extended"))
    )
    is_contained = 100 * F.col("extended") >= contained_percent * F.col("occurrences")
    return candidates.join(extension_counts, PHRASE_KEY, "left").filter(
        ~is_contained.eqNullSafe(True)
    )
