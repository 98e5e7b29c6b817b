"""A quality classifier: a sparse rule ensemble over statistics of the whole text.

Statistics and rules are both column expressions, so a corpus is scored in one scan inside the JVM,
and only the statistics that some rule tests are computed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.corpus import sample_labelled_docs
from airtime.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from airtime.operators.sizing import repartition_if_small

SAMPLE_ROWS = 20_000
MIN_QUALITY_SCORE = 0.5

# Character classes whose share of the text is a statistic.
_CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "symbol_share": r"[#$%&*+<=>@\\^_`{|}~]",
    "exclamation_share": "[!?]",
    "punctuation_share": "[.,;:]",
}


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics that don't depend on the language. None is ever null; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")
    lines = F.array_remove(F.split(text, "\n"), "")
    chars = F.length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)

    def ratio(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    return {
        "words": n_words.cast("double"),
        "chars_per_word": ratio(chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        # Vocabulary grows as a power of length, so this exponent suits short and long texts.
        "word_variety": F.log(F.size(F.array_distinct(words)) + 2) / F.log(n_words + 2),
        "distinct_word_share": ratio(F.size(F.array_distinct(words)), n_words),
        "distinct_line_share": ratio(F.size(F.array_distinct(lines)), n_lines),
        **{
            name: ratio(F.regexp_count(text, F.lit(members)), chars)
            for name, members in _CHARACTER_CLASSES.items()
        },
    }


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> RuleEnsemble:
    """Learn ``labels.quality`` from at most ``sample_rows`` documents outside the held-out fold.

    Without labels every text scores 0.5; with labels of one kind, all score that kind's way.
    """
    sample = sample_labelled_docs(docs, labels, "quality", sample_rows)
    statistics = text_statistics(F.col("text"))
    table = sample.withColumns(statistics).drop("text").toArrow().sort_by("doc_id")
    values = {name: table[name].to_numpy() for name in statistics}
    return fit_rule_ensemble(values, table["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add ``score`` to every row, replacing any column of that name.

    Only ``text`` is read, whole, and null counts as empty. Repeated rows each get their score.
    """
    return _with_score(docs.drop("score"), rules).select("row.*", "score")


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, least_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """The rows that score at least ``least_score``, unchanged."""
    return (
        _with_score(docs, rules).filter(F.col("score") >= least_score).select("row.*")
    )


def _with_score(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    statistics = text_statistics(F.col("text"))
    tested = F.struct(
        *(statistics[name].alias(name) for name in rules.statistics() or ["words"])
    )
    # Coming from a generator, a statistic is computed once, not inlined into each of its rules.
    measured = repartition_if_small(docs).select(
        F.struct("*").alias("row"), F.explode(F.array(tested)).alias("statistics")
    )
    return measured.withColumn("score", rules.score(F.col("statistics")))
