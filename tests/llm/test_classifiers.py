from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import count, islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtime.llm import queries
from airtime.llm.corpus import sample_labelled_docs, read_table
from airtime.llm.logistic import fit_logistic
from airtime.llm.quality import (
    drop_low_quality,
    fit_quality_rules,
    score_quality,
    text_statistics,
)
from airtime.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from airtime.llm.toxicity import (
    ALLOWED_PHRASES,
    Lexicon,
    drop_toxic,
    normalize_texts,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    make_prose,
)

# The insults and their obfuscated variants below are synthetic test data.
LEXICON = Lexicon(
    {"idiot": 5.0, "trash": 3.0, "scumbag*": 4.0, "shut up": 2.0}, intercept=-4.0
)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_normalize_texts_reverses_obfuscation():
    obfuscated = [
        "1D10T!",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭",
        "“id!ot”",
        "idiot$$$ 1010",
    ]
    assert set(normalize_texts(pa.array(obfuscated))) == {" idiot "}
    assert list(normalize_texts(pa.array(["$o  tr@sh,\tcafé", "", None]))) == [
        " so trash café ",
        " ",
        " ",
    ]


def test_toxicity_matches_whole_words_normalizes_by_length_and_skips_exceptions(spark):
    weights_and_word_counts = {
        "you 1d10t": (5, 2),
        "idiot idiot": (10, 2),
        "idiotic trashy": (0, 2),
        "Scumbags, shut\nup": (6, 3),
        "empty the trash can": (0, 4),
        "trash can trash, idiot-proof idiot": (8, 6),
        "idiot " + make_prose(999, 1): (5, 1000),
    }
    docs = documents(spark, enumerate(weights_and_word_counts))
    for row in score_toxicity(docs, LEXICON).collect():
        weight, n_words = weights_and_word_counts[row.text]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(4 - 100 * weight / (n_words + 100)))
        )


def test_toxicity_score_is_max_over_sliding_windows(spark):
    weights = {"idiot": 0.5, "trash": 0.3, "sorry": -0.4}
    rng = random.Random(3)
    texts = [
        rng.choices([*weights, *"abcdefgh"], k=rng.randrange(90)) for _ in range(150)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for row in score_toxicity(docs, Lexicon(weights, -1.0, passage_words=20)).collect():
        word_weights = [weights.get(word, 0) for word in texts[row.doc_id]]
        max_weight = max(
            sum(word_weights[i : i + 20]) for i in range(max(len(word_weights) - 19, 1))
        )
        normalized_weight = 100 * max_weight / (min(len(word_weights), 20) + 100)
        assert row.score == pytest.approx(1 / (1 + math.exp(1 - normalized_weight)))


def test_learned_lexicon_detects_toxic_passages_in_long_documents(spark):
    def make_text(doc_id: int, n_filler_words: int) -> str:
        n_insults = 4 if doc_id % 4 == 0 else doc_id % 31 == 1
        return f"{make_prose(n_filler_words, doc_id)} {'grumblefink ' * n_insults}{make_prose(60, -doc_id)}"

    docs = documents(
        spark, {n: make_text(n, 3000 if n % 5 == 0 else 100) for n in range(200)}
    )
    lexicon = learn_lexicon(
        docs, make_labels_df(spark, [(n, 1, int(n % 4 == 0)) for n in range(200)])
    )
    assert lexicon.passage_words
    unseen_docs = documents(spark, {n: make_text(n, 50_000) for n in (400, 401, 435)})
    assert sorted(row.doc_id for row in drop_toxic(unseen_docs, lexicon).collect()) == [
        401,
        435,
    ]


def test_toxicity_handles_edge_case_rows(spark):
    lexicon = Lexicon({"twice": 9.0, "": 9.0})
    docs = make_edge_case_documents(spark)
    scores = [(row.text, row.score) for row in score_toxicity(docs, lexicon).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert (
        dict(scores)[None] == dict(scores)[""] == pytest.approx(1 / (1 + math.exp(4)))
    )
    filtered = drop_toxic(docs, lexicon)
    assert filtered.columns == docs.columns
    assert [row[:2] for row in filtered.collect()] == [
        row for row in EDGE_CASE_ROWS if row[0] != 5
    ]


def test_text_statistics_for_short_and_null_text(spark):
    statistics = text_statistics(F.col("text"))
    docs = documents(spark, {1: "Go go go!\n\nÉ 12 #.\nGo go go!", 2: None})
    short_row, null_row = docs.select(
        *(column.alias(name) for name, column in statistics.items())
    ).collect()
    assert short_row.asDict() == pytest.approx(
        {
            "words": 9,
            "chars_per_word": 28 / 9,
            "words_per_line": 3,
            "word_variety": math.log(8) / math.log(11),
            "distinct_word_share": 6 / 9,
            "distinct_line_share": 2 / 3,
            "upper_share": 3 / 28,
            "digit_share": 2 / 28,
            "symbol_share": 1 / 28,
            "exclamation_share": 2 / 28,
            "punctuation_share": 1 / 28,
        }
    )
    assert None not in null_row


def test_uppercase_homoglyphs_are_normalized_before_lowercasing():
    obfuscated = ["MORO\u039d", "\u0397ATE", "\u03a5OU", "$7upid", "costs $70"]
    expected = [" moron ", " hate ", " you ", " stupid ", " costs "]
    assert list(normalize_texts(pa.array(obfuscated))) == expected


def test_learn_lexicon_does_not_truncate_large_vocabulary(spark):
    insults = [
        "q" + "".join(letters) for letters in product("bcdfghjklmnprstv", repeat=3)
    ][:3200]
    texts = [f"{insult} " * 9 for insult in insults * 4] + [
        make_prose(200, n) for n in range(1500)
    ]
    train_ids = islice(
        (doc_id for doc_id in count() if not held_out(doc_id)), len(texts)
    )
    docs = dict(zip(train_ids, texts))
    labels = make_labels_df(
        spark, [(n, None, int(i < 4 * len(insults))) for i, n in enumerate(docs)]
    )
    lexicon = learn_lexicon(documents(spark, docs), labels, passage_words=[None])
    assert set(lexicon.weights) == set(insults)


def test_lexicon_exceptions_are_learned_from_non_toxic_contexts(spark):
    def make_text(doc_id: int) -> str:
        phrase = {0: "grumblefink", 1: "grumblefink", 2: "grumblefink pie"}.get(
            doc_id % 12, ""
        )
        return f"{make_prose(20, doc_id)} {phrase} {make_prose(20, 900 + doc_id)}"

    docs = documents(spark, {doc_id: make_text(doc_id) for doc_id in range(400)})
    labels = make_labels_df(
        spark, [(doc_id, None, int(doc_id % 12 < 2)) for doc_id in range(400)]
    )
    lexicon = learn_lexicon(docs, labels)
    assert lexicon.exceptions == (*ALLOWED_PHRASES, "grumblefink pie")
    unseen_docs = documents(spark, {1: "you grumblefink", 2: "a Grumblefink pie"})
    assert [row.doc_id for row in drop_toxic(unseen_docs, lexicon).collect()] == [2]


def test_fit_logistic_reaches_grid_search_minimum():
    rng = np.random.default_rng(2)
    design = rng.random((300, 2)) * (rng.random((300, 2)) < 0.6)
    labels = (rng.random(300) < 1 / (1 + np.exp(1 - 3 * design[:, 0]))).astype(float)

    def objective(params: np.ndarray) -> np.ndarray:
        margins = params[:, :1] + params[:, 1:] @ design.T
        return (np.logaddexp(0, margins) - margins * labels).sum(1) + 2 * abs(
            params[:, 1:]
        ).sum(1)

    features = [(np.flatnonzero(column), column[column > 0]) for column in design.T]
    intercept, weights = fit_logistic(features, labels, lasso=2.0)
    grid = np.mgrid[-2:0:21j, 0:4:41j, -1:1:21j].reshape(3, -1).T
    assert (
        objective(np.array([[intercept, *weights]]))[0] <= 1.002 * objective(grid).min()
    )


def test_rule_ensemble_is_sparse_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcdef"} for _ in range(2))

    def compute_labels(features) -> np.ndarray:
        return (
            (features["a"] > 0.5) & (features["b"] <= 0.4) | (features["c"] > 0.9)
        ).astype(float)

    rules = fit_rule_ensemble(train, compute_labels(train))
    assert 2 <= len(rules.weights) <= 20
    top_rules = sorted(rules.weights, key=lambda rule: -abs(rules.weights[rule]))[:2]
    assert {condition.statistic for rule in top_rules for condition in rule} <= set(
        "abc"
    )

    test_df = spark.createDataFrame(pa.table(test))
    scores = (
        test_df.select(rules.score({name: test_df[name] for name in test}))
        .toArrow()[0]
        .to_numpy()
    )
    log_odds = rules.intercept + sum(
        weight * np.all([condition.holds(test) for condition in rule], axis=0)
        for rule, weight in rules.weights.items()
    )
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores >= 0.5) == compute_labels(test)) > 0.99


def test_quality_handles_edge_case_rows_without_python_udfs(spark):
    short_text_rule = (
        Condition("words", False, 2.5),
        Condition("symbol_share", False, 0.5),
    )
    rules = RuleEnsemble(2.0, {short_text_rule: -4.0})
    docs = make_edge_case_documents(spark)
    assert str(rules) == "+2.00\n-4.00 if words <= 2.5 and symbol_share <= 0.5"
    scored = score_quality(docs, rules)
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    long_enough = [len((text or "").split()) > 2 for _, text in EDGE_CASE_ROWS]
    assert [row.score > 0.5 for row in scored.collect()] == long_enough
    filtered = drop_low_quality(docs, rules)
    assert filtered.columns == docs.columns and filtered.count() == sum(long_enough)


def test_sample_is_bounded_and_excludes_held_out_fold(spark):
    docs = documents(
        spark, [*((doc_id, "text") for doc_id in range(90)), (0, "again"), (None, "")]
    )
    rows = [(doc_id, doc_id % 2, None) for doc_id in range(200)]
    labels = make_labels_df(spark, [*rows, (0, 1, None), (None, 1, 1)])
    full_sample = sample_labelled_docs(docs, labels, "quality", 1000).collect()
    assert sorted(row.doc_id for row in full_sample) == [
        n for n in range(90) if not held_out(n)
    ]
    assert sample_labelled_docs(docs, labels, "quality", 10).count() == 10
    assert sample_labelled_docs(docs, labels, "toxic", 10).count() == 0


def test_models_are_independent_of_held_out_labels_and_partitioning(spark):
    def make_text(doc_id: int) -> str:
        body = make_prose(60, doc_id) + " grumblefink" * 2 * (doc_id % 5 == 0)
        return body.replace(" ", " ## ") if doc_id % 4 == 0 else body

    docs = documents(spark, {doc_id: make_text(doc_id) for doc_id in range(200)})
    true_labels = [
        (doc_id, int(doc_id % 4 > 0), int(doc_id % 5 == 0)) for doc_id in range(200)
    ]
    flipped_labels = [
        (n, 1 - quality, 1 - toxic) if held_out(n) else (n, quality, toxic)
        for n, quality, toxic in true_labels
    ]
    lexicon = learn_lexicon(docs, make_labels_df(spark, true_labels))
    assert list(lexicon.weights) == ["grumblefink"]
    assert lexicon == learn_lexicon(
        docs.repartition(3), make_labels_df(spark, flipped_labels)
    )
    rules = fit_quality_rules(docs, make_labels_df(spark, true_labels))
    assert rules.weights
    assert rules == fit_quality_rules(
        docs.repartition(3), make_labels_df(spark, flipped_labels)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([(0, 1, 1)], 0.75), ([(0, 0, 0)], 0.25)]
)
def test_empty_or_single_class_labels_produce_constant_scores(spark, rows, expected):
    docs = documents(spark, {0: "some text", 1: None})
    labels = make_labels_df(spark, rows)
    for fit, score in (
        (fit_quality_rules, score_quality),
        (learn_lexicon, score_toxicity),
    ):
        model = fit(docs, labels)
        assert [row.score for row in score(docs, model).collect()] == pytest.approx(
            [expected] * 2
        )
        assert score(documents(spark, {}), model).collect() == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_corpus(spark, data_dir, query, label):
    corpus_dir = str(data_dir / "sf0.1")
    rows = (
        query(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    test_rows = [row for row in rows if row.held_out]
    assert np.mean([row[label] == row.predicted for row in test_rows]) >= 0.99
    # Some low-quality documents are labelled toxic, but text corruption left no insults to detect.
    test_rows = [
        row for row in test_rows if label == "quality" or row.quality or not row.toxic
    ]
    confusion = Counter((row[label], row.predicted) for row in test_rows)
    for value in (0, 1):
        assert confusion[value, value] >= 0.95 * (
            confusion[value, 0] + confusion[value, 1]
        )
        assert confusion[value, value] >= 0.95 * (
            confusion[0, value] + confusion[1, value]
        )
