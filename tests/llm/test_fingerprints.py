from __future__ import annotations

from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from airtime.llm import edit_likeness
from airtime.llm.fingerprints import (
    fingerprint,
    fingerprint_text,
    estimate_similarity,
    extract_phrases,
)
from tests.llm.texts import (
    EDGE_CASE_TEXT_BY_ID,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    make_prose,
)


def next_level_by_brute_force(symbols: list[tuple[int, str]]) -> list[str]:
    """Group (id, text) symbols into next-level phrases using deterministic coin tossing."""
    symbol_runs = [
        (symbol_id % 2**64, text * len(list(run)))
        for (symbol_id, text), run in groupby(symbols)
    ]
    colours, runs = zip(*symbol_runs)
    for _ in range(4):
        differences = [1, *(left ^ right for left, right in pairwise(colours))]
        bits = [(value & -value).bit_length() - 1 for value in differences]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert max(colours) < 6 and all(left != right for left, right in pairwise(colours))
    interior = range(1, len(runs) - 1)
    boundaries = [
        0,
        *(i for i in interior if colours[i - 1] < colours[i] > colours[i + 1]),
        len(runs),
    ]
    return ["".join(runs[start:stop]) for start, stop in pairwise(boundaries)]


def test_phrases_partition_each_text_and_have_content_based_ids(spark):
    texts = {
        1: make_prose(300, 1),
        2: "aaaa" + "ab" * 40 + "é🙂" * 3,
        3: "z",
        4: make_prose(40, 1),
    }
    phrases_df = extract_phrases(documents(spark, texts), lowest_level=1).orderBy(
        "doc_id", "level", "start"
    )
    phrase_by_id = {}
    prev_level = {
        key: [(ord(char), char) for char in text] for key, text in texts.items()
    }
    for (doc_id, _), rows in groupby(
        phrases_df.collect(), lambda row: (row.doc_id, row.level)
    ):
        phrases = [
            (row.name, texts[doc_id][row.start : row.start + row.length])
            for row in rows
        ]
        assert "".join(phrase for _, phrase in phrases) == texts[doc_id]
        assert all(
            phrase_by_id.setdefault(phrase_id, phrase) == phrase
            for phrase_id, phrase in phrases
        )
        assert [phrase for _, phrase in phrases] == next_level_by_brute_force(
            prev_level[doc_id]
        )
        prev_level[doc_id] = phrases
    assert set(texts.values()) <= set(phrase_by_id.values())


def test_interior_phrases_are_shift_invariant(spark):
    passage, margin = make_prose(600, 2), 600
    prefixes = {offset: make_prose(400, offset)[:offset] for offset in (0, 1, 7, 1234)}
    texts = {
        offset: prefix + passage + make_prose(50, offset)
        for offset, prefix in prefixes.items()
    }
    interior_phrases = {offset: set() for offset in prefixes}
    for row in (
        extract_phrases(documents(spark, texts), lowest_level=1)
        .filter("level <= 4")
        .collect()
    ):
        start = row.start - row.doc_id
        if margin <= start and start + row.length <= len(passage) - margin:
            interior_phrases[row.doc_id].add((row.level, start, row.name))
    assert {level for level, _, _ in interior_phrases[0]} == {1, 2, 3, 4}
    assert all(phrases == interior_phrases[0] for phrases in interior_phrases.values())


def test_similarity_estimate_approximates_phrase_jaccard(spark):
    text = make_prose(800, 3)
    other_text = make_prose(800, 4)
    texts = [
        text,
        text,
        text[:3000] + other_text[:3000],
        other_text,
        text[3000:] + text[:3000],
    ]
    docs_df = documents(spark, enumerate(texts))
    phrase_ids_by_doc = dict(
        extract_phrases(docs_df).groupBy("doc_id").agg(F.collect_set("name")).collect()
    )
    similarity_col = estimate_similarity(
        fingerprint(F.col("text")), fingerprint(F.lit(text))
    )
    estimates = dict(docs_df.select("doc_id", similarity_col).collect())
    for doc_id, phrase_ids in phrase_ids_by_doc.items():
        jaccard = len({*phrase_ids} & {*phrase_ids_by_doc[0]}) / len(
            {*phrase_ids, *phrase_ids_by_doc[0]}
        )
        assert estimates[doc_id] == pytest.approx(jaccard, abs=0.12)
    assert (
        estimates[1] == 1
        and estimates[4] > 0.85
        and estimates[3] < 0.1 < estimates[2] < 0.5
    )


def test_edge_case_fingerprints_are_independent_of_row_order_and_partitioning(spark):
    fingerprint_col = fingerprint_text(fingerprint(F.col("text")))
    rows = make_edge_case_documents(spark).select("text", fingerprint_col).collect()
    reordered_rows = (
        documents(spark, EDGE_CASE_ROWS[::-1])
        .repartition(5)
        .select("text", fingerprint_col)
        .collect()
    )
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and fingerprints == dict(reordered_rows)
    assert fingerprints[None] == fingerprints[""] == "0000000000000000:"
    assert len(set(fingerprints.values())) == len(fingerprints) - 1
    assert {
        row.doc_id for row in extract_phrases(make_edge_case_documents(spark)).collect()
    } >= {4, 5, 6, None}


@pytest.mark.parametrize("starts", [[-(2**63)], [-(2**63), 3, 4, 2**63 - 1]])
def test_edge_case_rows_are_compared_with_edited_and_next_text_across_ranges(
    spark, monkeypatch, starts
):
    monkeypatch.setattr(edit_likeness, "range_starts", lambda _: starts)
    ids, texts = zip(*sorted(EDGE_CASE_TEXT_BY_ID.items()))
    rows = zip(ids, texts, [*texts[1:], texts[0]])
    rows = [
        (doc_id, len(text), text, text + next_text[:9], next_text)
        for doc_id, text, next_text in rows
    ]
    original_fp, edited_fp, next_fp = (
        fingerprint(F.col(name)) for name in ("_3", "_4", "_5")
    )
    expected_df = spark.createDataFrame(rows).select(
        *("_1", "_2", F.sha2("_4", 256)),
        *map(fingerprint_text, (original_fp, edited_fp)),
        *(
            estimate_similarity(original_fp, other_fp)
            for other_fp in (edited_fp, next_fp)
        ),
    )
    result_df = edit_likeness.compute_edit_similarity(
        make_edge_case_documents(spark),
        lambda text, next_text: F.concat(text, next_text.substr(1, 9)),
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_null_and_empty_texts_match_only_each_other(spark):
    similarity_col = estimate_similarity(
        fingerprint(F.col("text")), fingerprint(F.lit(""))
    )
    scores_df = documents(spark, {1: None, 2: "", 3: "a"}).select(
        "doc_id", similarity_col
    )
    assert dict(scores_df.collect()) == {1: 1, 2: 1, 3: 0}


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, {}).select(fingerprint(F.col("text"))).collect() == []
    assert extract_phrases(documents(spark, {})).collect() == []
