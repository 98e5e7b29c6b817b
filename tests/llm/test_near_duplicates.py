from __future__ import annotations

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtime.llm import near_duplicates, queries
from airtime.llm.corpus import read_table
from airtime.llm.minhash import MinHash
from airtime.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXT_BY_ID,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def groups_by_brute_force(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if left_set and 100 * overlap >= 80 * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc: low if root == high else root for doc, root in component.items()
            }
    return sorted(
        (doc, len(shingle_sets[doc]), root, doc == root)
        for doc, root in component.items()
    )


def apply_random_edits(base_words: list[str], num_edits: int, seed: int) -> str:
    edited = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_edits),
        words(num_edits, seed),
    ):
        edited[i] = word
    return " ".join(edited)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_groups_match_all_pairs_comparison(spark):
    base = words(120, 1)
    absent_base = words(120, 2)
    window_source = words(400, 3)
    cases = [
        [" ".join(base)] * 30,
        [apply_random_edits(base, 1 + seed % 6, seed) for seed in range(150)],
        [apply_random_edits(absent_base, 2 + seed % 2, seed) for seed in range(150)],
        [" ".join(window_source[i : i + 100]) for i in range(0, 300, 8)],
        ["a b c d e f g", "a b c d e f g h", "A  b\tC\nd E f G", "a b c d e f x"],
        ["one two", "ONE two ", "two one", "É", "é", "no\u00a0break", "no break"],
    ]
    texts = [text for case in cases for text in case]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), MinHash(words=4), block_shingles=20_000
    )
    assert collect_sorted_rows(groups_df) == groups_by_brute_force(texts, 4)


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, folder)
    ) == groups_by_brute_force(texts, 4)


def test_large_clearly_similar_or_dissimilar_groups_skip_tile_comparison(
    spark, monkeypatch
):
    tile_links_spy = Mock(wraps=near_duplicates._tile_links)
    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    duplicated_text = " ".join(words(200, 5))
    template = " ".join(words(85, 6))
    texts = {doc_id: f"{duplicated_text} copy{doc_id}" for doc_id in range(2000)}
    texts |= {
        doc_id: " ".join([template, *words(18, doc_id)]) for doc_id in range(2000, 4000)
    }
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert sorted(row.doc_id for row in groups_df.filter("kept").collect()) == [
        0,
        *range(2000, 4000),
    ]
    assert all(call.args[0].isEmpty() for call in tile_links_spy.call_args_list)


def make_form_pages(count: int, values: int) -> dict[int, str]:
    """Generate pages from a 100-word template with five fields, each with ``values`` choices."""
    rng = random.Random(count)
    template = words(100, 7)
    for i in range(10, 100, 20):
        template[i] = f"field{i}-{{}}"
    return {
        n: " ".join(template).format(*rng.choices(range(values), k=5))
        for n in range(count)
    }


def test_splitting_large_candidate_group_preserves_all_matches(spark, monkeypatch):
    tile_links_spy = Mock(wraps=near_duplicates._tile_links)
    texts = make_form_pages(900, values=30)
    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    groups = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts), block_shingles=10_000)
    )
    assert (
        groups == groups_by_brute_force(texts, 5)
        and sum(not row[3] for row in groups) > 50
    )
    assert tile_links_spy.call_args.args[0].select("circle").distinct().count() > 100


def test_tile_fan_out_per_form_page_is_bounded_at_scale(spark, monkeypatch):
    tile_links_spy = Mock(wraps=near_duplicates._tile_links)
    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    find_near_duplicate_groups(documents(spark, make_form_pages(16_000, values=300)))
    assert (
        tile_links_spy.call_args.args[0].agg(F.sum("partners")).first()[0] <= 5 * 16_000
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_minhash_estimate_is_unbiased(spark, bits):
    minhash = MinHash(words=1, bits=bits)
    pair_tokens = [[f"w{pair_id}x{i}" for i in range(80)] for pair_id in range(60)]
    sides = [
        dict(enumerate(" ".join(tokens[i : i + 60]) for tokens in pair_tokens))
        for i in (0, 20)
    ]
    left_df, right_df = (minhash.signatures(documents(spark, side)) for side in sides)
    joined_df = left_df.join(
        right_df.select("doc_id", F.col("signature").alias("other")), "doc_id"
    )
    rows = joined_df.select(
        "signature", "other", minhash.estimate(joined_df.signature, joined_df.other)
    ).collect()
    assert len(rows[0].signature) * 64 == minhash.minima * bits
    assert np.mean([row[2] for row in rows]) == pytest.approx(0.5, abs=0.025)
    for left_sig, right_sig, estimate in rows:
        assert minhash.estimates(np.array(left_sig), np.array([right_sig]))[
            0
        ] == pytest.approx(estimate)


def test_handles_edge_case_rows(spark):
    duplicates = {7: f"{LONG_TEXT} and a tail", 8: "B second VERSION"}
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates.items()])
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df)
    ) == groups_by_brute_force(EDGE_CASE_TEXT_BY_ID | duplicates, 5)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == sorted(
        [*EDGE_CASE_TEXT_BY_ID, None], key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, {})).collect() == []
