from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from airtime.llm import decontamination, queries
from airtime.llm.corpus import read_table
from airtime.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from airtime.llm.simhash import HammingIndex, cumulative_votes, window_fingerprints
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)

INSTRUCTION = "choose the best answer to the following question"
ITEMS = {
    item_id: " ".join(words(14 + 5 * item_id, 500 + item_id)) for item_id in range(6)
}
ITEMS |= {
    item_id: " ".join([INSTRUCTION, *words(5, item_id)]) for item_id in range(10, 26)
}


def make_benchmark_df(spark, items=ITEMS.items()):
    return documents(spark, items).toDF("item_id", "text")


def best_windows_by_brute_force(
    texts: dict[int, str], items=ITEMS
) -> dict[tuple, tuple]:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[一-龥ก-ฮาเ-ไ][ัิ-ู่-๋]*|[^\W_一-龥]+", text.lower())

    def make_shingles(tokens: list[str], width: int) -> list[tuple]:
        return list(zip(*(tokens[i:] for i in range(width))))

    def sum_weights(bag: Counter) -> int:
        return sum(
            math.ceil(12 / math.sqrt(frequencies[shingle] or 1))
            for shingle in bag.elements()
        )

    widths = {item_id: min(len(tokenize(text)), 3) for item_id, text in items.items()}
    bags = {
        key: Counter(make_shingles(tokenize(text), widths[key]))
        for key, text in items.items()
    }
    frequencies = Counter(
        shingle for bag in bags.values() for shingle in bag.elements()
    )
    best = {}
    for doc_id, text in texts.items():
        shingles_by_width = {
            width: make_shingles(tokenize(text), width)
            for width in set(widths.values())
        }
        for item_id, bag in bags.items():
            doc_shingles = shingles_by_width[widths[item_id]]
            for start in range(
                max(len(doc_shingles) - bag.total() + 1, 1)
                * any(map(bag.get, doc_shingles))
            ):
                window = Counter(doc_shingles[start : start + bag.total()])
                similarity = sum_weights(window & bag) / sum_weights(window | bag)
                if (
                    similarity >= 0.6
                    and similarity > best.get((doc_id, item_id), (0, 0))[1]
                ):
                    best[doc_id, item_id] = start, similarity
    return best


def collect_best_windows(
    spark, texts: dict, items: dict, rule: LeakRule = LeakRule(), **options
) -> dict:
    leaks = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items), rule, **options
    ).collect()
    return {
        (row.doc_id, row.item_id): (row.start_word, row.similarity) for row in leaks
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 19])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = [rng.choice(64, i % (radius + 3), replace=False) for i in range(300)]
    query_hashes = indexed_hashes ^ np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bit_flips], np.uint64
    )
    actual = {
        (int(query), int(entry))
        for query_indices, entry_indices, _ in HammingIndex(
            indexed_hashes, radius
        ).search(query_hashes)
        for query, entry in zip(query_indices, entry_indices)
    }
    within_radius = np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    assert actual == set(map(tuple, np.argwhere(within_radius).tolist()))


def test_sliding_window_fingerprints_match_direct_simhash():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 2**64, 50, np.uint64)
    weights = rng.integers(1, 12, 50)
    starts = np.arange(40)
    fingerprints = window_fingerprints(
        cumulative_votes(shingles, weights), starts, starts + 9
    )
    for start, actual in enumerate(fingerprints.tolist()):
        weighted_shingles = list(zip(shingles.tolist(), weights.tolist()))[
            start : start + 9
        ]
        votes = [
            sum(w if value >> bit & 1 else -w for value, w in weighted_shingles)
            for bit in range(64)
        ]
        assert actual == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_find_leaks_matches_brute_force(spark):
    def replace_word(item_id: int, pos: int, *replacements: str) -> str:
        return " ".join(
            [
                *ITEMS[item_id].split()[:pos],
                *replacements,
                *ITEMS[item_id].split()[pos + 1 :],
            ]
        )

    first_half = ITEMS[4][:140]
    second_half = ITEMS[4][140:]
    texts = [
        ITEMS[0],
        f"{make_prose(60, 1)} {ITEMS[1]}. {make_prose(30, 2)} {ITEMS[1]}",
        f"{make_prose(20, 3)}\n“{ITEMS[2].upper().replace(' ', ', ')}”",
        f"{make_prose(40, 4)} {replace_word(3, 12, 'other')} {make_prose(9, 5)}",
        f"{replace_word(5, 20)} {make_prose(30, 6)} {replace_word(4, 9, 'two', 'words')}",
        " ".join(ITEMS[5].split()[:33]),
        f"{INSTRUCTION} {make_prose(30, 7)}",
        f"{make_prose(10, 8)} {ITEMS[12]}",
        f"{make_prose(30, 9)} {first_half}",
        f"{second_half} {make_prose(30, 10)}",
        " ".join(reversed(ITEMS[3].split())),
    ]
    texts = dict(enumerate(texts))
    leaks = find_leaks(documents(spark, texts), make_benchmark_df(spark)).collect()
    actual = {
        (row.doc_id, row.item_id): (row.start_word, row.similarity) for row in leaks
    }
    assert actual == best_windows_by_brute_force(texts)
    assert sorted(actual) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 5),
        (5, 5),
        (7, 12),
    ]
    exact_matches = find_leaks(
        documents(spark, texts), make_benchmark_df(spark), LeakRule(radius=0)
    )
    assert sorted(row.doc_id for row in exact_matches.collect()) == [0, 1, 2, 7]


def test_detects_leaked_question_without_shared_instruction_prefix(spark):
    texts = {doc_id: " ".join(words(20, doc_id)) for doc_id in range(200)}
    items = {
        item_id: " ".join([*words(25, -1000), question])
        for item_id, question in texts.items()
    }
    expected = best_windows_by_brute_force(texts, items)
    assert (
        len(expected) == 200 and collect_best_windows(spark, texts, items) == expected
    )


def test_handles_short_items_unspaced_scripts_and_repetitive_text(spark):
    chinese = "一列火车以每小时六十公里的速度行驶了三个小时它一共走了多远"
    thai = "ภาษาไทยเขียนโดยไม่เว้นวรรค"
    items = dict(
        enumerate([chinese, thai, "Zyzzyva", "quokka smile", "sum " + "0 " * 50])
    )
    texts = [
        f"请回答{chinese}。谢谢",
        f"请回答{chinese.replace('六', '七')}",
        f"{make_prose(9, 1)} เขา{thai}มาก",
        f"{make_prose(30, 2)} ZYZZYVA! Quokka, smile; zyzzyva",
        "zyzzyva",
        f"smile quokka {chinese[:9]}",
        "0 " * 3000,
    ]
    texts = dict(enumerate(texts))
    actual = collect_best_windows(spark, texts, items)
    assert actual == best_windows_by_brute_force(texts, items)
    assert actual == collect_best_windows(spark, texts, items, block_bytes=200)
    assert sorted(actual) == [(0, 0), (1, 0), (2, 1), (3, 2), (3, 3), (4, 2), (6, 4)]


def test_edited_item_recall_is_limited_only_by_radius_and_at_least_90_percent(
    spark, monkeypatch
):
    rng, items, texts = random.Random(5), {}, {}
    for item_id in range(150):
        tokens = words(item_id % 3 * 6, -1000) + words(rng.randint(8, 40), item_id)
        items[item_id], tokens = " ".join(tokens), tokens[rng.randrange(6) :]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        padding = [
            words(rng.choice([0, 0, 7]), 2000 + item_id + seed_offset)
            for seed_offset in (0, 500)
        ]
        texts[item_id] = " ".join(padding[0] + tokens + padding[1])
    expected = best_windows_by_brute_force(texts, items)
    assert collect_best_windows(spark, texts, items, LeakRule(radius=64)) == expected
    actual = collect_best_windows(spark, texts, items)
    assert actual.keys() <= expected.keys() and len(actual) >= 0.9 * len(expected) > 60

    # All blocks search only the candidates from one prefilter pass, which must include every leak.
    scan_spy = Mock(wraps=decontamination._scan)
    clean_texts = {n: make_prose(99, n) for n in range(9000, 9200)}
    monkeypatch.setattr(decontamination, "_scan", scan_spy)
    collect_best_windows(spark, texts | clean_texts, items, block_bytes=20_000)
    (scanned_ids,) = {
        frozenset(row.doc_id for row in call.args[0].collect())
        for call in scan_spy.mock_calls
    }
    assert (
        scan_spy.call_count > 1
        and {doc_id for doc_id, _ in expected} <= scanned_ids <= texts.keys()
    )


def test_multi_block_benchmark_matches_brute_force(spark):
    texts = {
        item_id: f"{make_prose(20, item_id)} {ITEMS[item_id]}" for item_id in range(6)
    }
    texts[6] = ITEMS[20].replace("choose", "pick")
    leaks = find_leaks(
        documents(spark, texts), make_benchmark_df(spark), block_bytes=1000
    ).collect()
    actual = {
        (row.doc_id, row.item_id): (row.start_word, row.similarity) for row in leaks
    }
    assert len(leaks) == 7 and actual == best_windows_by_brute_force(texts)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (7, f"{LONG_TEXT} {ITEMS[1]}"),
        (None, ITEMS[2]),
        *[(6, ITEMS[1])] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    items = [
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (0, ITEMS[1]),
        (None, ITEMS[2]),
        (3, None),
        (4, "?"),
    ]
    flagged = flag_contaminated(
        docs, make_benchmark_df(spark, [*items, (5, "")])
    ).collect()
    assert len(flagged) == len(EDGE_CASE_ROWS) + len(contaminated_rows)
    actual = [
        (r.doc_id, r.n_items, r.item_id, r.similarity)
        for r in flagged
        if r.contaminated
    ]
    assert Counter(actual) == {(7, 2, 0, 1): 1, (None, 1, None, 1): 1, (6, 2, 0, 1): 2}
    filtered = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert filtered.columns == docs.columns
    assert Counter(row[:2] for row in filtered.collect()) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(documents(spark, {}), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, {1: ITEMS[0]}), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_only_sample_documents_containing_benchmark_items(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    items = [row.text for row in read_table(spark, corpus_dir, "benchmark").collect()]
    docs = read_table(spark, corpus_dir, "documents").collect()
    expected = {row.doc_id: any(item in row.text for item in items) for row in docs}
    result = queries.benchmark_contamination(spark, corpus_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result.collect()) == expected
