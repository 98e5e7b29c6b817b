"""Prefix trie tests. All conversations are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from airtime.llm import centroid_rollup
from airtime.llm.prefix_trie import build_prefix_trie
from tests.llm.texts import LONG_TEXT, with_conflicting_columns
from tests.llm.tries import trie_by_brute_force
from tests.tables import make_df, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def make_branching_conversations(count: int, seed: int) -> dict[int, list[tuple]]:
    """Generate conversations that each extend a random prefix of an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    sample_turns = [
        ("user", "a b"),
        ("assistant", "a b"),
        ("user", ""),
        ("user", "x\ty\vz\xa0z "),
    ]
    for _ in range(count):
        parent = rng.choice(conversations)
        prefix = parent[: rng.randint(len(parent) // 2, len(parent))]
        conversations.append(prefix + rng.choices(sample_turns, k=rng.randrange(5)))
    return dict(
        zip(rng.sample(range(-20_000, 20_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize(("task_nodes", "stretch_turns"), [(1024, 1024), (12, 4)])
def test_trie_matches_brute_force(spark, configured, task_nodes, stretch_turns):
    conversations = make_branching_conversations(120, seed=task_nodes)
    ids_df = make_df(spark, [*zip(conversations), (None,)], "conv_id long")
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        trie_rows = values(
            build_prefix_trie(
                make_turns_df(spark, conversations), ids_df, task_nodes, stretch_turns
            )
        )
    assert trie_rows == trie_by_brute_force(conversations)


def test_deep_chain_needs_logarithmic_number_of_split_levels(spark, monkeypatch):
    chain = [("user", f"step {i}") for i in range(250)]
    conversations = {1: chain, 2: chain[:99], 3: [*chain[:7], ("user", "no")]}
    split_calls = []
    original_split = centroid_rollup._split
    monkeypatch.setattr(
        centroid_rollup,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    trie_df = build_prefix_trie(
        make_turns_df(spark, conversations), task_nodes=32, stretch_turns=50
    )
    assert values(trie_df) == trie_by_brute_force(conversations)
    assert 3 <= len(split_calls) <= math.ceil(math.log2((251 + 100 + 9) / 32))


@pytest.mark.parametrize("reach", [1, 3, 500])
def test_task_local_subtree_sums_for_deep_and_wide_trees(reach):
    rng, num_nodes = np.random.default_rng(reach), 500
    parents = np.maximum(
        np.arange(num_nodes) - rng.integers(1, reach + 1, num_nodes), 0
    )
    parents[[100, 101]] = 100, 101
    node_values = np.column_stack(
        [rng.integers(1, 99, num_nodes), rng.integers(-9, 9, num_nodes)]
    )
    expected = node_values.copy()
    for node in np.flatnonzero(parents != np.arange(num_nodes))[::-1]:
        expected[parents[node]] += expected[node]
    assert (
        centroid_rollup._compute_subtree_sums(parents, expected[:, 0], node_values)
        == expected
    ).all()


def test_many_duplicate_conversations_produce_one_digest_of_all_ids(spark, configured):
    conversations = {7 * i: [("user", "hello there")] for i in range(-3000, 3000)}
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        trie_rows = values(build_prefix_trie(make_turns_df(spark, conversations)))
    assert trie_rows == trie_by_brute_force(conversations)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 5, "user", LONG_TEXT), (1, None, None, None)],
        *[(2, -(2**63), "", ""), (2, 2**63 - 1, "user", LONG_TEXT)],
        *[(3, 0, "user", "again")] * 2,
        *[
            (-(2**63), 0, "us", "er"),
            (2**63 - 1, 0, "use", "r"),
            (None, 0, "user", "nobody's"),
        ],
        *[
            (4, 1, "user", "p"),
            (4, 1, "user", "q"),
            (5, 9, "user", "q"),
            (5, 9, "user", "p"),
        ],
    ]
    expected = dict.fromkeys((1, 2), [("", ""), ("user", LONG_TEXT)])
    expected |= {
        3: [("user", "again")] * 2,
        -(2**63): [("us", "er")],
        2**63 - 1: [("use", "r")],
    }
    expected |= dict.fromkeys((4, 5), [("user", "p"), ("user", "q")])
    trie_df = build_prefix_trie(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
    )
    assert values(trie_df) == trie_by_brute_force(expected)


def test_empty_input_returns_no_root_node(spark):
    assert build_prefix_trie(make_df(spark, [], TURN_SCHEMA)).collect() == []
