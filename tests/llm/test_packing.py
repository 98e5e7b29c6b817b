from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from airtime.llm import queries
from airtime.llm.corpus import read_table
from airtime.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from airtime.llm.tokenizing import tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORD_BPE,
    documents,
    library_ids,
    make_edge_case_documents,
    with_conflicting_columns,
)


def make_pieces_df(spark, lengths: list[int]):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def collect_sequences(packed_df) -> list[list]:
    """Collect each sequence's rows in offset order and assert that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset", "length").collect():
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        end_offsets = accumulate(row.length or 0 for row in rows[:-1])
        assert [row.offset for row in rows] == [0, *end_offsets]
    return list(sequences.values())


def pieces_by_brute_force(rows, max_length: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(WORD_BPE, text), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            pieces.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    return pieces


def best_fit_by_brute_force(lengths, limits, weights, rule) -> list[list[int]]:
    def compute_load(items) -> list[float]:
        sizes = [lengths[item] for item in items]
        return [sum(sizes), len(sizes), sum(size * size for size in sizes)]

    def compute_residual(items) -> np.ndarray:
        return (limits - compute_load(items)) / limits * np.sqrt(weights)

    def compute_cost(items, new_item) -> float:
        if rule == "norm":
            return np.linalg.norm(compute_residual([*items, new_item]))
        return (
            -(compute_residual([]) - compute_residual([new_item]))
            @ compute_residual(items)
            / np.linalg.norm(compute_residual(items))
        )

    bins = []
    for new_item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        if feasible_bins := [
            items
            for items in bins
            if (compute_load([*items, new_item]) <= limits).all()
        ]:
            min(feasible_bins, key=lambda items: compute_cost(items, new_item)).append(
                new_item
            )
        else:
            bins.append([new_item])
    return bins


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_single_group_packing_matches_brute_force_under_all_limits(spark, rule):
    lengths = random.Random(1).choices([*range(1, 70), *range(1, 9)], k=200)
    capacity = SequenceCapacity(tokens=100, documents=4, attention=5000)
    weights = (1.0, 0.5, 0.7)
    packed_df = pack_pieces(make_pieces_df(spark, lengths), capacity, rule, weights)
    actual = [[row.doc_id for row in rows] for rows in collect_sequences(packed_df)]
    assert sorted(actual) == sorted(
        best_fit_by_brute_force(lengths, capacity.vector(), weights, rule)
    )


@pytest.mark.parametrize(
    ("capacity", "sequences"),
    [
        (SequenceCapacity(100), 1),
        (SequenceCapacity(100, documents=3), 4),
        (SequenceCapacity(100, attention=200), 5),
    ],
)
def test_each_capacity_limit_is_enforced(spark, capacity, sequences):
    assert (
        len(collect_sequences(pack_pieces(make_pieces_df(spark, [10] * 10), capacity)))
        == sequences
    )


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    lengths = sorted(
        min(2048, math.ceil(rng.lognormvariate(6, 1))) for _ in range(6000)
    )
    pieces_df = make_pieces_df(spark, lengths)
    packed_df = pack_pieces(pieces_df, group_pieces=1500)
    assert len(collect_sequences(packed_df)) <= 1.005 * sum(lengths) / 2048
    repacked_df = pack_pieces(pieces_df.repartition(3), group_pieces=1500)
    assert sorted(packed_df.collect()) == sorted(repacked_df.collect())


def test_identical_pieces_are_distributed_across_groups(spark):
    pieces_df = spark.createDataFrame(
        [(None, 0, 1)] * 400, "doc_id long, piece int, length long"
    )
    sequences = collect_sequences(
        pack_pieces(pieces_df, SequenceCapacity(documents=2048), group_pieces=100)
    )
    assert len(sequences) == 4 and sum(map(len, sequences)) == 400


def test_edge_case_rows_round_trip_through_sequences(spark):
    pieces_df = split_into_pieces(
        make_edge_case_documents(spark), tokenizer_path(WORD_BPE), 0, 512
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(512))
    sequences = collect_sequences(packed_df)
    assert Counter(row[:5] for rows in sequences for row in rows) == Counter(
        pieces_by_brute_force(EDGE_CASE_ROWS, 512)
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {rows[0].sequence_id: b"".join(row.ids for row in rows) for rows in sequences}


def test_preserves_extra_columns_and_treats_null_length_as_zero(spark):
    pieces_df = with_conflicting_columns(spark.range(3).toDF("doc_id")).drop(
        "piece", "length"
    )
    pieces_df = pieces_df.selectExpr("*", "0 AS piece", "nullif(doc_id, 0) AS length")
    (rows,) = collect_sequences(pack_pieces(pieces_df))
    assert [(row.length, row.offset, row.group) for row in rows] == [
        (2, 0, "other"),
        (1, 2, "other"),
        (None, 3, "other"),
    ]


def test_piece_exceeding_capacity_raises(spark):
    capacity = SequenceCapacity(100, attention=2500)
    assert capacity.longest_piece() == 50
    with pytest.raises(PythonException, match="fits no sequence"):
        pack_pieces(make_pieces_df(spark, [51]), capacity).collect()


def test_empty_input_returns_no_pieces(spark):
    pieces_df = split_into_pieces(
        documents(spark, {}), tokenizer_path(WORD_BPE), 0, 512
    )
    assert pack_pieces(pieces_df).collect() == []


def test_query_packs_sample_corpus_near_optimally(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in pieces_by_brute_force(texts, 2048)
    ]
    sequences = collect_sequences(queries.packed_pieces(spark, folder))
    assert sorted(row[:5] for rows in sequences for row in rows) == sorted(expected)
    assert max(sum(row.length for row in rows) for rows in sequences) == 2048
    assert len(sequences) <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
