"""Tests for assigning turn positions in conversations of any length, using synthetic data."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from airtime.llm import conversations
from airtime.llm.conversations import with_turn_positions
from airtime.scratch import materialize
from tests.tables import make_df, values

TURN_SCHEMA = "conv_id long, turn long, text string"
LENGTH = 600

# Long conversations that can't be bucketed by turn value, plus one at and one just over the limit.
SHAPES = {
    1: [(7, f"text {i:03}") for i in range(LENGTH)],
    2: [(None, "a copy")] * LENGTH,
    3: [
        (None, "first"),
        *((i * 10**9, "far apart") for i in range(-300, LENGTH - 301)),
    ],
    4: [(i // 2, f"text {i:03}") for i in range(16)],
    5: [(i // 2, f"text {i:03}") for i in range(17)],
}


def test_long_conversations_are_split_across_partitions(spark, configured, monkeypatch):
    rows = [(conv_id, *turn) for conv_id, turns in SHAPES.items() for turn in turns]
    rows = [*random.Random(0).sample(rows, len(rows)), (None, 0, "nobody's")]
    materialized = {}

    def materialize_spy(df, name: str):
        return materialized.setdefault(name, materialize(df, name))

    monkeypatch.setattr(conversations, "materialize", materialize_spy)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        turns = with_turn_positions(
            make_df(spark, rows, TURN_SCHEMA), ["text"], stretch_turns=16
        )
        columns = (
            "conv_id",
            "position",
            "stretch",
            "total_turns",
            "turn",
            "text",
            "task",
        )
        actual = values(turns.withColumn("task", F.spark_partition_id()), *columns)
    assert [row[:-1] for row in actual] == [
        (conv_id, pos, pos - pos % 16, len(turns), *turn)
        for conv_id, turns in SHAPES.items()
        for pos, turn in enumerate(turns)
    ]
    turns_per_range = Counter(values(materialized["sorted-turns"], "conv_id", "_range"))
    turns_per_partition = Counter((row[0], row[-1]) for row in actual)
    assert max(*turns_per_range.values(), *turns_per_partition.values()) < 0.6 * LENGTH
