"""Exact counts of all frequent phrases, using dynamic itemset counting.

Follows Brin, Motwani, Ullman and Tsur (1997). The corpus is hash-partitioned into shards, which
are scanned round-robin, one per step. Words are counted from the first step. A longer phrase
becomes *active* as soon as both its prefix (all but the last word) and its suffix (all but the
first) have reached the threshold. Their counts need not be final, so a single scan counts phrases
of several lengths. After one full cycle, a phrase has been counted in every shard exactly once.

Active phrases are never enumerated, since they would include all pairs of frequent words. Instead,
tasks receive two bounded-size bitmaps: all frequent phrases, and those that became frequent in the
last cycle. A false positive only adds a count outside a phrase's cycle, which an exact join drops.
"""

from __future__ import annotations

import math
import string
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.llm.arrays import mix64, text_batch_slices, to_utf8_bytes, word_hashes
from airtime.operators.bloom import bloom_filter
from airtime.operators.joins import detached, union_by_name
from airtime.operators.sizing import broadcast_if_small, repartition_if_small
from airtime.scratch import materialized, new_scratch_path
from airtime.sources.sizes import MEGABYTE, input_bytes
from airtime.sources.store import create_empty_df

UNKNOWN_LANGUAGE = "und"
PHRASE_KEY = ["lang", "phrase"]

# Phrases never span these delimiters. Words are separated by spaces and tabs.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + _PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "." * len(_PHRASE_DELIMITERS)).encode(),
)

_COUNT_SCHEMA = "lang string, phrase string, occurrences long"
_EVENT_SCHEMA = (
    f"{_COUNT_SCHEMA}, n_words int, step int, is_new boolean, is_complete boolean"
)
_BATCH_BYTES = 2 * MEGABYTE
_SHARD_BYTES_PER_TASK = 16 * MEGABYTE


@dataclass(frozen=True)
class CountingConfig:
    """Settings for finding phrases of up to ``most_words`` words with minimum count ``least_count``.

    The other settings affect only performance. More ``shards`` activate phrases sooner but take
    more steps, and ``most_marks`` caps the size in bits of each broadcast bitmap.
    """

    least_count: int = 100
    most_words: int = 5
    shards: int = 3
    most_marks: int = 1 << 28

    def __post_init__(self):
        if min(self.least_count, self.most_words, self.shards, self.most_marks) < 1:
            raise ValueError("all settings must be positive")


def find_frequent_phrases(
    docs: DataFrame, config: CountingConfig = CountingConfig()
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words``, ``occurrences``, ``first_step`` per frequent phrase.

    ASCII letters are lowercased, words are joined by single spaces, and overlapping occurrences
    are all counted. The empty phrase holds the total word count for its language.
    ``first_step`` is the step at which a phrase's cycle began.

    Only ``lang`` and ``text`` are read. A null language becomes ``und``, null and empty texts have
    no words, texts are not truncated, and duplicate rows all count. Empty input returns no rows.
    """
    spark = docs.sparkSession
    sharded_df = _shard_texts(docs, config.shards)
    size_bytes = input_bytes(sharded_df)
    events_path = new_scratch_path(spark, "phrase-events")
    num_partitions = math.ceil(size_bytes / config.shards / _SHARD_BYTES_PER_TASK)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    frontier = _PhraseFrontier(
        config, marks=min(4 * size_bytes // config.least_count, config.most_marks)
    )
    events_df = create_empty_df(spark, StructType.fromDDL(_EVENT_SCHEMA))
    cycle_counts = deque()
    for step in count():
        if not (active := frontier.active(step)).lengths:
            break
        if len(cycle_counts) == config.shards:
            cycle_counts.popleft().files.close()
        shard_df = sharded_df.filter(F.col("shard") == step % config.shards)
        cycle_counts.append(_scan(shard_df, step, active, config, num_partitions))
        observation = Observation()
        lengths = F.collect_set(F.when(F.col("is_new"), F.col("n_words")))
        step_events_df = _build_step_events(
            cycle_counts, events_df, step, config
        ).coalesce(num_partitions)
        step_events_df.observe(observation, lengths.alias("lengths")).write.parquet(
            f"{events_path}/{step}"
        )
        events_df = spark.read.schema(_EVENT_SCHEMA).parquet(
            events_path, recursiveFileLookup=True
        )
        new_phrases_df = (
            spark.read.schema(_EVENT_SCHEMA)
            .parquet(f"{events_path}/{step}")
            .filter("is_new")
        )
        frontier.advance(new_phrases_df, observation.get["lengths"], num_partitions)
    for step_counts in cycle_counts:
        step_counts.files.close()
    first_step = (F.col("step") - (config.shards - 1)).alias("first_step")
    return events_df.filter("is_complete").select(
        *PHRASE_KEY, "n_words", "occurrences", first_step
    )


def take_words(phrase: Column, num_words: Column) -> Column:
    """Return ``num_words`` words from the start of a phrase, or from the end if negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), num_words)


class _ActivePhrases(NamedTuple):
    """State broadcast to tasks: the active phrase lengths and the bitmaps of their subphrases."""

    lengths: frozenset[int]
    frequent: np.ndarray
    recent: np.ndarray


class _StepCounts(NamedTuple):
    """One step's materialized counts, and how many of them meet the per-step threshold."""

    rows: DataFrame
    on_course: int
    files: ExitStack


class _PhraseFrontier:
    """Tracks the bitmaps and lengths of the phrases that become frequent at each step."""

    def __init__(self, config: CountingConfig, marks: int):
        self._counting = config
        self._frequent = np.zeros(marks // 64 + 1, np.uint64)
        self._last_cycle = deque(maxlen=config.shards)

    def active(self, step: int) -> _ActivePhrases:
        """Return the active phrases. Each is active for a cycle once both subphrases are frequent."""
        lengths = {0, 1} if step < self._counting.shards else set()
        recent = np.zeros_like(self._frequent)
        for subphrase_lengths, block_indices, bit_masks in self._last_cycle:
            lengths |= {length + 1 for length in subphrase_lengths}
            recent[block_indices] |= bit_masks
        return _ActivePhrases(frozenset(lengths), self._frequent, recent)

    def advance(
        self, new_phrases_df: DataFrame, lengths: list[int], num_partitions: int
    ) -> None:
        """Record a step's newly frequent phrases, collecting at most one bitmap to the driver."""
        extensible_lengths = [
            length for length in lengths if 0 < length < self._counting.most_words
        ]
        bit_index = _phrase_bit_index(
            F.xxhash64("lang"), F.col("phrase"), 64 * len(self._frequent)
        )
        bits_df = new_phrases_df.filter(
            F.col("n_words").isin(extensible_lengths)
        ).select(bit_index.alias("mark"))
        bit_mask = F.expr("shiftleft(1L, int(mark % 64))")
        blocks = (
            bits_df.groupBy(F.shiftright("mark", 6))
            .agg(F.bit_or(bit_mask))
            .coalesce(num_partitions)
            .toArrow()
        )
        block_indices = blocks[0].to_numpy()
        bit_masks = blocks[1].to_numpy().view(np.uint64)
        self._frequent[block_indices] |= bit_masks
        self._last_cycle.append((extensible_lengths, block_indices, bit_masks))


def _shard_texts(docs: DataFrame, num_shards: int) -> DataFrame:
    """Materialize the texts partitioned by ``shard``, so each step reads only one partition."""
    path = new_scratch_path(docs.sparkSession, "phrase-shards")
    texts_df = repartition_if_small(
        docs.select("lang", "text").filter(F.col("text") != "")
    ).select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
        F.pmod(F.hash("text"), num_shards).alias("shard"),
    )
    texts_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(texts_df.schema).parquet(path)


def _meets_step_threshold(config: CountingConfig) -> Column:
    """Test the per-step threshold, which every frequent phrase meets in at least one step."""
    return F.col("occurrences") >= math.ceil(config.least_count / config.shards)


def _scan(
    shard_df: DataFrame,
    step: int,
    active: _ActivePhrases,
    config: CountingConfig,
    num_partitions: int,
) -> _StepCounts:
    """Count the active phrases in one shard, pre-aggregating within tasks to avoid hot keys."""
    active_bc = shard_df.sparkSession.sparkContext.broadcast(tuple(active))
    observation, cleanup = Observation(), ExitStack()
    texts_df = shard_df.select("lang", F.xxhash64("lang").alias("seed"), "text")
    counts_df = (
        texts_df.mapInArrow(
            lambda batches: _count_batches(batches, active_bc), _COUNT_SCHEMA
        )
        .groupBy(*PHRASE_KEY)
        .agg(F.sum("occurrences").alias("occurrences"))
        .coalesce(num_partitions)
        .observe(
            observation, F.count_if(_meets_step_threshold(config)).alias("on_course")
        )
    )
    materialized_df = cleanup.enter_context(materialized(counts_df, "phrase-tally"))
    active_bc.destroy()
    return _StepCounts(
        materialized_df.withColumn("step", F.lit(step)),
        observation.get["on_course"],
        cleanup,
    )


def _build_step_events(
    cycle_counts: deque[_StepCounts],
    prior_events_df: DataFrame,
    step: int,
    config: CountingConfig,
) -> DataFrame:
    """Return the phrases that become frequent in this step, and frequent ones whose cycle ends."""
    counts_df = union_by_name(counts.rows for counts in cycle_counts)
    steps = range(step + 1 - len(cycle_counts), step + 1)
    locally_frequent_df = counts_df.filter(_meets_step_threshold(config))
    candidates_df = bloom_filter(
        counts_df,
        locally_frequent_df,
        PHRASE_KEY,
        sum(counts.on_course for counts in cycle_counts),
    )
    count_by_step = {
        i: F.when(F.col("step") == i, F.col("occurrences")).otherwise(0) for i in steps
    }
    phrase = F.col("phrase")
    n_words = F.col("n_words")
    phrases_df = (
        candidates_df.groupBy(*PHRASE_KEY)
        .agg(
            *(
                F.sum(occurrences).alias(f"in_{i}")
                for i, occurrences in count_by_step.items()
            )
        )
        .filter(sum(F.col(f"in_{i}") for i in steps) >= config.least_count)
        .withColumn("n_words", F.regexp_count(phrase, F.lit("[^ ]+")))
        .transform(detached)
    )
    frequent_df = broadcast_if_small(
        prior_events_df.filter("is_new").select(*PHRASE_KEY, "step")
    )
    for subphrase_col, words_to_take in (("head", n_words - 1), ("tail", 1 - n_words)):
        phrases_df = phrases_df.withColumn(
            subphrase_col, take_words(phrase, words_to_take)
        )
        phrases_df = phrases_df.join(
            frequent_df.toDF("lang", subphrase_col, f"{subphrase_col}_step"),
            ["lang", subphrase_col],
            "left",
        )
    both_frequent = F.isnotnull("head_step") & F.isnotnull("tail_step")
    start_step = F.when(n_words < 2, 0).when(
        both_frequent, F.greatest("head_step", "tail_step") + 1
    )
    total = sum(F.when(start_step <= i, F.col(f"in_{i}")).otherwise(0) for i in steps)
    active_df = phrases_df.filter(start_step + config.shards > step)
    return active_df.select(
        *PHRASE_KEY,
        total.alias("occurrences"),
        n_words,
        F.lit(step).alias("step"),
        (total - F.col(f"in_{step}") < config.least_count).alias("is_new"),
        (start_step + config.shards == step + 1).alias("is_complete"),
    ).filter(
        (F.col("occurrences") >= config.least_count) & F.expr("is_new OR is_complete")
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch], active_bc: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
            yield from _count_batch(batch[batch_slice], *active_bc.value)


def _count_batch(
    batch: pa.RecordBatch,
    lengths: frozenset[int],
    frequent: np.ndarray,
    recent: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Count active phrases, extending each by a word while both subphrases are in the bitmap."""
    normalized = (
        text.translate(_TRANSLATION_TABLE).replace(b".", b" . ")
        for text in to_utf8_bytes(batch["text"])
    )
    texts = pa.array([b". %b ." % text for text in normalized], pa.binary()).view(
        pa.string()
    )
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    languages = batch["lang"].dictionary_encode()
    word_ids = words.indices.to_numpy()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    vocabulary = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
    vocabulary_hashes, _ = word_hashes(
        pc.binary_join(vocabulary, " "), _TRANSLATION_TABLE
    )

    def count_phrases(starts: np.ndarray, length: int) -> list[pa.RecordBatch]:
        word_columns = {
            str(offset): word_ids[starts + offset] for offset in range(length)
        }
        phrases = pa.table(
            {"lang": languages.indices.take(row_indices[starts]), **word_columns}
        )
        phrases = phrases.group_by(phrases.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        decoded_words = [
            words.dictionary.take(phrases[name]) for name in word_columns
        ] or [pa.repeat("", len(phrases))]
        return pa.table(
            {
                "lang": languages.dictionary.take(phrases["lang"]),
                "phrase": pc.binary_join_element_wise(*decoded_words, " "),
                "occurrences": phrases["count_all"],
            }
        ).to_batches()

    starts = np.flatnonzero(word_ids != words.dictionary.index(".").as_py())
    hashes = batch["seed"].to_numpy().view(np.uint64)[row_indices[starts]]
    is_active = slice(None)
    if 0 in lengths:
        yield from count_phrases(starts, 0)
    for length in range(1, max(lengths) + 1):
        if length in lengths:
            yield from count_phrases(starts[is_active], length)
        hashes = mix64(hashes ^ vocabulary_hashes[word_ids[starts + length - 1]])
        maybe_frequent = _bitmap_contains(frequent, hashes)
        starts, hashes = starts[maybe_frequent], hashes[maybe_frequent]
        prefix_indices = np.flatnonzero(starts[1:] == starts[:-1] + 1)
        if length + 1 in lengths:
            is_recent = _bitmap_contains(recent, hashes)
            is_active = is_recent[prefix_indices] | is_recent[prefix_indices + 1]
        starts, hashes = starts[prefix_indices], hashes[prefix_indices]


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = _hash_to_bit_index(hashes, 64 * len(bitmap))
    return (bitmap[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63) & 1).astype(
        bool
    )


def _hash_to_bit_index(hashes: np.ndarray, marks: int) -> np.ndarray:
    return hashes - hashes // np.uint64(marks) * np.uint64(marks)


def _phrase_bit_index(seed: Column, phrase: Column, marks: int) -> Column:
    """Return the index at which scans look up a phrase in a bitmap of ``marks`` bits."""

    @F.arrow_udf("long")
    def compute_bit_indices(seeds: pa.Array, phrases: pa.Array) -> pa.Array:
        hashed_words, offsets = word_hashes(phrases, _TRANSLATION_TABLE)
        hashes = seeds.to_numpy().astype(np.uint64)
        lengths = np.diff(offsets)
        for position in range(lengths.max(initial=0)):
            row_indices = np.flatnonzero(lengths > position)
            hashes[row_indices] = mix64(
                hashes[row_indices] ^ hashed_words[offsets[row_indices] + position]
            )
        return pa.array(_hash_to_bit_index(hashes, marks).view(np.int64))

    return compute_bit_indices(seed, phrase)
