"""A runtime filter that drops most rows with no matching join key before a shuffle.

It is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): each key sets a few bits of one 64-bit word. The filter is built with a regular
aggregation and applied with a broadcast join whose size is bounded regardless of the key count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import join_by_key
from airtime.operators.sizing import TINY_TABLE_BYTES, is_small
from airtime.sources.sizes import input_bytes

_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

# The false positive rate is about 0.5% up to this many keys, and rises beyond that.
CAPACITY = _MAX_WORDS * _KEYS_PER_WORD


def bloom_filter(
    df: DataFrame, build_df: DataFrame, key: Sequence[Column | str], num_keys: int
) -> DataFrame:
    """Return rows whose key is in ``build_df``, plus some false positives. Matching is null-safe.

    ``num_keys`` estimates the distinct keys in ``build_df`` and is only used to size the filter.
    """
    return bloom_split(df, build_df, key, num_keys)[0]


def bloom_split(
    df: DataFrame, build_df: DataFrame, key: Sequence[Column | str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`bloom_filter` and the rest, without shuffling it."""
    num_words = min(max(math.ceil(num_keys / _KEYS_PER_WORD), 1), _MAX_WORDS)
    key_hash = F.col("_digest")
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    def with_hash(table: DataFrame) -> DataFrame:
        return table.withColumn("_digest", F.xxhash64(*key))

    bitset = (
        with_hash(build_df)
        .groupBy(word_idx.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_idx == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    # With an inner join, Spark would push a later semi or anti join below it and shuffle all rows.
    return tuple(
        with_hash(df).join(F.broadcast(bitset), might_contain, how).drop("_digest")
        for how in ("left_semi", "left_anti")
    )


def bloom_semi_join(
    df: DataFrame, saved: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Run an exact semi join with a saved table, without shuffling most unmatched rows."""
    if is_small(saved):
        return join_by_key(df, F.broadcast(saved), key, "left_semi")
    return join_by_key(
        bloom_filter(df, saved, key, saved.count()), saved, key, "left_semi"
    )


def bloom_anti_join(
    df: DataFrame,
    saved: DataFrame,
    key: Sequence[Column | str],
    post_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run an exact anti join with a saved table. Only shuffled rows go through ``post_shuffle``."""
    if input_bytes(saved) <= TINY_TABLE_BYTES:
        return join_by_key(df, F.broadcast(saved), key, "left_anti")
    candidates, unmatched = bloom_split(df, saved, key, saved.count())
    return unmatched.union(
        post_shuffle(join_by_key(candidates, saved, key, "left_anti"))
    )
