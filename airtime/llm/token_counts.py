"""Count tokens per document without materializing the document's token ids.

Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to its frequency
in each document, and the products are summed. A few pre-tokens make up most of any corpus and
would be hot keys in a shuffle, so a fixed number of the most frequent are broadcast and aggregated
per document on the map side, and only the rare ones are shuffled. Each text is pre-tokenized
twice: once to build the vocabulary and once to compute its own frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import byte_lengths, row_sums, text_batch_slices
from airtime.llm.corpus import deduplicate_by_id
from airtime.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from airtime.operators.sizing import repartition_if_small
from airtime.scratch import materialize

# Together, these limits cap the broadcast size for any corpus.
MAX_COMMON_PRE_TOKENS = 200_000
_MAX_COMMON_PRE_TOKEN_BYTES = 32

_FREQUENCY_COLUMNS = ["doc_id", "pre_token", "frequency", "n_bytes", "common_pieces"]


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    max_common_pre_tokens: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, using the given vocabulary.

    Null and empty texts have zero bytes and tokens, and texts are not truncated. Rows with a null
    id are dropped, and rows are deduplicated by id, keeping the maximum text. Other columns are
    ignored. ``max_common_pre_tokens`` affects only the execution plan, never the counts.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, vocabulary_path)
    texts_df = repartition_if_small(
        deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    )
    vocabulary_df = materialize(
        _count_pre_token_pieces(texts_df, tokenizer_bc), "pre-tokens"
    )
    # Requiring a minimum share of all occurrences bounds the number of rows in the top-k sort.
    total_occurrences = vocabulary_df.agg(F.sum("uses")).first()[0] or 0
    common_lookup = (
        vocabulary_df.filter(F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .filter(
            F.col("uses")
            > max(2, total_occurrences / (100 * max(max_common_pre_tokens, 1)))
        )
        .orderBy(F.desc("uses"), "pre_token")
        .limit(max_common_pre_tokens)
        .select("pre_token", F.col("pieces").cast("short"))
    )
    common_lookup = docs.sparkSession.sparkContext.broadcast(
        common_lookup.toArrow().combine_chunks()
    )
    rare_pieces = F.col("frequency") * F.zeroifnull("pieces")
    return (
        _count_pre_token_frequencies(texts_df, tokenizer_bc, common_lookup)
        .join(vocabulary_df, "pre_token", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes"), F.sum(F.col("common_pieces") + rare_pieces))
        .toDF("doc_id", "n_bytes", "n_tokens")
    )


def _pre_tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_bc: Broadcast
) -> Iterator[tuple]:
    """Yield batch slices, each with the pre-tokens of its texts and their row offsets."""
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], ENCODING_BATCH_BYTES):
            yield batch[batch_slice], *get_worker_encoder(tokenizer_bc).pre_tokens(
                batch["text"][batch_slice]
            )


def _count_pre_token_pieces(texts_df: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct pre-token's occurrence count (``uses``) and piece count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, pre_tokens, _ in _pre_tokenize_batches(batches, tokenizer_bc):
            counts = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch({"pre_token": pre_tokens.dictionary, "uses": counts})

    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(get_worker_encoder(tokenizer_bc).count_pieces(pre_tokens))

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_occurrences, "pre_token string, uses long"
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return counts_df.withColumn("pieces", count_pieces("pre_token"))


def _count_pre_token_frequencies(
    texts_df: DataFrame, tokenizer_bc: Broadcast, common_lookup: Broadcast
) -> DataFrame:
    """Count rare pre-tokens per document, plus a summary row for its bytes and common pieces.

    The summary row has zero frequency and uses the document id as its pre-token to avoid join skew.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, pre_tokens, offsets in _pre_tokenize_batches(batches, tokenizer_bc):
            doc_ids = batch["doc_id"]
            pre_token_ids = pre_tokens.indices.to_numpy()
            common_indices = pc.index_in(
                common_lookup.value["pre_token"], pre_tokens.dictionary
            )
            piece_counts = np.full(len(pre_tokens.dictionary), -1)
            piece_counts[common_indices.drop_null().to_numpy()] = common_lookup.value[
                "pieces"
            ].filter(common_indices.is_valid())
            piece_counts = piece_counts[pre_token_ids]
            totals = byte_lengths(batch["text"]), row_sums(
                piece_counts.clip(0), offsets
            )
            yield pa.record_batch(
                [doc_ids, doc_ids.cast("string"), 0 * totals[0], *totals],
                _FREQUENCY_COLUMNS,
            )

            rare_positions = np.flatnonzero(piece_counts < 0)
            row_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
            packed_keys, counts = np.unique(
                row_indices << 32 | pre_token_ids[rare_positions], return_counts=True
            )
            keys = doc_ids.take(packed_keys >> 32), pre_tokens.dictionary.take(
                packed_keys & 0xFFFFFFFF
            )
            yield pa.record_batch(
                [*keys, counts, 0 * counts, 0 * counts], _FREQUENCY_COLUMNS
            )

    schema_fields = (
        f"{name} {'string' if name == 'pre_token' else 'long'}"
        for name in _FREQUENCY_COLUMNS
    )
    return texts_df.mapInArrow(count_frequencies, ", ".join(schema_fields))
