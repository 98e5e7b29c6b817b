"""Tokenize formatted chats into model inputs: token ids, a loss mask and attachment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import lengths_to_offsets, to_long_list_array, text_batch_slices
from airtime.llm.chat_template import ChatTemplate
from airtime.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    Encoder,
    broadcast_tokenizer,
    get_worker_encoder,
)

_OUTPUT_ELEMENT_TYPES = {
    "input_ids": "long",
    "loss_mask": "boolean",
    "attachment_starts": "long",
}


def with_token_ids(
    formatted: DataFrame,
    tokenizer_path: str,
    first_control_id: int,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add ``input_ids``, ``loss_mask`` and ``attachment_starts`` to the output of ``format_chats``.

    The template's control strings get consecutive ids starting at ``first_control_id``, which
    should be above the vocabulary's id range so that plain text cannot encode to a control id.
    The mask has one flag per token.

    Each placeholder is a single token regardless of attachment size. ``attachment_starts`` holds
    their offsets after all are expanded to their ``tokens``. Turns without text contain only
    marker ids, long texts are not truncated, and existing columns with these names are replaced.
    """
    tokenizer_bc = broadcast_tokenizer(formatted.sparkSession, tokenizer_path)
    controls = template.controls
    placeholders = template.placeholders

    @F.arrow_udf(
        ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _OUTPUT_ELEMENT_TYPES.items()
        )
    )
    def encode(
        texts: pa.Array,
        markers: pa.Array,
        span_starts: pa.Array,
        attachment_tokens: pa.Array,
    ) -> pa.Array:
        row_offsets = lengths_to_offsets(_lengths(texts))
        texts = texts.flatten()
        markers = markers.flatten()
        ids, token_counts = _encode_texts(get_worker_encoder(tokenizer_bc), texts)
        # Every text run except the last in its row is followed by one control string.
        non_last_indices = np.delete(np.arange(len(texts)), row_offsets[1:] - 1)
        token_offsets = lengths_to_offsets(token_counts)
        insert_at = token_offsets[non_last_indices + 1]
        row_token_offsets = (
            token_offsets[row_offsets] + row_offsets - np.arange(len(row_offsets))
        )
        control_indices = (
            pc.index_in(markers, pa.array(controls)).to_numpy().astype(np.int64)
        )
        ids = np.insert(ids, insert_at, first_control_id + control_indices)

        char_lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        char_lengths[non_last_indices] += pc.utf8_length(markers).to_numpy()
        flat_mask = np.insert(
            np.repeat(
                _is_span_start(char_lengths, row_offsets, span_starts), token_counts
            ),
            insert_at,
            False,
        )

        is_placeholder = np.isin(
            control_indices, list(map(controls.index, placeholders))
        )
        attachment_starts = _expand_placeholder_offsets(
            (insert_at + np.arange(len(insert_at)))[is_placeholder],
            row_token_offsets,
            attachment_tokens,
        )
        masks = pa.ListArray.from_arrays(row_token_offsets.astype(np.int32), flat_mask)
        return pa.StructArray.from_arrays(
            [to_long_list_array(ids, row_token_offsets), masks, attachment_starts],
            list(_OUTPUT_ELEMENT_TYPES),
        )

    texts_and_markers = template.between_controls(F.col("text")), template.controls_in(
        F.col("text")
    )
    encoded = encode(*texts_and_markers, "loss_spans.start", "attachments.tokens")
    return formatted.withColumns(
        {name: encoded[name] for name in _OUTPUT_ELEMENT_TYPES}
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy()


def _encode_texts(encoder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text."""
    ids, offsets = zip(
        *(
            encoder.encode(texts[batch])
            for batch in text_batch_slices(texts, ENCODING_BATCH_BYTES)
        )
    )
    return np.concatenate(ids).astype(np.int64), np.concatenate(
        list(map(np.diff, offsets))
    )


def _is_span_start(
    char_lengths: np.ndarray, row_offsets: np.ndarray, span_starts: pa.Array
) -> np.ndarray:
    """Return a mask of the flattened pieces that start at the same offset as a span in their row."""
    char_offsets = lengths_to_offsets(char_lengths)
    row_starts = np.repeat(char_offsets[row_offsets[:-1]], _lengths(span_starts))
    return np.isin(char_offsets[:-1], row_starts + span_starts.flatten().to_numpy())


def _expand_placeholder_offsets(
    positions: np.ndarray, row_offsets: np.ndarray, attachment_tokens: pa.Array
) -> pa.Array:
    """Return each placeholder's token offset within its row after expanding the preceding ones."""
    attachments_per_row = _lengths(attachment_tokens)
    list_offsets = lengths_to_offsets(attachments_per_row)
    shifts = lengths_to_offsets(attachment_tokens.flatten().to_numpy() - 1)
    row_starts = np.repeat(
        row_offsets[:-1] + shifts[list_offsets[:-1]], attachments_per_row
    )
    return to_long_list_array(positions + shifts[:-1] - row_starts, list_offsets)
