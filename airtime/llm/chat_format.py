"""Format conversations as training text with a loss mask, attachments and expanded token counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.arrays import lengths_to_offsets, row_sums, text_batch_slices
from airtime.llm.chat_template import ChatTemplate
from airtime.llm.content_parts import AttachmentExpansion, PartRenderer, text_part
from airtime.llm.conversations import (
    SEGMENT_KEY,
    TURNS_PER_SEGMENT,
    with_turn_positions,
)
from airtime.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)


def format_chats(
    messages: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    expansion: AttachmentExpansion = AttachmentExpansion(),
    most_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply a chat template to messages with ``conv_id``, ``turn``, ``role`` and a ``parts`` array.

    If ``parts`` is omitted, the ``text`` column is used. The result contains the formatted
    ``text``, ``loss_spans`` covering the trained roles' text, and ``attachments`` in placeholder
    order, each with its ``type``, ``uri`` and expanded ``tokens``. Each ``start`` is a zero-based
    code point offset. Conversations longer than ``most_turns`` are split across rows: each holds
    ``n_turns`` of the ``total_turns`` starting at ``first_turn``, and concatenating their texts
    gives the full conversation.

    Null turns sort first, with ties broken by role, text and parts. Duplicate rows count as
    separate turns. Null roles, texts and parts are treated as empty, and long texts are not
    truncated. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    parts = F.array(text_part(F.col("text"))) if parts is None else parts
    role, position = F.col("role"), F.col("position")
    turns = messages.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(parts, F.array()).alias("parts"),
    )
    tiebreakers = [role, F.array_join("parts.text", ""), "parts"]
    turns = with_turn_positions(turns, tiebreakers, most_turns)

    # Explode each turn into pieces: the opening marker (index 0), its parts and the closing marker.
    piece_no = F.col("piece_no")
    closing_no = F.size("parts") + 1
    opening = F.concat(
        F.when(position == 0, template.begin).otherwise(""), template.opening(role)
    )
    marker = F.when(piece_no == 0, opening).when(
        piece_no == closing_no, template.closing(role)
    )
    rendered_part = PartRenderer(template, expansion).visit(
        F.get("parts", piece_no - 1)
    )
    is_trained = role.isin(*template.trained_roles) & F.isnull("marker")
    pieces = (
        turns.withColumn("piece_no", F.explode(F.sequence(F.lit(0), closing_no)))
        .withColumns({"marker": marker, "flat": rendered_part})
        .withColumns(
            {"text": F.coalesce("marker", "flat.text"), "is_trained": is_trained}
        )
    )
    return _concat_segment_pieces(pieces)


def _concat_segment_pieces(pieces: DataFrame) -> DataFrame:
    """Concatenate each segment's pieces, which are already colocated in one partition."""
    attachment = F.col("flat.attachment")
    running_window = Window.partitionBy(*SEGMENT_KEY).orderBy("position", "piece_no")
    length = F.col("length")
    is_text = attachment.isNull()
    with_offsets = pieces.withColumn("length", F.length("text").cast("long"))
    with_offsets = with_offsets.withColumn(
        "start", F.sum(length).over(running_window) - length
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        entry = F.when(condition & (length > 0), F.struct("start", *fields))
        return F.sort_array(F.collect_list(entry))

    attachment_fields = (
        attachment[name].alias(name) for name in ("type", "uri", "tokens")
    )
    segments = with_offsets.groupBy(*SEGMENT_KEY).agg(
        F.min("position").alias("first_turn"),
        F.count_if(F.col("piece_no") == 0).alias("n_turns"),
        F.max("total_turns").alias("total_turns"),
        F.array_join(collect_sorted(F.lit(True), "text")["text"], "").alias("text"),
        collect_sorted(F.col("is_trained") & is_text, length).alias("loss_spans"),
        collect_sorted(~is_text, *attachment_fields).alias("attachments"),
    )
    return segments.drop("stretch")


def with_token_counts(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``attachment_tokens`` and ``n_tokens``, the total length after placeholder expansion.

    Plain text is tokenized with the given vocabulary file. Each marker counts as one token.
    """
    tokenizer_bc = broadcast_tokenizer(formatted.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def count_unexpanded_tokens(text_runs: pa.Array) -> pa.Array:
        texts = text_runs.flatten()
        runs_per_row = text_runs.value_lengths().to_numpy()
        batches = text_batch_slices(texts, ENCODING_BATCH_BYTES)
        counts = [
            np.diff(get_worker_encoder(tokenizer_bc).encode(texts[batch])[1])
            for batch in batches
        ]
        return pa.array(
            row_sums(np.concatenate(counts), lengths_to_offsets(runs_per_row))
            + runs_per_row
            - 1
        )

    attachment_tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    text_tokens = count_unexpanded_tokens(
        template.between_controls(F.col("text"))
    ) - F.size("attachments")
    return formatted.withColumns(
        {
            "attachment_tokens": attachment_tokens,
            "n_tokens": text_tokens + attachment_tokens,
        }
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by a formatted row's loss mask."""
    text = F.col("text")
    span_texts = F.transform(
        "loss_spans", lambda span: F.substr(text, span["start"] + 1, span["length"])
    )
    return template.unescape(F.array_join(span_texts, ""))
