"""All chat turns and attachments in this module are synthetic test data."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from airtime.llm.chat_format import (
    format_chats,
    extract_trainable_text,
    with_token_counts,
)
from airtime.llm.chat_template import ChatTemplate
from airtime.llm.chat_tokens import with_token_ids
from airtime.llm.content_parts import PART_FIELDS, AttachmentExpansion
from airtime.llm.tokenizing import tokenizer_path
from tests.llm.texts import BYTE_BPE, LONG_TEXT, library_ids, with_conflicting_columns
from tests.tables import make_df, values

PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PART_FIELDS.items())
PARTS_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"

FIRST_CONTROL_TOKEN_ID = 60_000
DEFAULT_TEMPLATE = ChatTemplate()
PIPE_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    turns={"user": ("<|user|>\n", "<|/user|>"), "assistant": ("<|bot|>\n", "<|/bot|>")},
    other_turn=("<|as|>", "<|:|>", "$"),
    image="<|image|>",
)


def said(text: str | None) -> dict:
    return {"type": "text", "text": text}


def parse_formatted_chats(
    formatted, template: ChatTemplate = DEFAULT_TEMPLATE
) -> dict[int, tuple]:
    parsed = formatted.select(
        "conv_id", template.read_turns(F.col("text")), extract_trainable_text(template)
    )
    return {
        conv_id: (list(map(tuple, turns)), trainable_text)
        for conv_id, turns, trainable_text in parsed.collect()
    }


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "b.wav", "milliseconds": 1001}
    document = {"type": "document", "uri": "c.pdf", "pages": 3}
    rows = [
        (1, 2, "assistant", [said("Sí: "), document, said("a[0] < b")]),
        (1, 0, "system", [said("Be brief")]),
        (1, 1, "user", [said("🙂 "), image, audio, said("[IMAGE]?")]),
    ]
    expansion = AttachmentExpansion(page_tokens=100)
    formatted = format_chats(
        make_df(spark, rows, PARTS_TURN_SCHEMA), F.col("parts"), expansion=expansion
    )
    (chat,) = with_token_counts(formatted, tokenizer_path(BYTE_BPE)).collect()
    assert chat.text == (
        "<s>[SYSTEM]Be brief[/SYSTEM][INST]🙂 [IMAGE][AUDIO]&#91;IMAGE]?[/INST]"
        "[REPLY]Sí: [DOCUMENT]a[0] < b</s>"
    )
    assert list(map(tuple, chat.attachments)) == [
        (chat.text.index("[IMAGE]"), "image", "a.png", 2 * 3),
        (chat.text.index("[AUDIO]"), "audio", "b.wav", 26),
        (chat.text.index("[DOCUMENT]"), "document", "c.pdf", 300),
    ]
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "Sí: ",
        "a[0] < b",
    ]
    texts = ["Be brief", "🙂 ", "&#91;IMAGE]?", "Sí: ", "a[0] < b"]
    assert chat.attachment_tokens == 332
    assert chat.n_tokens == 332 + 7 + sum(
        len(library_ids(BYTE_BPE, text)) for text in texts
    )


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, PIPE_TEMPLATE])
def test_adversarial_text_split_across_parts_round_trips_without_token_injection(
    spark, template
):
    rng = random.Random(3)
    rows = []
    expected = {}
    control_counts = {}
    fragments = [
        *template.controls,
        "&#91;",
        "&#38;",
        "&#60;",
        "&",
        "#",
        "[",
        "<",
        "\\",
        "\n",
        "é😀",
    ]
    for conv_id in range(300):
        turns = []
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(
                ["user", "assistant", "assistant", "tool", "", *fragments[:9]]
            )
            text = "".join(rng.choices(fragments, k=rng.randrange(6)))
            split_points = sorted(rng.choices(range(len(text) + 1), k=3))
            parts = [
                said(text[a:b])
                for a, b in zip([0, *split_points], [*split_points, len(text)])
            ]
            rows.append((conv_id, turn, role, parts))
            turns.append((role, text))
        expected[conv_id] = turns, "".join(
            text for role, text in turns if role == "assistant"
        )
        control_counts[conv_id] = 1 + sum(
            2 if role in template.turns else 3 for role, _ in turns
        )
    formatted = format_chats(
        make_df(spark, rows, PARTS_TURN_SCHEMA), F.col("parts"), template
    )
    assert parse_formatted_chats(formatted, template) == expected
    control_pattern = re.compile("|".join(map(re.escape, template.controls)))
    assert {
        row.conv_id: len(control_pattern.findall(row.text))
        for row in formatted.collect()
    } == control_counts


def tokens_by_brute_force(chat, template: ChatTemplate) -> tuple[list, list, list, int]:
    """Compute token IDs, loss mask, attachment offsets and expanded length segment by segment."""
    ids, mask, starts, n_tokens, offset = [], [], [], 0, 0
    attachment_tokens = {
        attachment.start: attachment.tokens for attachment in chat.attachments
    }
    for segment in re.split(
        f"({'|'.join(map(re.escape, template.controls))})", chat.text
    ):
        if segment in template.controls:
            segment_ids = [FIRST_CONTROL_TOKEN_ID + template.controls.index(segment)]
        else:
            segment_ids = library_ids(BYTE_BPE, segment)
        ids += segment_ids
        mask += [
            any(start <= offset < start + length for start, length in chat.loss_spans)
        ] * len(segment_ids)
        starts += [n_tokens] * (segment in template.placeholders)
        n_tokens += (
            attachment_tokens[offset]
            if segment in template.placeholders
            else len(segment_ids)
        )
        offset += len(segment)
    return ids, mask, starts, n_tokens


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, PIPE_TEMPLATE])
def test_token_ids_masks_and_attachment_starts_match_brute_force(
    spark, configured, template
):
    rng = random.Random(8)
    texts = [None, "", "é😀 b", " so it goes.", *template.controls]
    parts = [
        *map(said, texts),
        {"type": "audio", "milliseconds": 999},
        {"type": "document"},
    ]
    parts += [{"type": "image", "width": 2**31 - 1, "height": 90}] * 4
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", None]),
            rng.choices(parts, k=turn),
        )
        for conv_id in range(80)
        for turn in range(rng.randint(1, 5))
    ]
    rows.append((80, 0, "assistant", [said(LONG_TEXT)]))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        chats = format_chats(
            make_df(spark, rows, PARTS_TURN_SCHEMA), F.col("parts"), template
        )
        chats = with_token_counts(chats, tokenizer_path(BYTE_BPE), template)
        chats = chats.withColumn("loss_mask", F.lit("other"))
        chats = with_token_ids(
            chats, tokenizer_path(BYTE_BPE), FIRST_CONTROL_TOKEN_ID, template
        ).collect()
    assert len(chats) == 81 and any(len(chat.attachments) > 2 for chat in chats)
    for chat in chats:
        actual = chat.input_ids, chat.loss_mask, chat.attachment_starts, chat.n_tokens
        assert actual == tokens_by_brute_force(chat, template)


def test_long_conversation_splits_losslessly_into_bounded_chunks(spark):
    turns = [None] * 9 + list(range(-20, 40)) + [10**12]
    rows = [(1, turn, "assistant", f"turn {i:02}") for i, turn in enumerate(turns)]
    messages = make_df(spark, rows[::-1], TEXT_TURN_SCHEMA)
    chunks = format_chats(messages, most_turns=8).withColumn(
        "loss", extract_trainable_text()
    )
    chunks = chunks.orderBy("first_turn").collect()
    assert "".join(row.text for row in chunks) == format_chats(messages).first().text
    assert "".join(row.loss for row in chunks) == "".join(row[3] for row in rows)
    assert max(row.n_turns for row in chunks) == 8
    assert (
        {row.total_turns for row in chunks}
        == {sum(row.n_turns for row in chunks)}
        == {70}
    )


def test_format_chats_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "assistant", LONG_TEXT),
            (1, None, None, None),
            (None, 0, "user", "nobody's"),
        ],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            *[(2, 0, "assistant", "twice")] * 2,
        ],
        (3, 0, "assistant", ""),
    ]
    messages = with_conflicting_columns(
        make_df(spark, rows, TEXT_TURN_SCHEMA)
    ).withColumn("parts", F.lit("other"))
    assert parse_formatted_chats(format_chats(messages)) == {
        1: ([("", ""), ("assistant", LONG_TEXT)], LONG_TEXT),
        2: (
            [*[("assistant", "twice")] * 2, ("user", "a"), ("user", "b")],
            "twicetwice",
        ),
        3: ([("assistant", "")], ""),
    }


def test_format_chats_handles_edge_case_content_parts(spark):
    invalid_size_parts = [
        {"type": "image", "width": -5},
        {"type": "audio"},
        {"type": "document", "pages": 0},
    ]
    max_size_image = {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1}
    malformed_parts = [
        None,
        said(None),
        {"type": "video", "text": "a caption"},
        {"text": "!"},
    ]
    rows = [(1, 0, "user", None), (2, 0, "user", []), (3, 0, "user", malformed_parts)]
    rows += [(4, 0, "user", invalid_size_parts), (5, 0, "user", [max_size_image])]
    formatted = format_chats(make_df(spark, rows, PARTS_TURN_SCHEMA), F.col("parts"))
    assert values(formatted, "conv_id", "text", "attachments.tokens") == [
        (1, "<s>[INST][/INST]", []),
        (2, "<s>[INST][/INST]", []),
        (3, "<s>[INST]a caption![/INST]", []),
        (4, "<s>[INST][IMAGE][AUDIO][DOCUMENT][/INST]", [1, 1, 256]),
        (5, "<s>[INST][IMAGE][/INST]", [76695845**2]),
    ]


def test_format_chats_uses_one_shuffle_and_no_python_udfs(spark):
    formatted = format_chats(make_df(spark, [(1, 0, "user", "hi")], TEXT_TURN_SCHEMA))
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_empty_input_returns_no_rows(spark):
    formatted = format_chats(make_df(spark, [], TEXT_TURN_SCHEMA))
    assert with_token_counts(formatted, tokenizer_path(BYTE_BPE)).collect() == []
    assert (
        with_token_ids(
            formatted, tokenizer_path(BYTE_BPE), FIRST_CONTROL_TOKEN_ID
        ).collect()
        == []
    )


@pytest.mark.parametrize("begin", ["", "[INST]", "[INST]x", "<<s>", "<&>", "#start"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(begin=begin)
