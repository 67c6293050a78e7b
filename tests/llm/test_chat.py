"""Tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lyceum.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    PartVisitor,
    format_conversations,
    text_parts,
)
from lyceum.llm.chat_audit import audit_conversations
from lyceum.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, sort_rows, collect_rows

TYPED_TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"


def text(value: str | None) -> dict:
    return {"type": "text", "text": value}


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "a.wav", "seconds": 1.5}
    document = {"type": "document", "pages": 2}
    turns = [
        (1, 1, "assistant", [text("It's "), audio, text("😀")]),
        (1, 0, "user", [image, text("What?"), document]),
    ]
    row = format_conversations(frame(spark, TYPED_TURNS_SCHEMA, turns)).first()
    assert row.formatted == (
        "<s>[ROLE]user[/ROLE]<|image_1|>What?<|document_2|></s><s>[ROLE]assistant[/ROLE]It's <|audio_3|>😀</s>"
    )
    attachments = [
        (attachment.kind, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ]
    assert attachments == [
        ("image", "cat.png", 3),
        ("document", None, 1536),
        ("audio", "a.wav", 38),
    ]
    assert all(
        row.formatted.startswith(attachment.placeholder, attachment.start)
        for attachment in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "It's ",
        "😀",
    ]
    assert row.expanded_tokens == 3 + 1536 + 38 + 2 + 2 + 1


def test_malformed_parts_fall_back_to_text_or_minimal_attachment_and_cannot_inject_markers(
    spark,
):
    parts = [
        None,
        {"type": "video", "text": "a<"},
        text("/s"),
        text(">"),
        text("<|image_1|>"),
        {"type": "image"},
    ]
    parts.append({"type": "audio", "seconds": float("nan")})
    row = format_conversations(
        frame(spark, TYPED_TURNS_SCHEMA, [(1, 0, "</s>", parts), (1, 1, None, None)])
    ).first()
    assert list(ChatTemplate().parse(row.formatted)) == [
        ("</s>", "a</s><|image_1|><|image_1|><|audio_2|>"),
        ("", ""),
    ]
    assert row.formatted.count("<|") == 2
    assert [attachment.tokens for attachment in row.attachments] == [1, 1]


def test_custom_visitor_supports_new_part_type(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.attachment(part, part["seconds"] * 10)

    turns_df = frame(
        spark, TYPED_TURNS_SCHEMA, [(1, 0, "user", [{"type": "video", "seconds": 2.0}])]
    )
    assert format_conversations(turns_df, VideoPartVisitor()).first().attachments[0][
        :4
    ] == ("<|video_1|>", "video", None, 20)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "::\n", "<|im_end|>\n")]
)
def test_arbitrary_text_round_trips_across_segments(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<>[]/\\&|s:\n é", "\\&", "</s>[INST] ok [/INST]"]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 60_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    roles = ["user", "assistant", None]
    conv_ids = [1, 1, 2, -7, None]
    turn_numbers = [None, *range(-3, 40)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), content)
        for content in texts
    ]
    # Make rows with the same conversation, turn and role exact duplicates.
    rows = [next(other for other in rows if other[:3] == row[:3]) for row in rows]

    expected = []
    for conv_id in set(conv_ids):
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", content or "")
            for row_conv_id, turn, role, content in rows
            if row_conv_id == conv_id
        )
        full_text = "".join(
            f"{role}\n{content}\n" for *_, role, content in sorted_turns
        )
        loss_text = "".join(
            content for *_, role, content in sorted_turns if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(value.encode()).hexdigest() for value in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(sorted_turns), full_digest, len(loss_text), loss_digest)
        )

    turns_df = with_conflicting_columns(
        frame(spark, SCHEMAS["conversations"], rows)
    ).withColumn("parts", text_parts(col("text")))
    segments_df = format_conversations(
        turns_df.withColumn("segment", lit(5)), PartVisitor(template), segment_turns=4
    )
    assert [
        row[:5] for row in collect_rows(audit_conversations(segments_df, template))
    ] == sort_rows(expected)
    assert segments_df.agg(F.max("n_turns")).first()[0] < 40
    assert audit_conversations(format_conversations(turns_df.limit(0))).count() == 0


def test_only_multi_segment_conversations_are_reshuffled(spark):
    turn_numbers = {1: [0, 3], 2: [0, 4], 3: [1, None], 4: [9], None: [2]}
    turns = [
        (conv_id, turn, "user", [text("hi")])
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    segments_df = format_conversations(
        frame(spark, TYPED_TURNS_SCHEMA, turns), segment_turns=4
    )
    partial_segment_keys = [(2, 0), (2, 1), (3, 0), (3, None), (4, 2)]
    expected = [
        (1, 0, True, 2),
        (None, 0, True, 1),
        *((*segment_key, False, 1) for segment_key in partial_segment_keys),
    ]
    assert collect_rows(
        segments_df.select("conv_id", "segment", "is_whole", "n_turns")
    ) == sort_rows(expected)

    audit_df = audit_conversations(segments_df)
    assert {row.conv_id: row.n_turns for row in audit_df.collect()} == {
        conv_id: len(turn_numbers[conv_id]) for conv_id in turn_numbers
    }
    assert "ReusedExchange" in audit_df._jdf.queryExecution().executedPlan().toString()


def test_tied_turns_are_ordered_by_role_and_content(spark):
    turns = [
        (1, 0, role, [text(content)])
        for role, content in [("user", "b"), ("user", "a"), ("assistant", "c")]
    ]
    formatted = (
        format_conversations(frame(spark, TYPED_TURNS_SCHEMA, turns)).first().formatted
    )
    assert [content for _, content in ChatTemplate().parse(formatted)] == [
        "c",
        "a",
        "b",
    ]


def test_template_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="two or more characters"):
        ChatTemplate(role_end="\n")
