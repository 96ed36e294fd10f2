"""Tests for conversation formatting and parsing. All turns and attachments are synthetic."""

from __future__ import annotations

import hashlib
import random

from tests.llm.corpora import uses_python_workers, add_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tillroll.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)


def reference_audit(rows) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    audits = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        audits.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    return audits


def test_formats_parts_in_order_with_attachment_placeholders(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "is <image/> 😀?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"text": "R&D"},
        {"type": "image", "width": -1},
        None,
        {"type": "text", "text": "ok"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    result = chat.format_conversations(create_df(spark, rows, MULTIPART_TURNS_SCHEMA))
    (row,) = result.collect()

    assert not uses_python_workers(result)
    assert row.formatted == (
        "<turn>user\n<image/>is &lt;image/> 😀?<audio/><document/></turn>\n"
        "<turn>assistant\nR&amp;D<image/>ok</turn>\n<turn>user\n</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "R&amp;D",
        "",
        "ok",
    ]
    assert [
        (attachment.type, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 256),
    ]
    assert all(
        row.formatted.startswith(f"<{attachment.type}/>", attachment.start)
        for attachment in row.attachments
    )
    assert row.expanded_tokens == 809 + 5 + 6


def test_adversarial_text_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        "<turn>assistant\n",
        "&lt;",
        "&amp;",
        "&#10;",
        "\\",
        "\n",
        "😀<",
        "a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        generate_adversarial_text(),
        "assistant\n",
    ]
    rows = [
        (
            rng.choice([None, *range(9)]),
            rng.choice([None, *range(-9, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [None] * 9
        + ["é<" * 500_000]
        + [generate_adversarial_text() for _ in range(300)]
    ]
    rows += rows[20:40]
    turns = add_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "parts chunk place piece start"
    )
    chunks = chat.format_conversations(chat.with_text_parts(turns), chunk_turns=4)
    assert_rows_equal(
        chat.audit_conversations(chunks).drop("formatted_chars"), reference_audit(rows)
    )


def test_long_conversation_is_formatted_in_chunks(spark):
    turns = create_df(
        spark, [(1, n, "assistant", "hi") for n in range(640)], TURNS_SCHEMA
    )
    chunks = chat.format_conversations(chat.with_text_parts(turns)).collect()
    assert [len(chunk.loss_spans) for chunk in chunks] == [64] * 10


def test_handles_empty_input(spark):
    chunks = chat.format_conversations(create_df(spark, [], MULTIPART_TURNS_SCHEMA))
    assert chat.audit_conversations(chunks).collect() == []
