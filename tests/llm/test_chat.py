"""Chat formatting tests: a worked example and round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linewise.llm.chat import (
    PART_TYPE,
    audit_conversations,
    format_conversations,
    text_parts,
)
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<content>",
    "<image/>",
    "&lt;",
    "&amp;lt;",
    "\\### <",
    "😀",
]


def test_formats_attachments_as_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "vet.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [{"type": "text", "text": "A<"}, document, {"text": "😀"}, None],
        ),
        (
            1,
            0,
            "user",
            [image, {"type": "text", "text": "<image/>?"}, audio, {"type": "image"}],
        ),
        (1, 2, None, None),
    ]
    turns = spark.createDataFrame(rows, f"{TURN_SCHEMA}, parts array<{PART_TYPE}>")
    (row,) = format_conversations(with_conflicting_columns(turns)).collect()

    assert row.formatted == (
        "<turn>user<content><image/>&lt;image/>?<audio/><image/></turn>\n"
        "<turn>assistant<content>A&lt;<document/>😀</turn>\n"
        "<turn><content></turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "A&lt;",
        "😀",
    ]
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("image", None, 1),
        ("document", "vet.pdf", 512),
    ]
    assert all(
        row.formatted.startswith(f"<{attachment.type}/>", attachment.start)
        for attachment in row.attachments
    )
    assert (row.n_turns, row.n_segments, row.attachment_tokens) == (3, 1, 554)


def make_text_turns_df(spark, rows):
    turns = spark.createDataFrame(rows, f"{TURN_SCHEMA}, text string")
    return turns.withColumn("parts", text_parts(col("text")))


@pytest.mark.parametrize("segment_turns", [4, 1000])
def test_round_trip_preserves_text_and_turn_order(spark, segment_turns):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a<content>\n"]
    texts = ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS
    rows, expected = [], []
    for conv_id, length in [(1, 1), (2, 3), (None, 5), (3, 60)]:
        turns = [
            (turn, rng.choice(roles), rng.choice(texts))
            for turn in range(-1, length - 1)
        ]
        turns += [turns[-1], (None, "assistant", "tie"), (None, "user", "tie")] * (
            length > 3
        )
        rows += [(conv_id, *turn) for turn in turns]
        dialogue = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (dialogue, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )

    shuffled = make_text_turns_df(spark, rng.sample(rows, len(rows)))
    segments = format_conversations(shuffled, segment_turns=segment_turns)
    assert segments.agg(F.max("n_turns")).first()[0] <= segment_turns + 1
    assert_rows(audit_conversations(segments).drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    audit = audit_conversations(format_conversations(make_text_turns_df(spark, [])))
    plan = audit._jdf.queryExecution().simpleString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    assert_rows(audit, [])
