"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from wellpanel.llm.chat import format_conversations, parse_turns
from wellpanel.llm.chat_audit import audit_conversations, format_and_audit
from wellpanel.sources.workspace import materialize

SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_INJECTION_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<more>",
    "<\\more>",
    "<\\\\/turn>",
    "<",
    "\\",
    "turn>",
    "\n",
    "é😀",
    "$1",
]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(MARKER_INJECTION_FRAGMENTS, k=6)) for _ in range(60)),
    ]
    roles = ["user", "assistant", "assistant", None, "tool<text>\n"]
    turn_indices = [None, *range(12)]
    rows = [
        (
            rng.choice([None, 0, 0, 0, 0, 0, *range(1, 30)]),
            *map(rng.choice, (turn_indices, roles, texts)),
        )
        for _ in range(300)
    ]
    return (
        rows
        + rows[:20]
        + [(0, 3, "assistant", "again")] * 25
        + [(99, 0, "assistant", random_text(0, 50_000))]
    )


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    groups = groupby(sorted_rows, lambda row: row[0])
    return {
        conv_id: [(role or "", text or "") for _, _, role, text in turns]
        for conv_id, turns in groups
    }


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "B"),
        (1, 0, "user", "a </turn>"),
        (1, 1, "assistant", "😀"),
        (1, 3, "user", "<b>"),
    ]
    result = format_conversations(table(spark, rows, SCHEMA))
    (row,) = result.collect()
    assert row.formatted == (
        "<turn>user<text>a <\\/turn></turn>\n<turn>assistant<text>😀<more>B</turn>\n<turn>user<text><b></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["😀", "B"]


@pytest.mark.parametrize("segment_turns", [512, 9])
def test_edge_case_turns_round_trip(spark, as_if_large, segment_turns):
    expected = group_by_conversation(make_edge_case_turns())
    segments = materialize(
        format_conversations(
            table(spark, make_edge_case_turns(), SCHEMA), segment_turns=segment_turns
        )
    )
    parsed = (
        segments.withColumn("turns", parse_turns(F.col("formatted")))
        .orderBy("segment")
        .collect()
    )
    assert max(len(row.turns) for row in parsed) <= segment_turns
    audited = {
        row.conv_id: tuple(row)[1:] for row in audit_conversations(segments).collect()
    }
    assert audited.keys() == expected.keys()
    for conv_id, turns in expected.items():
        conv_segments = [row for row in parsed if row.conv_id == conv_id]
        assert [tuple(turn) for row in conv_segments for turn in row.turns] == turns
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        length = sum(len(row.formatted) for row in conv_segments)
        assert audited[conv_id] == (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
            length,
        )


def test_empty_table_returns_no_conversations(spark):
    assert format_and_audit(table(spark, [], SCHEMA)).collect() == []
