"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    extra_columns_unchanged,
    in_id_order,
    make_documents,
    table,
)
from wellpanel.llm import jobs
from wellpanel.llm.personal_data import (
    LABELERS,
    candidate_spans,
    find_personal_data,
    fit_span_classifier,
    redact,
    redact_personal_data,
)
from wellpanel.sources.workspace import materialize

LEARNED_PII_CASES = {
    "Please thank Maria Schneider for it.": ("name", "Maria Schneider"),
    "It was signed Ottokar Zwiebel today.": ("name", "Ottokar Zwiebel"),
    "She lives at 42 Larch Hollow Road now.": ("address", "42 Larch Hollow Road"),
    "He was born on 1984-03-17 in town.": ("birth_date", "1984-03-17"),
    "Just call (415) 555-0132 tonight.": ("local_phone", "(415) 555-0132"),
    "My SSN is 219-09-9999, sadly.": ("social_security", "219-09-9999"),
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': (
        "secret",
        "9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    ),
}
NON_PII_TEXTS = [
    "Under the GNU General Public License, version 3.",
    "The report of 2019-03-17 covers Lower Basin.",
    "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0 for it.",
    "Order 000-12-3456 has left, with part 123-045-6789.",
]


def extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def is_card(span: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(span)))
    )
    return 14 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(float(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def base_spans(row) -> list[tuple[str, int, int]]:
    return [tuple(span)[:3] for span in row.spans if span.base]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *"0129..--  +@_a()😀\n",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "x@y.z",
        "+1 (555) 010-9999",
        "256",
        "0007",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    rows = in_id_order(find_personal_data(make_documents(spark, texts)))
    assert list(map(base_spans, rows)) == list(map(plain_spans, texts))
    assert {
        span.kind for row in rows for span in row.spans if not span.base
    }.isdisjoint(REFERENCE_RULES)


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@" + "b." * 50_000,
        "1.2.3.4, " * 5_000,
    ]
    spans = list(
        map(base_spans, in_id_order(find_personal_data(make_documents(spark, texts))))
    )
    assert spans == [
        [],
        [],
        [],
        [("email", 0, 100_001)],
        [("ip", 9 * n, 9 * n + 7) for n in range(5_000)],
    ]


def test_fitted_classifier_detects_additional_pii_types_without_false_positives(
    spark, sample_dir
):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    candidates = candidate_spans(F.col("text")).alias("candidates")
    classifier = fit_span_classifier(materialize(sample_df.select(candidates)))
    texts = [*LEARNED_PII_CASES, *NON_PII_TEXTS]
    rows = in_id_order(
        make_documents(spark, texts).select(
            "doc_id", classifier.spans(candidates).alias("spans")
        )
    )
    detected = [
        [(s.kind, text[s.start : s.end]) for s in row.spans if not s.base]
        for row, text in zip(rows, texts)
    ]
    assert detected == [[span] for span in LEARNED_PII_CASES.values()] + [[]] * len(
        NON_PII_TEXTS
    )


def test_conflicting_labeler_gets_lower_sensitivity(spark):
    docs = make_documents(
        spark, [f"order, contact user{number}@example.com" for number in range(200)]
    )
    candidates_df = materialize(
        docs.select(candidate_spans(F.col("text")).alias("candidates"))
    )
    sensitivity = dict(
        zip(LABELERS, fit_span_classifier(candidates_df).labelers.sensitivity)
    )
    assert sensitivity["counter_cue"] < sensitivity["placeholder"] < sensitivity["cue"]


def test_redaction_merges_overlapping_spans(spark):
    spans = [("ip", 2, 8), ("card", 3, 5), ("card", 6, 9), ("name", 9, 10)]
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    span_structs = [dict(zip(("kind", "start", "end"), span)) for span in spans]
    docs = table(
        spark,
        [(0, "😀 23456789 z", span_structs), (1, "plain", []), (2, None, [])],
        schema,
    )
    redacted_df = docs.withColumn("text", redact(F.col("text"), F.col("spans")))
    assert [row.text for row in in_id_order(redacted_df)] == [
        "😀 [ip][name] z",
        "plain",
        None,
    ]


def test_redacts_rows_independently_with_duplicate_ids(spark):
    expected = {
        "😀 mail x@y.z or ping 10.0.0.1!": "😀 mail [email] or ping [ip]!",
        "x@y.z": "[email]",
    }
    expected |= {text: text for text in EDGE_CASE_TEXTS}
    docs = table(
        spark, [(doc_id, text) for doc_id in (None, 1, 1) for text in expected]
    )
    rows = redact_personal_data(docs.withColumn("candidates", F.col("text"))).collect()
    assert len(rows) == 3 * len(expected) and extra_columns_unchanged(rows)
    assert {(row.candidates, row.text) for row in rows} == set(expected.items())
    assert redact_personal_data(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [(None, "x@y.z"), (1, "x@y.z"), (1, "x@y.z")]])
def test_empty_tables_null_ids_and_duplicate_rows(spark, rows):
    result_rows = find_personal_data(table(spark, rows)).collect()
    assert list(map(base_spans, result_rows)) == [[("email", 0, 5)]] * len(rows)


def test_job_counts_and_hashes_base_spans(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        in_id_order(jobs.personal_data(spark, sample_dir)), texts, strict=True
    ):
        spans = plain_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
        assert row.spans.count("secret") == text.lower().count('token = "')
