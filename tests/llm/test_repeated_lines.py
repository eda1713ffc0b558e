"""Tests for repeated-line removal against brute-force and SQL reference implementations."""

import random
from collections import Counter

import duckdb
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    extra_columns_unchanged,
    in_id_order,
    make_documents,
    table,
)
from wellpanel.llm import jobs
from wellpanel.llm.repeated_lines import drop_repeated_lines, compute_keep_bitmaps
from wellpanel.llm.statements import REPEATED_LINES_SQL


def key_of(line: str) -> bytes:
    return line.encode().strip().lower()


def brute_force_line_dedup(
    texts: list[str | None], min_documents: int, keep_first: bool
) -> list[tuple]:
    lines_per_doc = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in lines_per_doc for key in set(map(key_of, lines)) if key
    )
    seen, results = set(), []
    for text, lines in zip(texts, lines_per_doc):
        kept_lines = []
        for line in lines:
            if doc_frequency[key_of(line)] < min_documents or (
                keep_first and key_of(line) not in seen
            ):
                kept_lines.append(line)
            seen.add(key_of(line))
        results.append(
            (text and "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


@pytest.mark.parametrize(("min_documents", "keep_first"), [(10, False), (2, True)])
def test_drop_repeated_lines_matches_brute_force(
    spark, as_if_large, min_documents, keep_first
):
    rng = random.Random(6)
    line_pool = [
        "Menu",
        " MENU\r",
        "\x0bmenu\t",
        "Été",
        "été",
        "\xa0menu",
        "",
        " ",
        *(f"Line {n}" for n in range(40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(90)),
    ]
    texts += ["nine"] * 9 + ["ten"] * 10 + ["alone\n" * 30]
    texts.append(
        "\n".join(
            "menu" if n in (0, 63, 64, 700, 701, 15_000) else f"own {n}"
            for n in range(20_000)
        )
    )
    cleaned_df = drop_repeated_lines(
        make_documents(spark, texts),
        min_documents,
        keep_first=keep_first,
        with_counts=True,
    )
    rows = in_id_order(cleaned_df)
    assert [
        (row.text, row.n_lines, row.n_dropped) for row in rows
    ] == brute_force_line_dedup(texts, min_documents, keep_first)
    assert extra_columns_unchanged(rows)


def test_keep_bitmaps_omit_unchanged_words_and_documents(spark):
    long_text = "\n".join("shared" if n == 130 else f"own {n}" for n in range(300))
    bitmaps = compute_keep_bitmaps(
        make_documents(spark, [long_text, "shared", "other"]), min_documents=2
    ).collect()
    assert {row.document.doc_id: row.keep_bitmap for row in bitmaps} == {
        0: [(2, ~0b100)],
        1: [(0, ~0b1)],
    }


def test_counts_duplicate_rows_as_one_document_and_handles_null_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\nb"), (None, "b\nd"), (None, None)]
    cleaned_df = drop_repeated_lines(table(spark, rows), min_documents=2)
    assert Counter(row[:2] for row in cleaned_df.collect()) == {
        (1, "a"): 2,
        (1, "c"): 1,
        (None, "d"): 1,
        (None, None): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(REPEATED_LINES_SQL).fetchall())
    assert (
        sorted(map(tuple, jobs.repeated_lines(spark, sample_dir).collect())) == expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
