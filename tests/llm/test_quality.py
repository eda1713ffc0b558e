"""Test quality metrics against brute force, the label model on simulated votes, and predictions on unseen labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    extra_columns_unchanged,
    in_id_order,
    make_documents,
    random_text,
    table,
)
from wellpanel.llm import jobs
from wellpanel.llm.label_model import fit_class_conditional, fit_symmetric
from wellpanel.llm.quality import filter_by_quality, score_quality

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def simulate_votes(
    prior: float, sensitivity: list[float], specificity: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    shape = (200_000, len(sensitivity))
    is_good = rng.random((shape[0], 1)) < prior
    is_positive_vote = rng.random(shape) < np.where(
        is_good, sensitivity, 1 - np.array(specificity)
    )
    return np.unique(
        np.where(is_positive_vote, 1, -1) * (rng.random(shape) < 0.7),
        axis=0,
        return_counts=True,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(8)
    fuzz_texts = [
        "".join(rng.choices([*"aab  \n\t#é😀", "a b a b "], k=rng.randrange(120)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a b c d e",
        "a b c d e",
        f"{random_text(1, 60_000)} {random_text(1, 7)}",
    ]
    rows = in_id_order(score_quality(make_documents(spark, texts)))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == [
        reference_metrics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_label_model_recovers_accuracies_without_labels():
    sensitivity = [0.99, 0.95, 0.9, 0.7, 0.97]
    specificity = [0.5, 0.9, 0.7, 0.6, 0.3]
    model = fit_class_conditional(*simulate_votes(0.85, sensitivity, specificity))
    assert [model.prior, *model.sensitivity, *model.specificity] == pytest.approx(
        [0.85, *sensitivity, *specificity], abs=0.02
    )
    accuracy = [0.95, 0.8, 0.7, 0.6]
    assert fit_symmetric(
        *simulate_votes(0.5, accuracy, accuracy), (0, 1)
    ).sensitivity == pytest.approx(accuracy, abs=0.02)


def test_tolerates_single_failed_rule_and_rejects_low_quality_text(spark):
    good_texts = [
        "\n".join(f"{random_text((seed, line), 20)}." for line in range(4))
        for seed in range(60)
    ]
    unpunctuated_texts = [text.replace(".", "") for text in good_texts[:10]]
    bad_texts = [
        text.replace(" ", separator)
        for text in good_texts[:6]
        for separator in (" | ", "### ")
    ]
    bad_texts += [text.upper().replace(" ", "!! ") for text in good_texts[:6]]
    rows = in_id_order(
        score_quality(
            make_documents(spark, good_texts + unpunctuated_texts + bad_texts)
        )
    )
    assert [row.kept for row in rows] == [True] * 70 + [False] * 18


def test_filter_returns_passing_rows_unchanged_with_duplicate_ids(spark):
    good_texts = [random_text(seed, 40) for seed in range(30)]
    bad_texts = [
        None,
        "",
        "too short",
        *(text.upper().replace(" ", "!! ") for text in good_texts[:4]),
    ]
    docs = table(
        spark,
        [(doc_id, text) for doc_id in (None, 1, 1) for text in good_texts + bad_texts],
    )
    docs = docs.selectExpr("*", "0 AS row", "0 AS figures", "0 AS kept", "0 AS n_words")
    result = filter_by_quality(docs)
    rows = result.collect()
    assert Counter(row.text for row in rows) == dict.fromkeys(good_texts, 3)
    assert result.dtypes == docs.dtypes and extra_columns_unchanged(rows)
    assert filter_by_quality(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("ids", [[], [None, 1, 1]])
def test_empty_tables_null_ids_and_duplicate_rows(spark, ids):
    docs = table(spark, [(doc_id, random_text(0, 40)) for doc_id in ids])
    assert [row.kept for row in score_quality(docs).collect()] == [True] * len(ids)


def test_predictions_match_unseen_labels_on_sample_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    scored_rows = (
        jobs.document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.is_good for row in scored_rows) >= 0.97 * len(
        scored_rows
    )
    assert {row.kept for row in scored_rows} == {True, False}
