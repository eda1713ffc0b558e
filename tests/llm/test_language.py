"""Tests for rank-order language profiles: agreement with a reference implementation and held-out accuracy."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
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
from wellpanel.llm.language import (
    count_ngrams,
    fit_profiles,
    identify_languages,
    filter_by_language,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "aabcdeefg", "south": "defghiiéö", "east": "αβγδεa"}
LABELLED_ROWS = [
    (name, random_text((name, seed), 80, letters))
    for name, letters in ALPHABETS.items()
    for seed in range(6)
]
SCHEMA = "lang string, text string"


def reference_profile(text: str, size: int) -> dict[str, int]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    ranked = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(
        table(
            spark,
            [*LABELLED_ROWS, (None, "zzz"), ("mute", None), ("mute", "123")],
            SCHEMA,
        ),
        size=200,
    )


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    reference_profiles = {
        name: reference_profile(
            " ".join(t for lang, t in LABELLED_ROWS if lang == name), 200
        )
        for name in ALPHABETS
    }
    texts = [
        random_text(size, size, letters).title() + ", 12!"
        for letters in ALPHABETS.values()
        for size in (1, 9, 30_000)
    ]
    rows = in_id_order(
        identify_languages(make_documents(spark, texts), profiles, document_size=50)
    )
    for row, text in zip(rows, texts, strict=True):
        doc_profile = reference_profile(text, 50)
        distance, language = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 200
                    for ngram, rank in doc_profile.items()
                ),
                name,
            )
            for name, ranks in reference_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(1 - distance / (200 * len(doc_profile))),
        )
    assert extra_columns_unchanged(rows)


@pytest.mark.parametrize("stretch_chars", [1, 2, 7])
def test_chunked_counting_preserves_ngrams_at_chunk_boundaries(
    monkeypatch, stretch_chars
):
    texts = [*EDGE_CASE_TEXTS[1:], random_text(0, 40), "unbroken" * 9]
    expected = [dict(zip(*count_ngrams(text))) for text in texts]
    monkeypatch.setattr("wellpanel.llm.language._STRETCH_CHARS", stretch_chars)
    assert [dict(zip(*count_ngrams(text))) for text in texts] == expected


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = in_id_order(
        identify_languages(make_documents(spark, EDGE_CASE_TEXTS), profiles)
    )
    assert [row.lang_pred != "und" for row in rows] == [
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert profiles.nearest("日本語", 300) == ("east", 0.0)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    north = LABELLED_ROWS[0][1]
    east = LABELLED_ROWS[-1][1]
    docs = table(
        spark,
        [(1, north), (1, north), (None, east), (2, "日本語"), (3, "42"), (4, None)],
    )
    assert Counter(
        row.doc_id for row in filter_by_language(docs, profiles).collect()
    ) == {1: 2, None: 1}
    assert [
        row.text for row in filter_by_language(docs, profiles, ["east"]).collect()
    ] == [east]


def test_empty_tables(spark, profiles):
    empty_profiles = fit_profiles(table(spark, [], SCHEMA))
    docs = make_documents(spark, ["word", "42"])
    assert [
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    ] == ["und", "und"]
    assert [row.text for row in filter_by_language(docs, empty_profiles).collect()] == [
        "word"
    ]
    assert identify_languages(make_documents(spark, []), profiles).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    rows = in_id_order(jobs.document_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == language
        for row, language in zip(rows, labels, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
