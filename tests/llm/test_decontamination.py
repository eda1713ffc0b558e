"""Tests for containment search against a brute-force reference."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    extra_columns_unchanged,
    make_documents,
    random_text,
    table,
)
from wellpanel.llm import jobs
from wellpanel.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_matches(
    docs: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    doc_sets = [(doc_id, shingle_set(text)) for doc_id, text in docs]
    item_sets = [
        (item_id, item_set)
        for item_id, text in items
        if (item_set := shingle_set(text))
    ]
    scores = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
    ]
    return sorted(match for match in scores if match[2] >= threshold)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matches_brute_force_across_item_and_document_sizes(spark, threshold):
    rng = random.Random(4)
    question = "which of the following statements is true"
    items = [
        random_text(size, size)
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300, 1500)
    ]
    items += [f"{question} {random_text(seed, 12)}" for seed in "abc"] + [
        None,
        "",
        "?!",
        items[4],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        question,
        items[0],
        items[5].upper().replace(" ", ",\n"),
        items[4].rsplit(" ", 2)[0],
    ]
    for seed in range(150):
        item = rng.choice(items[:15])
        mutated_item = replace_random_words(
            item, seed, rng.randint(0, 1 + item.count(" ") // 15)
        )
        texts.append(
            f"{random_text(('before', seed), rng.choice([0, 30, 3000]))} {mutated_item} {random_text(('after', seed), 9)}"
        )
    texts.append(
        f"{items[9][:250]} {random_text('between', 80_000)} {items[9][250:]} {items[1]}"
    )
    matches_df = find_contamination(
        make_documents(spark, texts),
        table(spark, list(enumerate(items)), ITEM_SCHEMA),
        threshold,
    )
    expected = brute_force_matches(
        list(enumerate(texts)), list(enumerate(items)), threshold
    )
    assert sorted(map(tuple, matches_df.collect())) == expected and len(expected) > 30


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark, as_if_large):
    item = random_text("item", 20)
    clean = random_text("clean", 50)
    docs = table(
        spark,
        [
            (1, item),
            (1, item),
            (1, clean),
            (None, item),
            (None, clean),
            (2, None),
            (2, None),
        ],
    )
    result = drop_contaminated(
        docs, table(spark, [(None, item), (None, item)], ITEM_SCHEMA)
    )
    clean_rows = result.collect()
    assert sorted((row[:2] for row in clean_rows), key=str) == [
        (1, clean),
        (2, None),
        (2, None),
        (None, clean),
    ]
    assert result.columns == docs.columns and extra_columns_unchanged(clean_rows)


def test_duplicate_rows_do_not_inflate_containment(spark):
    item = random_text("item", 44)
    rows = [(1, item)] * 3 + [(2, random_text("item", 35))] * 3
    matches_df = find_contamination(
        table(spark, rows), table(spark, [(7, item)] * 2, ITEM_SCHEMA)
    )
    assert list(map(tuple, matches_df.collect())) == [(1, 7, 1.0)]


def test_empty_tables(spark):
    text = random_text(0, 30)
    assert (
        drop_contaminated(
            make_documents(spark, [text]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents(spark, []), table(spark, [(0, text)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    matches = sorted(
        map(tuple, jobs.benchmark_contamination(spark, sample_dir).collect())
    )
    assert matches and matches == brute_force_matches(docs, items, 0.8)
