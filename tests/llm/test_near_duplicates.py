"""Tests for MinHash signatures, connected components and near-duplicate groups against brute-force references."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    extra_columns_unchanged,
    in_id_order,
    make_documents,
    random_text,
    table,
)
from wellpanel.llm import jobs, near_duplicates
from wellpanel.llm.components import connected_components
from wellpanel.llm.darts import required_band_count, compute_signatures
from wellpanel.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wellpanel.llm.shingles import Hashes, mix64


def weighted_shingles(text: str) -> Counter:
    words = text.lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle or text: 1 + math.log(count) for shingle, count in counts.items()}
    )


def reference_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    groups = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(groups[node] for node in edge)
        groups = [low if group == high else group for group in groups]
    return groups


def brute_force_groups(texts: list[str | None]) -> list[int]:
    shingle_weights = [weighted_shingles(text or "") for text in texts]

    def is_near_duplicate(a: Counter, b: Counter) -> bool:
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        return (
            intersection > 0
            and intersection / (a.total() + b.total() - intersection) >= 0.8 - 1e-9
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_weights)), 2)
        if is_near_duplicate(shingle_weights[i], shingle_weights[j])
    ]
    return reference_components(len(shingle_weights), edges)


def compute_test_signatures(weights: np.ndarray, size: int) -> np.ndarray:
    rows, elements = np.nonzero(weights)
    return compute_signatures(
        Hashes(mix64(elements.astype(np.uint64) + 1), rows, len(weights)),
        weights[rows, elements],
        size,
    )


@pytest.mark.parametrize("elements", [2, 40, 30_000])
def test_signature_agreement_estimates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).uniform(0.2, 4, (2, elements))
    weights[0, : elements // 5] = 0
    first, second = compute_test_signatures(weights, 4096)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (compute_test_signatures(weights[1:], 4096) == second).all()


def test_band_count_is_minimal_for_target_false_negative_rate():
    bands = required_band_count(0.8, 5, 1e-5)
    assert (1 - 0.8**5) ** bands <= 1e-5 < (1 - 0.8**5) ** (bands - 1)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((159, leaf) for leaf in range(60, 160))]
    edges += [(rng.randrange(160, 300), rng.randrange(160, 300)) for _ in range(90)]
    roots = dict(
        connected_components(table(spark, edges, "left long, right long")).collect()
    )
    assert [roots.get(node, node) for node in range(300)] == reference_components(
        300, edges
    )


def test_groups_match_brute_force_with_skewed_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_NODES_PER_BLOCK", 7)
    base = random_text("base", 200)
    passage = random_text("passage", 120)
    long_text = random_text("long", 30_000)
    edit_chain = [random_text("chain", 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *(replace_random_words(base, seed, 1 + seed % 7) for seed in range(120)),
        *(f"{passage} {random_text(seed // 2, 60)} {seed}" for seed in range(80)),
        *edit_chain,
        *[
            base.upper(),
            long_text,
            replace_random_words(long_text, 0, 100),
            "a b c",
            "A  b\nc",
            "go " * 50,
            "go " * 60,
            "go " * 5,
        ],
        *[
            random_text("edge", 44),
            random_text("edge", 54),
            random_text("short of it", 43),
            random_text("short of it", 54),
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = in_id_order(near_duplicate_groups(make_documents(spark, texts)))
    expected = brute_force_groups(texts)
    assert [row.group_id for row in rows] == expected
    assert [row.is_duplicate for row in rows] == [
        group != doc_id for doc_id, group in enumerate(expected)
    ]


def test_groups_variants_of_missing_original_with_few_comparisons(spark, monkeypatch):
    texts = [
        replace_random_words(
            random_text("lost original", 150), seed, 2 + (seed % 4 > 0)
        )
        for seed in range(250)
    ]
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    groups = [
        row.group_id
        for row in in_id_order(near_duplicate_groups(make_documents(spark, texts)))
    ]
    assert groups == brute_force_groups(texts) and 1 < len(set(groups)) < len(texts)
    assert pair_counts[-1] < 0.05 * math.comb(len(texts), 2)


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third, fourth = (random_text(seed, 100) for seed in range(4))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (9, replace_random_words(first, 0, 1)),
        (None, third),
        (None, third),
    ]
    rows += [(7, fourth), (7, replace_random_words(fourth, 0, 1)), (8, None)]
    docs = table(spark, rows)
    result = drop_near_duplicates(docs)
    deduplicated_rows = result.collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        5: 2,
        None: 1,
        7: 1,
        8: 1,
    }
    assert {first, second, third, None} < {row.text for row in deduplicated_rows}
    assert result.columns == docs.columns and extra_columns_unchanged(deduplicated_rows)


def test_empty_table_and_invalid_threshold(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(make_documents(spark, []), threshold=0)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    groups = [
        row.group_id for row in in_id_order(jobs.near_duplicates(spark, sample_dir))
    ]
    assert groups == [
        docs["doc_id"][index] for index in brute_force_groups(docs["text"])
    ]
