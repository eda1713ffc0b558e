"""Near-duplicate detection with DartMinHash signatures and locality-sensitive hashing (LSH).

Each text is represented as a weighted set of word shingles. Words are split on whitespace and compared
case-insensitively, and a shingle that occurs n times has weight 1 + ln n. Two texts share an edge if their weighted
Jaccard similarity is at least the threshold, and each connected component forms a group.

1. Identical texts are deduplicated into a single node.
2. Nodes whose signatures match on an entire band share an LSH bucket.
3. Each bucket member is compared only with the bucket's most central member (its anchor), so the cost is linear in
   the bucket size.
4. For buckets that remain unresolved, exact prefix and bitmap filters generate the remaining candidate pairs.

Every edge is verified against the full texts, and bucket sizes are not capped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.llm.components import connected_components
from wellpanel.llm.darts import (
    compute_band_keys,
    required_band_count,
    compute_signatures,
)
from wellpanel.llm.expressions import text_or_empty
from wellpanel.llm.kernels import group_values_by_row, make_text_udf, make_text_pair_udf
from wellpanel.llm.shingles import (
    CASE_INSENSITIVE_MAP,
    Hashes,
    validate_similarity_options,
    hash_shingles,
)
from wellpanel.operators.columns import unique_column_name
from wellpanel.operators.lookup import join_lookup
from wellpanel.sources.workspace import materialize

_BAND_SIZE = 5
_NODES_PER_BLOCK = 1_000
_PARITY_WORDS = 16
# Ensures that a pair exactly at the threshold passes despite floating-point rounding.
_TOLERANCE = 1e-9


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return one ``(doc_id, group_id, is_duplicate)`` row per row of ``docs``.

    ``group_id`` is the smallest id in the document's group, and documents with any other id are flagged as duplicates.
    ``miss_rate`` is the probability that a pair exactly at the threshold shares no LSH bucket; more similar pairs are
    missed far less often.

    Null texts are treated as empty, and texts without words are only grouped with identical texts. A text shorter
    than a shingle is treated as a single shingle. Repeated rows get the same result. ``group_id`` is null only if
    every id in the group is null.
    """
    assignments = _assign_group_roots(docs, threshold, shingle_words, miss_rate)
    groups = _join_aggregate(
        assignments,
        assignments.groupBy("root").agg(F.min("doc_id").alias("group_id")),
        "root",
    )
    return groups.select(
        "doc_id",
        "group_id",
        (~F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Keep exactly one row from each group found by ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by the text's digest. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "document")
    keep_col = unique_column_name(docs, "stays")
    assignments = _assign_group_roots(docs, threshold, shingle_words, miss_rate)
    key_counts = assignments.groupBy(
        "root", F.struct("doc_id", "node").alias(key_col)
    ).count()
    first_key = F.min_by(key_col, F.struct(F.col(key_col)["doc_id"].isNull(), key_col))
    with_first_key = _join_aggregate(
        key_counts, key_counts.groupBy("root").agg(first_key.alias("first")), "root"
    )
    duplicate_keys = with_first_key.withColumn(
        keep_col, F.col(key_col) == F.col("first")
    ).filter(~F.col(keep_col) | (F.col("count") > 1))
    duplicate_keys = materialize(duplicate_keys.select(key_col, keep_col))

    flagged_df = join_lookup(
        docs.withColumn(key_col, F.struct("doc_id", _node_id())),
        duplicate_keys,
        [key_col],
        "left",
    )
    deduplicated_df = flagged_df.filter(F.col(keep_col).isNull())
    if not duplicate_keys.filter(keep_col).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter(keep_col).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, keep_col)


def _node_id() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(text_or_empty("text"), 256), 1, 32)).alias("node")


def _join_aggregate(df: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Join an aggregate back to its source rows, materializing it first so that Spark can split skewed join keys."""
    return df.join(materialize(aggregate_df), key)


def _assign_group_roots(
    docs: DataFrame, threshold: float, width: int, miss_rate: float
) -> DataFrame:
    """Return each row's ``doc_id``, its ``node``, and the ``root`` node of its group."""
    validate_similarity_options(threshold, width)
    bucket_udf = _make_lsh_bucket_udf(
        width, required_band_count(threshold, _BAND_SIZE, miss_rate)
    )
    sketches = materialize(
        docs.select("doc_id", _node_id(), bucket_udf("text").alias("buckets"))
    )
    members = materialize(_with_anchors(materialize(_find_shared_buckets(sketches))))

    candidate_nodes = materialize(members.select("node").distinct())
    texts = materialize(
        join_lookup(
            docs.select(_node_id(), "text"), candidate_nodes, ["node"]
        ).dropDuplicates(["node"])
    )
    non_anchors = members.filter("node != anchor")
    anchor_pairs = non_anchors.selectExpr(
        "node AS left", "anchor AS right", "centrality"
    ).distinct()
    anchor_edges = materialize(_verified(anchor_pairs, texts, threshold, width))
    unresolved_nodes = _find_unresolved_nodes(non_anchors, anchor_edges).join(
        texts, "node"
    )
    other_edges = materialize(
        _verified(
            _find_candidate_pairs(unresolved_nodes, threshold, width),
            texts,
            threshold,
            width,
        )
    )

    roots = connected_components(
        anchor_edges.drop("centrality").unionByName(other_edges)
    )
    assignments = sketches.join(roots, "node", "left")
    return materialize(
        assignments.select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    )


def _compute_weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[Hashes, np.ndarray]:
    shingles, counts = hash_shingles(texts, width, CASE_INSENSITIVE_MAP).counted()
    return shingles, 1 + np.log(counts)


def _make_lsh_bucket_udf(width: int, num_bands: int) -> Callable[..., Column]:
    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles, weights = _compute_weighted_shingles(texts, width)
        nonempty_rows = np.flatnonzero(shingles.sizes())
        band_keys = compute_band_keys(
            compute_signatures(shingles, weights, num_bands * _BAND_SIZE)[
                nonempty_rows
            ],
            num_bands,
        )
        return group_values_by_row(
            band_keys.ravel(), np.repeat(nonempty_rows, num_bands), len(texts)
        )

    return make_text_udf(compute_buckets, "array<long>")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size)`` for buckets that contain more than one node."""
    members = (
        sketches.select("node", "buckets")
        .distinct()
        .select("node", F.explode("buckets").alias("bucket"))
    )
    return _join_aggregate(
        members,
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "bucket",
    )


def _with_anchors(members: DataFrame) -> DataFrame:
    """Add each bucket's ``anchor`` (the member with the most LSH collisions) and its ``centrality`` (that count)."""
    centrality = members.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("centrality")
    )
    most_central = F.max(F.struct("centrality", F.col("node").alias("anchor"))).alias(
        "best"
    )
    anchors = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(most_central)
        .select("bucket", "best.*")
    )
    return _join_aggregate(members.drop("size"), anchors, "bucket")


def _verified(
    pairs: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the node pairs whose exact weighted Jaccard similarity is at least ``threshold``."""

    def compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left, left_weights = _compute_weighted_shingles(left_texts, width)
        right, right_weights = _compute_weighted_shingles(right_texts, width)
        similarities = []
        for left_range, right_range in zip(left.ranges(), right.ranges()):
            _, left_idx, right_idx = np.intersect1d(
                left.values[left_range],
                right.values[right_range],
                True,
                return_indices=True,
            )
            overlap = np.minimum(
                left_weights[left_range][left_idx],
                right_weights[right_range][right_idx],
            ).sum()
            similarities.append(
                overlap
                / (
                    left_weights[left_range].sum()
                    + right_weights[right_range].sum()
                    - overlap
                )
            )
        return pa.array(similarities, pa.float64())

    text_pairs = pairs.join(
        texts.selectExpr("node AS left", "text AS left_text"), "left"
    )
    text_pairs = text_pairs.join(
        texts.selectExpr("node AS right", "text AS right_text"), "right"
    )
    similarity = make_text_pair_udf(compute_similarities, "double")(
        "left_text", "right_text"
    )
    return text_pairs.filter(similarity >= threshold - _TOLERANCE).select(
        *pairs.columns
    )


def _find_unresolved_nodes(
    non_anchors: DataFrame, anchor_edges: DataFrame
) -> DataFrame:
    """Return ``(node, family)`` for nodes that share a bucket with a node from a different family.

    A node's ``family`` is the most central anchor it has an edge to, or the node itself if there is none. Nodes in the
    same family are already connected and do not need to be compared.
    """
    families = anchor_edges.groupBy(F.col("left").alias("node")).agg(
        F.max_by("right", F.struct("centrality", "right")).alias("family")
    )
    with_family = non_anchors.join(families, "node", "left").withColumn(
        "family", F.coalesce("family", "node")
    )
    mixed_buckets = (
        with_family.groupBy("bucket")
        .agg((F.min("family") != F.max("family")).alias("mixed"))
        .filter("mixed")
    )
    return (
        _join_aggregate(with_family, mixed_buckets, "bucket")
        .select("node", "family")
        .distinct()
    )


def _find_candidate_pairs(nodes: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return cross-family node pairs that may meet the threshold, with no false negatives.

    For a matching pair, the first shared shingle is in both prefixes, and neither text's total weight exceeds the
    other's ``heaviest_partner`` bound at that shingle. Each shingle's largest family is never self-joined and is
    salted across blocks to limit skew. Copies edited at different positions have similar prefixes, so they are pruned
    with the bitmaps from ``_build_parity_bitmaps``.
    """
    shingles = materialize(_explode_shingles(nodes, width))
    relaxed_threshold = threshold - 2 * _TOLERANCE
    prefixes = materialize(_select_prefix_shingles(shingles, relaxed_threshold))
    family_stats = prefixes.groupBy("shingle", "family").agg(
        F.count("*").alias("size"), F.min("total").alias("total")
    )
    shingle_stats = family_stats.groupBy("shingle").agg(
        F.count("*").alias("families"),
        F.max_by("family", F.struct("size", "family")).alias("largest"),
        F.min("total").alias("lightest"),
        F.ceil(F.sum("size") / _NODES_PER_BLOCK).alias("blocks"),
    )
    entries = _join_aggregate(
        prefixes, shingle_stats.filter("families > 1"), "shingle"
    ).filter("heaviest_partner >= lightest")
    entries = materialize(entries.join(_build_parity_bitmaps(shingles), "node"))
    hamming_distance_sql = " + ".join(
        f"bit_count(a.parity_{word} ^ b.parity_{word})" for word in range(_PARITY_WORDS)
    )
    replicated_entries = entries.filter("family != largest").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    salted_entries = entries.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    return (
        replicated_entries.alias("a")
        .join(salted_entries.alias("b"), ["shingle", "block"])
        .filter("b.family = b.largest OR a.family < b.family")
        .filter("a.total <= b.heaviest_partner AND b.total <= a.heaviest_partner")
        .filter(
            F.expr(hamming_distance_sql)
            <= F.expr("a.total + b.total")
            * (1 - relaxed_threshold)
            / (1 + relaxed_threshold)
        )
        .selectExpr(
            "least(a.node, b.node) AS left", "greatest(a.node, b.node) AS right"
        )
        .distinct()
    )


def _explode_shingles(nodes: DataFrame, width: int) -> DataFrame:
    """Return one row per node and distinct ``shingle``, with its ``weight`` and the node's ``total`` weight."""

    def compute_shingle_entries(texts: pa.Array) -> pa.Array:
        shingles, weights = _compute_weighted_shingles(texts, width)
        total_weights = np.bincount(shingles.rows, weights)[shingles.rows].astype(
            np.float64
        )
        columns = [shingles.values.view(np.int64), weights, total_weights]
        entries = pa.StructArray.from_arrays(columns, ["shingle", "weight", "total"])
        return group_values_by_row(entries, shingles.rows, len(texts))

    shingle_udf = make_text_udf(
        compute_shingle_entries,
        "array<struct<shingle: long, weight: double, total: double>>",
    )
    return nodes.select("node", "family", F.inline(shingle_udf("text")))


def _select_prefix_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Select each node's prefix: its rarest shared shingles, while the remaining weight can still meet the threshold.

    The remaining weight covers the current shingle and all more frequent ones. Shingles unique to a node sort first
    and common passages last, so sharing only a common passage does not generate candidates.
    """
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    most_frequent_first = Window.partitionBy("node").orderBy(
        F.desc("holders"), "shingle"
    )
    remaining_weight = F.sum("weight").over(
        most_frequent_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _join_aggregate(shingles, shared_shingles, "shingle")
        .withColumn(
            "heaviest_partner", remaining_weight * (1 + 1 / threshold) - F.col("total")
        )
        .filter(F.col("heaviest_partner") >= threshold * F.col("total"))
        .select("shingle", "node", "family", "total", "heaviest_partner")
    )


def _build_parity_bitmaps(shingles: DataFrame) -> DataFrame:
    """Build an XOR bitmap per node, in which each shingle flips one bit (Sandes et al., 2020).

    Each bit that differs between two bitmaps implies a shingle present in only one text. Shingle weights are at least
    1, so the Hamming distance is a lower bound on the weight of the symmetric difference.
    """
    word_index = F.pmod(F.shiftright("shingle", 6), _PARITY_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    word_masks = {
        f"parity_{index}": F.when(word_index == index, bit_mask).otherwise(0)
        for index in range(_PARITY_WORDS)
    }
    return shingles.groupBy("node").agg(
        *[F.bit_xor(mask).alias(name) for name, mask in word_masks.items()]
    )
