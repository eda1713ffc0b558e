"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so fixed-length signatures miss it.
Items are therefore partitioned by shingle count, and sketches are sized per partition:

* An item's sketch is its k smallest shingle hashes. The partition's k exceeds the number of shingles that may be
  missing from a match on its largest item, so a matching document always overlaps the sketch (no false negatives).
* A document's sketch is its smallest hashes, up to the maximum hash in the partition's sketches, so it grows with
  the document. Partitions that a document is too short to match are skipped.

The sketches are joined, and candidate pairs with enough overlap are verified against the full shingle sets. Words
are case-insensitive runs of letters and digits, so punctuation and formatting do not affect matching.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.expressions import document_key
from wellpanel.llm.kernels import group_values_by_row, make_text_udf
from wellpanel.llm.shingles import (
    ALPHANUMERIC_MAP,
    Hashes,
    validate_similarity_options,
    hash_shingles,
)
from wellpanel.operators.columns import unique_column_name
from wellpanel.operators.lookup import join_lookup
from wellpanel.sources.workspace import materialize

# Size sketches so a true match shares at least this many values; one common phrase then yields no candidate.
_EXTRA_SKETCH_VALUES = 2
# Bloom filters range from 512 KB to 32 MB. Saturation only lets more false positives through to the join.
_FEWEST_FILTER_WORDS = 2**16
_MOST_FILTER_WORDS = 2**22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return (document, item) pairs where the document has at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id`` and ``containment``.

    Null texts and texts without words never match. An item shorter than one shingle matches only documents that
    consist of exactly its words. Both inputs are deduplicated by id and text, and null ids are preserved.
    """
    matches = _find_matches(docs, benchmark, threshold, shingle_words)
    return matches.select("document.doc_id", "item.item_id", "containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    key_col = unique_column_name(docs, "document")
    flag_col = unique_column_name(docs, "found")
    matches = _find_matches(docs, benchmark, threshold, shingle_words)
    contaminated = materialize(
        matches.select(
            F.col("document").alias(key_col), F.lit(True).alias(flag_col)
        ).distinct()
    )
    flagged = join_lookup(
        docs.withColumn(key_col, document_key()), contaminated, [key_col], "left"
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(key_col, flag_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    validate_similarity_options(threshold, shingle_words)
    texts = docs.select(document_key().alias("document"), "text")
    items = materialize(_sketch_benchmark_items(benchmark, threshold, shingle_words))
    return _verified(
        materialize(_find_candidate_pairs(texts, items, shingle_words)),
        texts,
        items,
        shingle_words,
    )


def _hash_shingles_signed(texts: pa.Array, shingle_words: int) -> Hashes:
    """Hash shingles to signed integers so that numpy and Spark sort them identically."""
    hashes = hash_shingles(texts, shingle_words, ALPHANUMERIC_MAP)
    return Hashes(hashes.values.view(np.int64), hashes.rows, hashes.row_count)


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's shingles, partition and sketch, plus the shingle and sketch overlap a match requires."""

    def get_sorted_shingles(texts: pa.Array) -> pa.Array:
        distinct, _ = _hash_shingles_signed(texts, shingle_words).counted()
        return group_values_by_row(distinct.values, distinct.rows, len(texts))

    def min_overlap(size: Column) -> Column:
        return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))

    item_key = F.struct("item_id", F.xxhash64("text").alias("version")).alias("item")
    size = F.size("shingles")
    max_size = F.pow(2, "partition")
    sketch_length = (max_size - min_overlap(max_size) + _EXTRA_SKETCH_VALUES).cast(
        "int"
    )
    return (
        benchmark.select(
            item_key,
            make_text_udf(get_sorted_shingles, "array<long>")("text").alias("shingles"),
        )
        .dropDuplicates(["item"])
        .filter(size > 0)
        .withColumns({"partition": F.ceil(F.log2(size)), "needed": min_overlap(size)})
        .withColumn("sketch", F.slice("shingles", 1, sketch_length))
        .withColumn("needed_in_sketch", F.size("sketch") - (size - F.col("needed")))
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``(document, item)`` pairs whose sketches overlap enough for a possible match."""
    # Item sizes double from one partition to the next, so at most 32 rows are collected.
    bounds = items.groupBy("partition").agg(
        F.min("needed"), F.max(F.array_max("sketch"))
    )
    partitions = [tuple(row) for row in bounds.collect()]
    index = items.select(
        "item", "needed_in_sketch", "partition", F.explode("sketch").alias("value")
    )
    index = index.select(
        "item", "needed_in_sketch", F.expr("value ^ partition").alias("key")
    )
    bloom_filter = _build_bloom_filter(index.select("key"))

    def compute_sketch_keys(batch: pa.Array) -> pa.Array:
        hashes = _hash_shingles_signed(batch, shingle_words)
        sizes = hashes.sizes()
        keys = [np.zeros(0, np.int64)]
        rows = [np.zeros(0, np.int64)]
        for partition, min_shingles, max_hash in partitions:
            sketch = np.flatnonzero(hashes.values <= max_hash)
            sketch = sketch[
                _might_contain(bloom_filter.value, hashes.values[sketch] ^ partition)
            ]
            sketch = sketch[sizes[hashes.rows[sketch]] >= min_shingles]
            keys.append(hashes.values[sketch] ^ partition)
            rows.append(hashes.rows[sketch])
        order = np.argsort(np.concatenate(rows))
        return group_values_by_row(
            np.concatenate(keys)[order], np.concatenate(rows)[order], len(batch)
        )

    probes = _explode_distinct_keys(
        texts, make_text_udf(compute_sketch_keys, "array<long>")("text")
    )
    overlaps = (
        probes.join(index, "key")
        .groupBy("document", "item", "needed_in_sketch")
        .count()
    )
    return overlaps.filter("count >= needed_in_sketch").select("document", "item")


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the exact shingle overlap of each candidate pair and keep those that meet the threshold."""
    candidate_items = items.join(candidates.select("item").distinct(), "item")
    bloom_filter = _build_bloom_filter(
        candidate_items.select(F.explode("shingles").alias("key"))
    )

    def filter_shingles(batch: pa.Array) -> pa.Array:
        hashes = _hash_shingles_signed(batch, shingle_words)
        mask = _might_contain(bloom_filter.value, hashes.values)
        return group_values_by_row(hashes.values[mask], hashes.rows[mask], len(batch))

    candidate_docs = join_lookup(
        texts, candidates.select("document").distinct(), ["document"]
    )
    doc_keys = _explode_distinct_keys(
        candidate_docs, make_text_udf(filter_shingles, "array<long>")("text")
    ).distinct()
    item_keys = candidates.join(items, "item").select(
        "document",
        "item",
        "needed",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("key"),
    )
    overlaps = (
        item_keys.join(doc_keys, ["document", "key"])
        .groupBy("document", "item", "needed", "size")
        .count()
    )
    return overlaps.filter("count >= needed").selectExpr(
        "document", "item", "count / size AS containment"
    )


def _explode_distinct_keys(texts: DataFrame, keys: Column) -> DataFrame:
    return texts.select("document", F.explode(F.array_distinct(keys)).alias("key"))


def _build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Broadcast a bounded-size Bloom filter to prune rows before a shuffle. Each key sets two bits in one word."""
    n_words = min(
        max(2 ** keys.count().bit_length(), _FEWEST_FILTER_WORDS), _MOST_FILTER_WORDS
    )
    word_index = F.shiftright("key", 12).bitwiseAND(n_words - 1).alias("word")
    bit_mask = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    nonzero_words = (
        keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bitset[(keys >> 12) & (len(bitset) - 1)]
    return ((word >> (keys & 63)) & (word >> ((keys >> 6) & 63)) & 1).astype(bool)
