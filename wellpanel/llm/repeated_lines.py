"""Line-level deduplication across documents, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes, and the lines to keep are recorded in one compressed bitmap per document.
Computing the bitmaps does not shuffle any text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.llm.expressions import (
    WHITE_SPACE,
    bind_once,
    document_key,
    text_or_empty,
)
from wellpanel.operators.columns import unique_column_name
from wellpanel.operators.lookup import join_lookup
from wellpanel.sources.workspace import materialize

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_ALL_KEPT = -1


def compute_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``(document, keep_bitmap)`` for each document with at least one line to drop.

    Texts are split on line feeds. A line's key is the line with whitespace trimmed and ASCII letters lowercased. A line
    is dropped if its key has at least ``min_chars`` characters and occurs in at least ``min_documents`` documents.
    With ``keep_first``, the first occurrence by id (nulls first) and position is retained.

    A bitmap has one set bit per retained line, packed into 64-bit words. It is stored as sorted ``(word, bits)`` entries,
    omitting words in which every line is retained. Rows with the same id and text count as one document.
    """
    lines_df = materialize(_hash_lines(docs, min_chars))
    frequent_df = materialize(
        _find_first_occurrences(lines_df, keep_first).filter(
            F.col("documents") >= min_documents
        )
    )
    dropped_df = lines_df.join(frequent_df, _HASH_COLUMNS)
    if keep_first:
        dropped_df = dropped_df.filter(
            F.struct(*_DOCUMENT_KEY_COLUMNS, "position") != F.col("first")
        )
    bitmap_words_df = dropped_df.groupBy(
        *_DOCUMENT_KEY_COLUMNS, F.shiftright("position", 6).alias("word")
    ).agg(F.expr("~bit_or(shiftleft(1L, position & 63))").alias("bits"))
    bitmap = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return bitmap_words_df.groupBy(
        F.struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
    ).agg(bitmap.alias("keep_bitmap"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return every row of ``docs`` with the dropped lines removed from ``text``.

    A null text counts as one empty line and remains null; a text with all lines dropped becomes empty. ``with_counts``
    adds or replaces ``n_lines`` (before dropping) and ``n_dropped``. All other columns pass through.
    """
    key_col = unique_column_name(docs, "document")
    bitmap_col = unique_column_name(docs, "keep_bitmap")
    lookup_df = bitmaps.select(
        F.col("document").alias(key_col), F.col("keep_bitmap").alias(bitmap_col)
    )
    joined_df = join_lookup(
        docs.withColumn(key_col, document_key()), lookup_df, [key_col], "left"
    )
    lines = F.split(text_or_empty("text"), "\n")
    dropped_count = F.aggregate(
        bitmap_col,
        F.lit(0),
        lambda acc, entry: acc + F.bit_count(F.bitwise_not(entry["bits"])),
    )
    filtered_text = F.array_join(_select_kept_lines(lines, F.col(bitmap_col)), "\n")
    output_columns = {
        "text": F.when(
            F.col(bitmap_col).isNull() | F.col("text").isNull(), F.col("text")
        ).otherwise(filtered_text)
    }
    if with_counts:
        output_columns |= {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(dropped_count, F.lit(0)).cast("long"),
        }
    return joined_df.withColumns(output_columns).drop(key_col, bitmap_col)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """Run ``compute_keep_bitmaps``, materialize the result in shared storage, and pass it to ``apply_bitmaps``."""
    return apply_bitmaps(
        docs,
        materialize(compute_keep_bitmaps(docs, min_documents, min_chars, keep_first)),
        with_counts,
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    text = text_or_empty("text")
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines_df = keyed_df.select(
        "document", F.posexplode(F.split(lowercased, "\n")).alias("position", "line")
    )
    line_key = F.btrim("line", F.lit(WHITE_SPACE))
    hashes = [
        F.xxhash64(F.lit(seed), line_key).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return lines_df.filter(F.length(line_key) >= min_chars).select(
        *hashes, "document.*", "position"
    )


def _find_first_occurrences(lines_df: DataFrame, include_first: bool) -> DataFrame:
    """Count the ``documents`` containing each line hash and optionally find its ``first`` occurrence in the corpus.

    Range partitioning by both hash and document key avoids skew by spreading a very frequent line over many tasks.
    Each task streams through its sorted partition, keeps a line's first occurrence per document, and counts those.
    """
    sorted_df = lines_df.repartitionByRange(
        *_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS
    ).sortWithinPartitions(*_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS, "position")
    occurrence = F.row_number().over(
        Window.partitionBy(*_HASH_COLUMNS, *_DOCUMENT_KEY_COLUMNS).orderBy("position")
    )
    deduplicated_df = sorted_df.withColumn("occurrence", occurrence).filter(
        "occurrence = 1"
    )
    extra_aggs = (
        [F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "position")).alias("first")]
        if include_first
        else []
    )
    return deduplicated_df.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("documents"), *extra_aggs
    )


def _select_kept_lines(lines: Column, bitmap: Column) -> Column:
    """Decompress the bitmap by restoring its omitted words, and select the lines whose bit is set."""

    def expand_entry(entry: Column, index: Column) -> Column:
        previous_word_index = F.coalesce(F.get(bitmap, index - 1)["word"], F.lit(-1))
        omitted_words = F.array_repeat(
            F.lit(_ALL_KEPT).cast("long"), entry["word"] - previous_word_index - 1
        )
        return F.concat(omitted_words, F.array(entry["bits"]))

    def is_kept(words: Column, position: Column) -> Column:
        return (
            F.getbit(
                F.coalesce(F.get(words, F.shiftright(position, 6)), F.lit(_ALL_KEPT)),
                position % 64,
            )
            == 1
        )

    dense_bitmap = F.flatten(F.transform(bitmap, expand_entry))
    return bind_once(
        dense_bitmap,
        lambda words: F.filter(lines, lambda _, position: is_kept(words, position)),
    )
