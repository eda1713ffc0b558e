"""Jobs that run the corpus operators on stored tables. Each takes a Spark session and the data directory.

The jobs report counts and SHA-256 digests, so that two runs can be compared without transferring the corpus. To get
the texts, spans and ids themselves, call the operators directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.llm.bpe import encode_documents
from wellpanel.llm.decontamination import find_contamination
from wellpanel.llm.expressions import text_or_empty
from wellpanel.llm.language import fit_profiles, identify_languages
from wellpanel.llm.main_text import extract_main_text
from wellpanel.llm.near_duplicates import near_duplicate_groups
from wellpanel.llm.personal_data import find_personal_data
from wellpanel.llm.personal_kinds import BASE_KINDS
from wellpanel.llm.quality import score_quality
from wellpanel.llm.repeated_lines import drop_repeated_lines
from wellpanel.llm.token_counts import count_tokens
from wellpanel.llm.vocabulary import vocabulary_path
from wellpanel.sources.folders import resolve_hadoop_path
from wellpanel.sources.tables import read_columns, resolve_table_path

BPE_VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table. A single small file is repartitioned across all cores, since per-row work is expensive."""
    path = resolve_table_path(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        df.repartition(n_cores)
        if status.isFile() and status.getLen() < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training data."""
    return read_columns(spark, data_dir, "benchmark", ["item_id", "text"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, item) pairs where the document contains at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_corpus(spark, data_dir), read_benchmark(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, their digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_personal_data(read_corpus(spark, data_dir))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *[count_base_spans(kind.name) for kind in BASE_KINDS],
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, and digests of its packed token ids and decoded text."""
    path = vocabulary_path(BPE_VOCABULARY_FILE, tokenizer_dir)
    return encode_documents(read_corpus(spark, data_dir), path, decode=True).select(
        "doc_id", *token_digest_columns()
    )


def token_digest_columns() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for an encode/decode round trip."""
    return [
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's exact/near-duplicate group, and whether it differs from its own."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's UTF-8 size and SentencePiece token count, flagging counts over the context ``limit``."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir),
        vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text.

    A line is dropped if it appears in at least ten documents.
    """
    cleaned_df = drop_repeated_lines(read_corpus(spark, data_dir), with_counts=True)
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's URL, main text and main text length."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def is_held_out() -> Column:
    """Return true for a deterministic third of the documents, held out from fitting the language profiles."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, predicted language and score."""
    docs = read_corpus(spark, data_dir)
    predictions_df = identify_languages(docs, fit_profiles(docs.filter(~is_held_out())))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and the probability that it is high quality."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )
