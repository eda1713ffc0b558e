"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination and encoding.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve the
input columns. See the individual operators for how null ids, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.llm.bpe import encode_documents
from wellpanel.llm.decontamination import drop_contaminated
from wellpanel.llm.jobs import (
    BPE_VOCABULARY_FILE,
    is_held_out,
    read_benchmark,
    read_corpus,
    token_digest_columns,
)
from wellpanel.llm.language import fit_profiles, filter_by_language
from wellpanel.llm.near_duplicates import drop_near_duplicates
from wellpanel.llm.repeated_lines import drop_repeated_lines
from wellpanel.llm.vocabulary import vocabulary_path
from wellpanel.sources.tables import write_table
from wellpanel.sources.workspace import resolve_output_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the labelled languages."""
    return filter_by_language(docs, fit_profiles(docs.filter(~is_held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by at least ten documents and recompute ``n_chars``. Documents left empty are kept."""
    cleaned_df = drop_repeated_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and packed ``token_ids``."""
    encoded_df = encode_documents(
        docs, vocabulary_path(BPE_VOCABULARY_FILE), decode=True
    )
    return encoded_df.select("doc_id", *token_digest_columns(), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written as Parquet under the stage name, in ``output_dir`` or the shared directory, and read
    back by the next stage. A stage's intermediate tables are deleted once its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
