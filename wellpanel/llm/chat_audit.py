"""Checksums parsed from formatted conversations, to verify that formatting neither lost nor leaked any text."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wellpanel.llm.chat import format_conversations, extract_loss_text, parse_turns


def format_and_audit(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then run ``audit_conversations`` using only the formatted texts and loss masks."""
    return audit_conversations(format_conversations(turns_df))


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Return one audit row per conversation in the output of ``format_conversations``.

    Each row has ``n_turns``, ``turns_sha256`` (over each turn's role and text, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text covered by the loss mask), and ``formatted_chars``.
    """
    text = F.col("formatted")
    turns = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parsed_df = segments_df.withColumns(
        {
            "turns": turns,
            "loss": extract_loss_text(text, F.col("loss_mask")),
            "formatted_chars": F.length(text).cast("long"),
        }
    )
    single_segment_df = parsed_df.where("n_segments = 1").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_segment_df = parsed_df.where("n_segments > 1").select(
        "conv_id", "segment", "turns", "loss", "formatted_chars"
    )
    if multi_segment_df.isEmpty():
        return single_segment_df
    schema = to_arrow_schema(single_segment_df.schema)
    sorted_df = multi_segment_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return single_segment_df.unionByName(
        sorted_df.mapInArrow(
            lambda batches: _compute_streaming_digests(batches, schema),
            single_segment_df.schema,
        )
    )


def _compute_streaming_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's segments sequentially, because partial SHA-256 digests cannot be merged."""
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for segment in conv_segments:
            turns_hash.update("".join(segment["turns"]).encode())
            loss_hash.update(segment["loss"].encode())
            n_turns += len(segment["turns"])
            loss_chars += len(segment["loss"])
            formatted_chars += segment["formatted_chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in values], schema=schema)
