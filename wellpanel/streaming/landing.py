"""Streaming ingestion of sheet rows from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.sheets import ROW_KEY, delivered_once, stored_name
from wellpanel.sources.tables import read_columns
from wellpanel.sources.workspace import materialize, resolve_output_folder
from wellpanel.streaming.runner import read_stream, run_stream
from wellpanel.streaming.sinks import AppendTable, KeyedTable

_KEY_SCHEMA = "upload_id bigint, row_no bigint"
_LANDED_ROW_SCHEMA = (
    f"{_KEY_SCHEMA}, outcome string, stored_name string, cells array<string>"
)


def landing_stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each sheet row exactly once, despite duplicate or late delivery, and return all rows with their outcome.

    Workbook rows go to ``landed_rows``, and the rest to ``refused_rows`` with the rejection reason. Rows are
    deduplicated against the ``landed_keys`` index, from which each micro-batch reads only its own uploads.
    No streaming state is kept.
    """
    output_root = resolve_output_folder(spark, output_dir)
    accepted_table = AppendTable(
        spark, f"{output_root}/landed_rows", _LANDED_ROW_SCHEMA
    )
    rejected_table = AppendTable(
        spark, f"{output_root}/refused_rows", _LANDED_ROW_SCHEMA
    )
    key_index = KeyedTable(
        spark, f"{output_root}/landed_keys", _KEY_SCHEMA, ROW_KEY, bucket_by="upload_id"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = delivered_once(batch_df).join(
            key_index.look_up(batch_df, batch_id).hint("merge"),
            list(ROW_KEY),
            "left_anti",
        )
        files_df = read_columns(
            spark, data_dir, "upload_files", ["upload_id", "file_name", "received_at"]
        )
        classified_df = materialize(_with_outcome(new_rows_df, files_df))
        accepted_table.write(classified_df.filter("outcome = 'stored'"), batch_id)
        rejected_table.write(classified_df.filter("outcome != 'stored'"), batch_id)
        key_index.upsert(classified_df.select(*ROW_KEY), batch_id)

    rows_df = read_stream(
        spark,
        data_dir,
        "upload_rows",
        [*ROW_KEY, "cells"],
        f"{output_root}/landed_rows",
    )
    run_stream(rows_df, ingest_batch, f"{output_root}/landed_rows")
    return accepted_table.read().union(rejected_table.read())


def _with_outcome(rows_df: DataFrame, files_df: DataFrame) -> DataFrame:
    lookup_df = files_df.select(
        "upload_id", stored_name().alias("stored_name"), F.lit(True).alias("known")
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown_upload")
        .when(F.col("stored_name").isNull(), "bad_file_type")
        .otherwise("stored")
    )
    joined_df = join_lookup(rows_df, lookup_df, ["upload_id"], "left")
    return joined_df.select(*ROW_KEY, outcome.alias("outcome"), "stored_name", "cells")
