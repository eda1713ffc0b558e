"""Helpers for reading input tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wellpanel.operators.columns import nullify_non_finite
from wellpanel.schema import STREAM_SCHEMAS
from wellpanel.sources.folders import is_file, list_names, touch
from wellpanel.sources.tables import resolve_table_path
from wellpanel.sources.workspace import scratch_scope
from wellpanel.streaming.sinks import KeyedTable

FILES_PER_BATCH_SETTING = "spark.wellpanel.filesPerBatch"
POLL_INTERVAL_SETTING = "spark.wellpanel.pollInterval"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    sink_path: str,
) -> DataFrame:
    """Read the given columns of a table as a file stream, converting NaN and infinities to null.

    The schema declares only these columns, because column pruning does not reach the scan from inside ``foreachBatch``.
    Published tables can be streamed too, but a new version repeats rows that the table at ``sink_path`` already
    includes. To prevent double counting, this raises ``ValueError`` if the input was replaced since the first run.
    """
    path = resolve_table_path(spark, data_dir, table_name)
    source_name = path.rsplit("/", 1)[1]
    marker_dir = f"{sink_path}_checkpoint/input"
    if (
        previous_sources := list_names(spark, marker_dir)
    ) and source_name not in previous_sources:
        raise ValueError(
            f"{table_name} was replaced since the stream into {sink_path} began; give it a new output folder"
        )
    touch(spark, f"{marker_dir}/{source_name}")
    reader = spark.readStream.schema(
        ", ".join(
            f"{column} {STREAM_SCHEMAS[table_name][column]}" for column in columns
        )
    )
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return nullify_non_finite(
        reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    sink_path: str,
) -> None:
    """Call ``process_batch`` on each micro-batch's new or updated rows, resuming from ``<sink_path>_checkpoint``.

    Returns once all available files are processed. If a poll interval is set, runs until stopped.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    interval = stream_df.sparkSession.conf.get(POLL_INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{sink_path}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregate(
    aggregated_df: DataFrame, key_cols: Sequence[str], sink_path: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate after each micro-batch, and return the stored table."""
    table = KeyedTable(
        aggregated_df.sparkSession, sink_path, aggregated_df.schema, key_cols
    )
    run_stream(aggregated_df, table.upsert, sink_path)
    return table.read()
