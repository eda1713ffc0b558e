"""Helpers for sizing chunks and partitions."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_ROWS_SETTING = "spark.wellpanel.pieceRows"

# Maximum chunks per table. This bounds the size of every sample, boundary list and carry table.
MAX_CHUNKS = 100_000
SAMPLES_PER_CHUNK = 20

_MIN_CHUNK_ROWS = 3_000
_DEFAULT_CHUNK_ROWS = 2_000_000
_CHUNKS_PER_CORE = 16
_MERGE_BUCKETS = 512


def get_max_chunk_rows(spark: SparkSession) -> int:
    """Return the configured limit on how many rows of one group a single task should sort."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS)))


def choose_chunk_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count at which groups are split. Smaller tables get smaller chunks to keep all cores busy."""
    target_rows = max(
        total_rows // (_CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism),
        _MIN_CHUNK_ROWS,
    )
    return max(
        min(target_rows, get_max_chunk_rows(spark)), math.ceil(total_rows / MAX_CHUNKS)
    )


class PlanningSample(NamedTuple):
    """A sample of approximately ``size`` rows, in which every ``per_piece`` rows represent one chunk of the table."""

    rows: DataFrame
    per_piece: int
    size: int


def sample_for_planning(df: DataFrame) -> PlanningSample:
    """Draw a bounded sample used only to decide how work is split. Results are always computed from all rows."""
    total_rows = df.count()
    chunk_rows = choose_chunk_rows(df.sparkSession, total_rows)
    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_rows)
    if total_rows <= chunk_rows:
        return PlanningSample(df.limit(0), samples_per_chunk, 0)
    return PlanningSample(
        df.sample(samples_per_chunk / chunk_rows, seed=0),
        samples_per_chunk,
        total_rows * samples_per_chunk // chunk_rows,
    )


def choose_num_partitions(
    spark: SparkSession, total_rows: int, rows_per_task: int = _DEFAULT_CHUNK_ROWS
) -> int:
    """Return a partition count that uses every core and keeps tasks within ``rows_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / rows_per_task)
    )


def merge_bucket_key() -> Column:
    """Return a bucket key for two-level sketch merging, so no single task receives a sketch from every scan task."""
    return F.spark_partition_id() % _MERGE_BUCKETS


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
