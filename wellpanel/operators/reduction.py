"""Tree reduction of a DataFrame to a fixed-shape NumPy array, such as a matrix of sums or model weights."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

# Limits on the number and total size of summaries merged at one node of the reduction tree.
_MAX_SUMMARIES_PER_MERGE = 256
_MAX_BYTES_PER_MERGE = 256 * 2**20


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a (rows, columns) matrix, with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns],
        dtype=np.float64,
    ).T


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Summarize each partition in its own task, then merge the summaries with a tree reduction.

    ``merge`` must be associative, with an array of zeros as its identity element.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarize(batches).astype(np.float64)
        yield pa.record_batch({"summary": [summary.tobytes()]})

    def deserialize_summaries(rows: Iterator[Row]) -> list[np.ndarray]:
        return [np.frombuffer(row.summary).reshape(shape) for row in rows] or [
            np.zeros(shape)
        ]

    serialized_rdd = df.mapInArrow(summarize_partition, "summary binary").rdd
    summaries = serialized_rdd.mapPartitions(deserialize_summaries)
    if not summaries.getNumPartitions():
        return np.zeros(shape)
    return merge_summaries(summaries, 8 * math.prod(shape), merge)


def merge_summaries(
    summaries: RDD,
    summary_bytes: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Merge one array per partition with ``treeReduce``, choosing the depth from their number and size."""
    fan_in = max(
        2, min(_MAX_SUMMARIES_PER_MERGE, _MAX_BYTES_PER_MERGE // (summary_bytes or 1))
    )
    depth = math.ceil(math.log(max(summaries.getNumPartitions(), 2), fan_in))
    return summaries.treeReduce(merge, depth)
