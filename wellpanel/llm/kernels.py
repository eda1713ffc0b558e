"""Helpers for running small numpy kernels over text columns with bounded memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Kernels allocate many temporary arrays the size of their input, and these should fit in the CPU cache.
_SLICE_BYTES = 2**17
_ROW_BYTES = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it was configured explicitly.

    Long texts fill Spark's default of 64 MB, and each task holds several off-heap copies of its batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_batch_slices(
    *columns: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into contiguous row slices of similar byte size. Individual texts are never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    slice_ids = np.cumsum(sizes + _ROW_BYTES) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(slice_ids)]))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to one slice of texts at a time, treating nulls as empty strings.

    As a side effect, calls ``limit_arrow_batch_size`` on the active session.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_batch_slices(texts, slice_bytes=slice_bytes):
                yield kernel(texts[rows].fill_null(""))
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_kernel, return_type)


def make_text_pair_udf(
    kernel: Callable[[pa.Array, pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF like ``make_text_udf``, for a kernel that compares two text columns."""

    def apply_kernel(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for left, right in batches:
            for rows in iter_batch_slices(left, right):
                yield kernel(left[rows].fill_null(""), right[rows].fill_null(""))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_kernel, return_type)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result.

    The result, including its own caches, is reused by all tasks on that worker. The caller must keep the serialized
    factory small enough to broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each child's parent index and position within that parent, given ``counts[i]`` children of parent ``i``."""
    ends = np.cumsum(counts, dtype=np.int64)
    parents = np.cumsum(np.bincount(ends, minlength=1)[:-1])
    return parents, np.arange(len(parents)) - (ends - counts)[parents]


def group_values_by_row(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
