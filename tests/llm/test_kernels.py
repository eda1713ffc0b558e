"""Tests for the size limits on Arrow batches and the slices passed to UDF kernels."""

import pyarrow as pa
import pytest

from wellpanel.llm.kernels import iter_batch_slices, make_text_udf


def test_slices_are_bounded_and_cover_every_row_once():
    texts = pa.array(["x" * 50_000] * 20 + [None] * 1000)
    row_ranges = [
        range(len(texts))[row_slice] for row_slice in iter_batch_slices(texts)
    ]
    assert [row for row_range in row_ranges for row in row_range] == list(
        range(len(texts))
    )
    assert len(row_ranges[0]) <= 3 and max(map(len, row_ranges)) <= 300


@pytest.mark.parametrize(("setting", "most_rows"), [(None, 9), ("2m", 3)])
def test_batch_size_respects_default_and_configured_limits(
    spark, configure, setting, most_rows
):
    if setting:
        configure("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    batch_size_udf = make_text_udf(
        lambda texts: pa.repeat(len(texts), len(texts)), "long", slice_bytes=2**40
    )
    large_text_df = spark.range(30, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    assert (
        max(
            batch_size
            for (batch_size,) in large_text_df.select(batch_size_udf("text")).collect()
        )
        <= most_rows
    )
