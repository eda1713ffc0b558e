"""Tests for merging and numbering sheet rows without shuffling all their cells."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from wellpanel.session import for_wide_rows

SCHEMA = "upload_id bigint, row_no bigint, received_at timestamp_ntz, cell string"
EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 1, 2)
ROW_NUMBERS = [-65, -64, -1, *range(130), 191, 192, 2**40]
ROWS = [
    (upload_id, row_no, received_at, "a")
    for upload_id, received_at in [(1, LATE), (2, EARLY), (3, EARLY)]
    for row_no in ROW_NUMBERS
]


def with_reference_row_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "bigint(row_number() OVER (ORDER BY received_at, upload_id, row_no NULLS LAST)) row_id",
    )


def test_for_wide_rows_restores_codegen_limit_on_exception(spark, configure):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    configure(conf_key, 20_000)
    with pytest.raises(ValueError), for_wide_rows(spark):
        assert spark.conf.get(conf_key) == "8000"
        raise ValueError
    assert spark.conf.get(conf_key) == "20000"
