"""Reading and writing Parquet tables."""

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellpanel.functions.names import folder_name
from wellpanel.operators.columns import require_columns, nullify_non_finite
from wellpanel.sources.folders import current_version, exists, new_version


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of the raw ``<table_name>.parquet`` or the published ``<table_name>``, whichever is newer."""
    base_path = f"{str(data_dir).rstrip('/')}/{table_name}"
    raw_path = f"{base_path}.parquet"
    published_path = current_version(spark, base_path)
    if published_path and exists(spark, raw_path):
        return max(
            published_path,
            raw_path,
            key=lambda path: _last_modified_millis(spark, path),
        )
    return published_path or raw_path


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, converting NaN and infinities to null so downstream steps only need to handle nulls."""
    df = spark.read.parquet(resolve_table_path(spark, data_dir, table_name))
    require_columns(df, required, table_name)
    return nullify_non_finite(df)


def read_columns(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read only the given columns of an input table, all of which are required."""
    df = spark.read.parquet(resolve_table_path(spark, data_dir, table_name))
    require_columns(df, columns, table_name)
    return nullify_non_finite(df, keep=columns)


def read_complete_rows(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns, dropping rows with a null or non-finite value. Filters push down to the Parquet scan."""
    df = spark.read.parquet(resolve_table_path(spark, data_dir, table_name))
    require_columns(df, columns, table_name)
    df = df.select(*columns)
    for column, dtype in df.dtypes:
        is_finite = F.col(column).between(-sys.float_info.max, sys.float_info.max)
        df = df.filter(
            is_finite if dtype in ("double", "float") else F.col(column).isNotNull()
        )
    return df


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the uploaded file metadata, including headers, and the sheet rows."""
    files_df = read_columns(
        spark,
        data_dir,
        "upload_files",
        ["upload_id", "file_name", "received_at", "header_cells"],
    )
    return files_df, read_columns(
        spark, data_dir, "upload_rows", ["upload_id", "row_no", "cells"]
    )


def compute_table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash that changes whenever a file in the table is added, removed or rewritten."""
    files_df = _list_files(spark, path)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def _last_modified_millis(spark: SparkSession, path: str) -> int:
    return (
        _list_files(spark, path)
        .selectExpr("coalesce(max(unix_millis(modificationTime)), 0)")
        .first()[0]
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as per-column statistics, without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back, so that using the result does not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite a table with one partition per value of a string column, and read it back.

    The column is kept in the data files because directory names cannot represent values that are empty,
    very long or differ only by case.
    """
    output_df = df.withColumn("folder", folder_name(F.col(partition_col)))
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("folder").parquet(path)
    return df.sparkSession.read.schema(output_df.schema).parquet(path).drop("folder")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table atomically: readers see the previous version until the new one is complete."""
    with new_version(df.sparkSession, path) as version_dir:
        return write_table(df, version_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the current version of a published table, or return None if no write has completed."""
    version_dir = current_version(spark, path)
    return spark.read.parquet(version_dir) if version_dir else None
