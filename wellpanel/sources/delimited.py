"""Lossless CSV export and import of the panel, using spreadsheet headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wellpanel.functions.sqltext import quoted
from wellpanel.operators.columns import (
    with_sql_columns,
    require_columns,
    nullify_non_finite,
)
from wellpanel.schema import sheet_header

# RFC 4180 quoting, with whitespace trimming and line separator detection disabled.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_panel(panel_df: DataFrame, path: str) -> None:
    """Write the panel as CSV, overwriting ``path``. Empty strings, NaN and infinities are written as nulls."""
    require_columns(panel_df, ["well_id"], "the panel")
    nullif_exprs = {
        name: f"nullif({quoted(name)}, '')"
        for name, dtype in panel_df.dtypes
        if dtype == "string"
    }
    export_df = with_sql_columns(nullify_non_finite(panel_df), nullif_exprs).toDF(
        *map(sheet_header, panel_df.columns)
    )
    # Multiline CSV files are not splittable, so keep each file small enough for a single task.
    export_df.write.mode("overwrite").options(
        maxRecordsPerFile=1_000_000, **_CSV_OPTIONS
    ).csv(path)


def import_panel(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given ``schema``. Mismatched headers or malformed values fail the read."""
    csv_schema = StructType(
        [StructField(sheet_header(field.name), field.dataType) for field in schema]
    )
    reader = spark.read.schema(csv_schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    panel_df = reader.options(**_CSV_OPTIONS).csv(path).toDF(*schema.names)
    require_columns(panel_df, ["well_id"], "the export")
    return panel_df
