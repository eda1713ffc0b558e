"""Checking, choosing and reshaping columns. Nothing here shuffles or starts a job."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wellpanel.functions.names import name_at
from wellpanel.functions.sqltext import number, quoted

# In a stacked table, the index of the column that a value came from.
SLOT = "slot"


def require_columns(frame: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise a ValueError that names all required columns which a table lacks."""
    present = set(frame.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")


def numeric_columns(frame: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """The numeric columns of the schema, in order. Flags are not numeric."""
    fields = frame.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def existing_columns(frame: DataFrame, wanted: Sequence[str]) -> list[str]:
    """Those of the wanted columns that the table has, in the wanted order."""
    present = set(frame.columns)
    return [name for name in wanted if name in present]


def unique_column_name(frame: DataFrame, stem: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {name.lower() for name in frame.columns}
    while stem in taken:
        stem += "_"
    return stem


def with_sql_columns(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """``withColumns`` for SQL text: replace columns where they stand, and append new ones."""
    columns = {name: quoted(name) for name in frame.columns} | dict(expressions)
    return frame.selectExpr(
        *[f"{text} AS {quoted(name)}" for name, text in columns.items()]
    )


def aggregate_sql(
    frame: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """``groupBy(...).agg(...)`` for SQL text."""
    aggregates = [
        F.expr(f"{text} AS {quoted(name)}") for name, text in expressions.items()
    ]
    return frame.groupBy(*map(quoted, by)).agg(*aggregates)


def nullify_non_finite(
    frame: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """The table, or its columns in ``keep``, with NaN and infinities replaced by null."""
    types = dict(frame.dtypes)
    largest = number(sys.float_info.max)

    def cleaned(name: str) -> str:
        column = quoted(name)
        floating = types[name] in ("double", "float")
        return (
            f"if(abs({column}) <= {largest}, {column}, NULL) AS {column}"
            if floating
            else column
        )

    return frame.selectExpr(*map(cleaned, keep or frame.columns))


def cast_flags_to_numbers(frame: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Flags as 1 if true and 0 if false or unknown. Flags that the table lacks are skipped."""
    return with_sql_columns(
        frame,
        {
            name: f"coalesce(int({quoted(name)}), 0)"
            for name in existing_columns(frame, flags)
        },
    )


def fill_nulls_or_add_columns(
    frame: DataFrame, values: Mapping[str, float | None]
) -> DataFrame:
    """Give each named column its value wherever it is null, or throughout if the table lacks it."""
    present = set(frame.columns)
    own = {name: quoted(name) if name in present else "NULL" for name in values}
    return with_sql_columns(
        frame,
        {
            name: f"coalesce({own[name]}, {number(value)})"
            for name, value in values.items()
        },
    )


def expand_timestamp_columns(frame: DataFrame) -> DataFrame:
    """Replace every time column by its year, month, day and hour."""
    times = [name for name, kind in frame.dtypes if kind.startswith("timestamp")]
    parts = ("year", "month", "day", "hour")
    added = {
        f"{name}_{part}": f"{part}({quoted(name)})" for name in times for part in parts
    }
    return with_sql_columns(frame, added).drop(*times)


def unpivot_values(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row ``(keep..., slot, value)`` per known number, so that one aggregate serves all columns.

    Columns go by their index, which is much cheaper to hash and shuffle than their name.
    """
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    stacked = f"posexplode(CAST(array({values}) AS array<double>)) AS ({SLOT}, value)"
    return frame.selectExpr(*map(quoted, keep), stacked).filter("value IS NOT NULL")


def map_slots_to_names(
    frame: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Turn the slots of a stacked table back into column names, in a column called ``label``."""
    return frame.withColumn(SLOT, name_at(columns, SLOT)).withColumnRenamed(SLOT, label)
