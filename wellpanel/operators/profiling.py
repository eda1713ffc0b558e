"""Column profiling: exact and approximate distinct counts, and column role inference."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.sqltext import quoted
from wellpanel.operators.columns import (
    SLOT,
    aggregate_sql,
    with_sql_columns,
    map_slots_to_names,
    numeric_columns,
)
from wellpanel.operators.partitioning import merge_bucket_key

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column as ``n_distinct``.

    Columns of the same type are unpivoted together, so the shuffle moves single values, partitioned by value.
    """
    dtypes = dict(df.dtypes)
    distinct_dfs = []
    for dtype in dict.fromkeys(dtypes[name] for name in columns):
        same_type_columns = {
            slot: name for slot, name in enumerate(columns) if dtypes[name] == dtype
        }
        structs_sql = ", ".join(
            f"struct({slot} AS {SLOT}, {quoted(name)} AS value)"
            for slot, name in same_type_columns.items()
        )
        values_df = df.selectExpr(f"inline(array({structs_sql}))").filter(
            "value IS NOT NULL"
        )
        distinct_dfs.append(values_df.distinct().select(SLOT))
    return _counts_by_column_name(
        aggregate_sql(
            reduce(DataFrame.union, distinct_dfs), [SLOT], {"n_distinct": "count(*)"}
        ),
        columns,
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with HyperLogLog in one scan, and flag columns that may be unique."""
    hashes_df = df.selectExpr(
        *[f"nvl2({c}, xxhash64({c}), NULL) AS {c}" for c in map(quoted, columns)]
    )
    stats_sql = ", ".join(
        f"struct(count(*) AS n_rows, count({c}) AS n_values, hll_sketch_agg({c}, {_SKETCH_BITS}) AS sketch)"
        for c in map(quoted, columns)
    )
    partials_df = aggregate_sql(
        hashes_df.withColumn("_share", merge_bucket_key()),
        ["_share"],
        {"tallies": f"array({stats_sql})"},
    )
    totals_df = aggregate_sql(
        partials_df.selectExpr(f"posexplode(tallies) AS ({SLOT}, tally)"),
        [SLOT],
        {
            "n_rows": "sum(tally.n_rows)",
            "n_values": "sum(tally.n_values)",
            "distinct_estimate": "least(hll_sketch_estimate(hll_union_agg(tally.sketch)), sum(tally.n_values))",
        },
    )
    counts_df = _counts_by_column_name(totals_df, columns)
    return with_sql_columns(
        counts_df,
        {
            "maybe_unique": "n_values = n_rows AND distinct_estimate >= 0.95 * n_rows - 2"
        },
    )


def find_unique_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that are unique and non-null. Only candidates flagged by the sketch are counted exactly."""
    candidates = estimate_distinct_counts(df, columns).filter("maybe_unique").collect()
    if not candidates:
        return []
    counts_df = count_distinct_values(df, [row.column_name for row in candidates])
    return [
        row.column_name
        for row in counts_df.collect()
        if row.n_distinct == candidates[0].n_rows
    ]


def assign_column_roles(df: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Flag whether each column is identifier-like, metadata, or a scalable measure."""
    column_name = F.col("column_name")
    label_columns = [
        column
        for column, dtype in df.dtypes
        if dtype == "string" or dtype.startswith("timestamp")
    ]
    is_id_like = column_name.isin(label_columns) | (F.col("n_distinct") == df.count())
    is_meta = column_name.isin(list(metadata_columns))
    is_scalable = column_name.isin(numeric_columns(df)) & ~is_id_like & ~is_meta
    counts_df = count_distinct_values(df, df.columns)
    return counts_df.withColumns(
        {"id_like": is_id_like, "is_meta": is_meta, "scalable": is_scalable}
    )


def _counts_by_column_name(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key the counts by ``column_name`` instead of slot, filling in zeros for columns with no counts."""
    slots_df = counts_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        f"int(id) AS {SLOT}"
    )
    return map_slots_to_names(
        slots_df.join(counts_df, SLOT, "left").fillna(0), columns, "column_name"
    )
