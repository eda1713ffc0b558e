"""Pairwise-complete Pearson correlation: each pair uses the rows where both columns are non-null.

The result is null if a column is constant on those rows, where Spark's built-in ``corr`` raises an error.
Drop rows with nulls first to correlate all pairs over the same rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.functions.names import name_at
from wellpanel.functions.sqltext import column_list_sql, quoted
from wellpanel.operators.columns import aggregate_sql
from wellpanel.operators.reduction import batch_to_matrix, reduce_partitions
from wellpanel.sources.tables import create_small_table


def correlate_with_targets(
    df: DataFrame, targets: Sequence[str], features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one ``(by..., target, feature, n, pearson_r)`` row per group and pair. Supports streaming input."""
    per_target = df.selectExpr(
        *map(quoted, by),
        f"array({column_list_sql(features)}) AS xs",
        f"posexplode(array({column_list_sql(targets)})) AS (target, y)",
    )
    pairs = per_target.selectExpr(
        *map(quoted, by), "target", "y", "posexplode(xs) AS (feature, x)"
    )
    keys = [*by, "target", "feature"]
    masked_pairs = pairs.selectExpr(
        *map(quoted, keys), "nvl2(y, x, NULL) AS x", "nvl2(x, y, NULL) AS y"
    )
    corr_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    correlations = aggregate_sql(
        masked_pairs,
        keys,
        {"n": "count(x)", "r": f"if({has_variance}, {corr_expr}, NULL)"},
    )
    return correlations.select(
        *by,
        name_at(targets, "target").alias("target"),
        name_at(features, "feature").alias("feature"),
        "n",
        F.expr("if(abs(r) > 1, sign(r), r)").alias("pearson_r"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(feature_x, feature_y, n, pearson_r)`` row per ordered pair of columns, in a single scan.

    Nineteen columns would need over a thousand aggregation buffers. Instead, each task computes the moments
    of all pairs with four matrix products and returns only these square matrices.
    """
    shape = (4, len(columns), len(columns))

    def compute_partition_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return reduce(
            _merge_moments,
            (_pairwise_moments(batch_to_matrix(batch)) for batch in batches),
            np.zeros(shape),
        )

    values_df = df.selectExpr(*[f"double({quoted(name)})" for name in columns])
    count, _, sum_squares, cross_products = reduce_partitions(
        values_df, compute_partition_moments, shape, _merge_moments
    )
    denominator = np.sqrt(sum_squares) * np.sqrt(sum_squares.T)

    def pearson(i: int, j: int) -> float | None:
        if not 0 < denominator[i, j] < np.inf:
            return None
        return (
            1.0
            if i == j
            else float(
                np.clip(cross_products[min(i, j), max(i, j)] / denominator[i, j], -1, 1)
            )
        )

    rows = [
        (x, y, int(count[i, j]), pearson(i, j))
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    return create_small_table(
        df.sparkSession,
        rows,
        "feature_x string, feature_y string, n bigint, pearson_r double",
    )


def pivot_correlation_matrix(
    matrix: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Pivot a correlation matrix to wide format, with row labels in ``feature``."""
    grouped = matrix.withColumnRenamed("feature_x", "feature").groupBy("feature", *keep)
    pivoted_df = grouped.pivot("feature_y", list(columns)).agg(F.first("pearson_r"))
    return pivoted_df.coalesce(1).sortWithinPartitions(
        F.array_position(F.lit(list(columns)), F.col("feature"))
    )


def rank_by_abs_correlation(
    matrix: DataFrame, columns: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Rank the other columns by absolute correlation with each target, breaking ties by name."""
    unknown_targets = [name for name in targets if name not in columns]
    if unknown_targets:
        raise ValueError(
            f"Not among the correlated columns: {', '.join(unknown_targets)}"
        )
    pairs = matrix.toDF("target", "feature", "n", "pearson_r")
    # Round so that correlations differing only by floating-point error are tied.
    abs_corr = F.round(F.abs("pearson_r"), 13)
    rank_window = Window.partitionBy("target").orderBy(
        abs_corr.desc_nulls_last(), "feature"
    )
    target_pairs = pairs.filter(
        F.col("target").isin(*targets) & (F.col("target") != F.col("feature"))
    )
    return target_pairs.withColumn("strength_rank", F.row_number().over(rank_window))


def lower_triangle(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the heatmap cells below the diagonal, with 1-based row and column indices."""
    names = F.lit(list(columns))
    cells = matrix.select(
        F.array_position(names, F.col("feature_x")).cast("int").alias("grid_row"),
        F.array_position(names, F.col("feature_y")).cast("int").alias("grid_column"),
        F.col("feature_x").alias("row_feature"),
        F.col("feature_y").alias("column_feature"),
        "pearson_r",
    )
    return cells.filter("grid_row > grid_column")


def _pairwise_moments(values: np.ndarray) -> np.ndarray:
    """Compute the moments of each column pair over the rows where neither value is NaN.

    ``[:, i, j]`` holds the count, the mean of i, its centered sum of squares and the centered sum of cross products.
    """
    is_valid = ~np.isnan(values)
    # Shift each column by one of its own values so that a constant column becomes exactly zero.
    origin = np.nan_to_num(values[is_valid.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(is_valid, values - origin, 0.0)
    weights = is_valid.astype(np.float64)
    count = weights.T @ weights
    sums = shifted.T @ weights
    raw_sum_squares = (shifted**2).T @ weights
    shifted_mean = sums / np.maximum(count, 1)
    mean = origin[:, None] + shifted_mean
    sum_squares = raw_sum_squares - sums * shifted_mean
    cross_products = shifted.T @ shifted - sums * shifted_mean.T

    # Pairs whose values are far from the origin lose precision to cancellation, so recompute them directly.
    for i, j in np.argwhere(sum_squares < 1e-3 * raw_sum_squares):
        pair = values[:, [i, j]][is_valid[:, i] & is_valid[:, j]]
        shifted_pair = pair - pair[0]
        deviations = shifted_pair - shifted_pair.mean(axis=0)
        mean[i, j], mean[j, i] = pair[0] + shifted_pair.mean(axis=0)
        sum_squares[i, j], sum_squares[j, i] = (deviations**2).sum(axis=0)
        cross_products[i, j] = cross_products[j, i] = (
            deviations[:, 0] @ deviations[:, 1]
        )
    return np.array([count, mean, sum_squares, cross_products])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = left[0] + right[0]
    right_weight = right[0] / np.maximum(count, 1)
    delta = right[1] - left[1]
    weighted_delta = left[0] * right_weight * delta
    sum_squares = left[2] + right[2] + weighted_delta * delta
    cross_products = left[3] + right[3] + weighted_delta * delta.T
    return np.array(
        [
            count,
            np.where(left[0] > 0, left[1] + right_weight * delta, right[1]),
            sum_squares,
            cross_products,
        ]
    )
