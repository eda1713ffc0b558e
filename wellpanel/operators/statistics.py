"""Descriptive statistics of numeric columns, overall or by group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.sqltext import quoted
from wellpanel.functions.student import t_quantile
from wellpanel.operators.columns import (
    SLOT,
    aggregate_sql,
    with_sql_columns,
    map_slots_to_names,
    unpivot_values,
)
from wellpanel.operators.partitioning import merge_bucket_key
from wellpanel.operators.quantiles import QUARTILES, exact_quantiles

CONFIDENCE_PERCENTS = (90, 95, 99)
INTERVAL_TEXT_COLUMNS = tuple(f"ci{percent}_text" for percent in CONFIDENCE_PERCENTS)

# Map each row label of a statistics sheet to its source column in the report.
NUMERIC_STAT_ROWS = {
    "Mean": "mean",
    "Std": "std",
    "Min": "min_value",
    "25%": "q25",
    "50%": "q50",
    "75%": "q75",
    "Max": "max_value",
}
INTERVAL_STAT_ROWS = {
    f"{percent}% CI": f"ci{percent}_text" for percent in CONFIDENCE_PERCENTS
}

# Special-case constant columns so floating-point error cannot shift the mean or produce a nonzero std.
MOMENT_EXPRS = {
    "n": "count(*)",
    "mean": "if(min(value) = max(value), min(value), avg(value))",
    "std": "if(min(value) = max(value) AND count(*) > 1, 0D, stddev_samp(value))",
    "min_value": "min(value)",
    "max_value": "max(value)",
}

# A KLL sketch of this size has a normalized rank error below 0.0004 with 99% confidence.
_SKETCH_SIZE = 8192


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per group and column index, skipping nulls."""
    return aggregate_sql(unpivot_values(df, columns, by), [*by, SLOT], MOMENT_EXPRS)


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments and exact quartiles per group and measure. Rows with a null grouping key are excluded."""
    quartiles_df = exact_quantiles(df, columns, QUARTILES, by)
    stats_df = compute_moments(df, columns, by).join(quartiles_df, [*by, SLOT])
    report_df = stats_df.select(
        *by, SLOT, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )
    return map_slots_to_names(report_df, columns, "measure")


def with_confidence_intervals(report_df: DataFrame) -> DataFrame:
    """Add 90%, 95% and 99% Student's t confidence intervals for the mean, as bounds and two-decimal strings."""
    bound_exprs, text_exprs = {}, {}
    for percent in CONFIDENCE_PERCENTS:
        low, high, text = (
            f"ci{percent}_{suffix}" for suffix in ("low", "high", "text")
        )
        margin = f"coalesce(_t{percent} * std / sqrt(n), 0)"
        bound_exprs |= {low: f"mean - {margin}", high: f"mean + {margin}"}
        text_exprs[text] = (
            f"concat('[', format_number({low}, '0.00'), ', ', format_number({high}, '0.00'), ']')"
        )
    t_values = {
        f"_t{percent}": t_quantile(percent / 100, F.col("n") - 1)
        for percent in CONFIDENCE_PERCENTS
    }
    return with_sql_columns(
        report_df.withColumns(t_values), bound_exprs | text_exprs
    ).drop(*t_values)


def transpose_statistics(
    report_df: DataFrame,
    measures: Sequence[str],
    stat_rows: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot a report to one row per group and statistic, with one column per measure."""
    stack_args = ", ".join(
        f"'{label}', {column}" for label, column in stat_rows.items()
    )
    long_df = report_df.selectExpr(
        *map(quoted, by),
        "measure",
        f"stack({len(stat_rows)}, {stack_args}) AS (statistic, cell)",
    )
    pivoted_df = (
        long_df.groupBy(*by, "statistic")
        .pivot("measure", list(measures))
        .agg(F.first("cell"))
    )
    return pivoted_df.orderBy(
        *by, F.array_position(F.lit(list(stat_rows)), F.col("statistic"))
    )


def format_statistics_sheet(
    report_df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot a report with confidence intervals, casting values to strings because the interval rows are text."""
    text_df = with_sql_columns(
        report_df,
        {column: f"string({column})" for column in NUMERIC_STAT_ROWS.values()},
    )
    return transpose_statistics(
        text_df, measures, NUMERIC_STAT_ROWS | INTERVAL_STAT_ROWS, by
    )


def approx_describe(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute exact count, mean, min and max plus approximate quartiles, per group and ``overall``, in one scan."""
    summary_sql = ", ".join(
        f"struct(count({c}) AS n, sum({c}) AS total, min({c}) AS low, max({c}) AS high,"
        f" kll_sketch_agg_double({c}, {_SKETCH_SIZE}) AS sketch)"
        for c in (f"double({quoted(name)})" for name in columns)
    )
    partial_agg_df = aggregate_sql(
        df.withColumn("_share", merge_bucket_key()),
        [by, "_share"],
        {"summaries": f"array({summary_sql})"},
    )
    long_df = partial_agg_df.selectExpr(
        quoted(by), f"posexplode(summaries) AS ({SLOT}, part)"
    ).filter("part.n > 0")
    merged_df = long_df.groupingSets([[by, SLOT], [SLOT]], by, SLOT).agg(
        (F.grouping(by) == 1).alias("overall"),
        F.sum("part.n").alias("n"),
        F.sum("part.total").alias("total"),
        F.min("part.low").alias("min_value"),
        F.max("part.high").alias("max_value"),
        F.expr(f"kll_merge_agg_double(part.sketch, {_SKETCH_SIZE})").alias("sketch"),
    )
    ranks_sql = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    quartiles_df = merged_df.filter(f"overall OR {quoted(by)} IS NOT NULL").withColumn(
        "quartiles",
        F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks_sql}))"),
    )
    report_df = quartiles_df.selectExpr(
        "overall",
        quoted(by),
        SLOT,
        "n",
        "if(min_value = max_value, min_value, total / n) AS mean",
        "min_value",
        *[f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)],
        "max_value",
    )
    return map_slots_to_names(report_df, columns, "measure")
