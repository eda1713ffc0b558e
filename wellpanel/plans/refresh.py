"""Resumable job that refreshes all standard reports together."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wellpanel.functions.sqltext import quoted
from wellpanel.functions.units import METRIC_DAILY
from wellpanel.operators.conversion import convert_and_rename_measures
from wellpanel.plans.correlation import rank_rate_correlations, reservoir_si_matrix
from wellpanel.plans.statistics import measures_of, profile, under_original_names
from wellpanel.schema import KEY_COLUMNS, MEASURES
from wellpanel.sources import folders
from wellpanel.sources.tables import (
    compute_table_fingerprint,
    read_table,
    resolve_table_path,
    write_table,
)
from wellpanel.sources.workspace import resolve_output_folder


def refresh_all_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and convert the readings, and rebuild both statistics reports and the correlation report.

    The five tables form a new version under ``reports``, which supersedes the previous version once all are
    written. An interrupted run resumes from its completed tables unless the readings have changed. Returns
    row and value counts per table for reconciliation; the value counts of the first four must match.
    """
    readings_df = read_table(
        spark, data_dir, "well_readings", required=[*KEY_COLUMNS, *MEASURES]
    )
    fingerprint = compute_table_fingerprint(
        spark, resolve_table_path(spark, data_dir, "well_readings")
    )
    version_dir = folders.resume_or_create_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/reports", fingerprint
    )

    def load_or_build_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{version_dir}/{name}"
        if folders.is_complete(spark, path):
            return spark.read.parquet(path)
        output_df = write_table(build(), path)
        folders.mark_complete(spark, path)
        return output_df

    panel_df = load_or_build_stage("panel", lambda: readings_df)
    metric_panel_df = load_or_build_stage(
        "metric_panel", lambda: convert_and_rename_measures(panel_df, METRIC_DAILY)
    )
    report_builders = {
        "statistics": lambda: profile(panel_df),
        "metric_statistics": lambda: profile(under_original_names(metric_panel_df)),
        "correlation": lambda: rank_rate_correlations(reservoir_si_matrix(panel_df)),
    }
    count_dfs = [
        _panel_stage_counts("panel", panel_df),
        _panel_stage_counts("metric_panel", metric_panel_df),
    ]
    count_dfs += [
        _stage_counts(name, load_or_build_stage(name, build), "coalesce(sum(n), 0)")
        for name, build in report_builders.items()
    ]
    folders.mark_complete(spark, version_dir)
    return reduce(DataFrame.union, count_dfs)


def _panel_stage_counts(stage_name: str, panel_df: DataFrame) -> DataFrame:
    return _stage_counts(
        stage_name,
        panel_df,
        " + ".join(f"count({quoted(measure)})" for measure in measures_of(panel_df)),
    )


def _stage_counts(stage_name: str, df: DataFrame, value_count_sql: str) -> DataFrame:
    return df.selectExpr(
        f"'{stage_name}' AS stage",
        "count(*) AS n_rows",
        f"{value_count_sql} AS n_values",
    )
