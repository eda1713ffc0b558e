"""Jobs that impute missing values and replace outliers in the readings."""

from pyspark.sql import DataFrame, SparkSession

from wellpanel.operators import gaps, outliers, preparation
from wellpanel.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    PANEL_COLUMNS,
    TIME_ORDER,
)
from wellpanel.sources.tables import read_columns, read_table, write_table
from wellpanel.sources.workspace import resolve_output_folder


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed panel used as model input.

    Flags are cast to 0 or 1. Missing measures are forward-filled within each well, then backward-filled, and
    finally set to the column median. The result is written to the workspace for reuse by the model jobs.
    """
    return preparation.load_prepared_readings(spark, data_dir).rows.select(
        *PANEL_COLUMNS
    )


def fill_gaps_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, each well's measures, flags and categories in time order."""
    readings_df = read_columns(spark, data_dir, "well_readings", PANEL_COLUMNS)
    return gaps.fill_gaps(
        readings_df,
        ["well_id"],
        TIME_ORDER,
        carry=[*CATEGORY_COLUMNS, *FLAG_COLUMNS, *MEASURES],
    )


def fill_gaps_in_sheet_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in source row order across wells: linearly interpolate numeric columns and forward-fill the rest."""
    return preparation.fill_in_sheet_order(
        read_columns(spark, data_dir, "well_readings", PANEL_COLUMNS)
    )


def interpolate_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing sensor values, partitioned by well so values never leak between wells."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", [*KEY_COLUMNS, *MEASURES]
    )
    return gaps.fill_gaps(readings_df, ["well_id"], TIME_ORDER, interpolate=MEASURES)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much model input is observed or imputed per well and measure, broken down by imputation source."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", [*KEY_COLUMNS, *MEASURES]
    )
    return gaps.audit_gaps(
        readings_df.filter("well_id IS NOT NULL"), ["well_id"], TIME_ORDER, MEASURES
    )


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace values more than three standard deviations from the column mean with that mean."""
    return outliers.replace_outliers(
        read_columns(spark, data_dir, "well_readings", [*KEY_COLUMNS, *MEASURES]),
        MEASURES,
    )


def replace_outliers_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers within each well, with the well's mean as the replacement value."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", [*KEY_COLUMNS, *MEASURES]
    )
    outliers_df = outliers.find_outliers_by_group(
        readings_df, MEASURES, by=["well_id"], keep=["row_id", "ts"]
    )
    return outliers_df.select(
        "row_id", "measure", "well_id", "ts", "original_value", "replacement", "z_score"
    )


def replace_outliers_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run up to ten iterations of three-sigma replacement to catch outliers masked by more extreme values.

    Writes ``cleaned_panel``. Returns a replacement summary and the post-cleaning statistics for each measure.
    """
    readings_df = read_table(spark, data_dir, "well_readings", required=MEASURES)
    cleaned_df, report_df = outliers.replace_outliers_iteratively(readings_df, MEASURES)
    output_folder = resolve_output_folder(spark, output_dir)
    write_table(cleaned_df, f"{output_folder}/cleaned_panel")
    return write_table(report_df, f"{output_folder}/cleaned_panel_report")


def explore_clean_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the readings for exploration: interpolate nulls, replace outliers and scale measures to [0, 1].

    Writes all columns to ``explored_panel``, with the scaled columns first. Returns the measures.
    """
    readings_df = read_table(
        spark, data_dir, "well_readings", required=["row_id", *MEASURES]
    )
    scaled_df = preparation.scale_for_exploration(
        preparation.clean_for_exploration(readings_df)
    )
    return write_table(
        scaled_df, f"{resolve_output_folder(spark, output_dir)}/explored_panel"
    ).select("row_id", *MEASURES)
