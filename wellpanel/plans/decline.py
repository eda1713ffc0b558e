"""Jobs that compute and evaluate decline curves from planning parameters, or fit new curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators import decline, production
from wellpanel.operators.decline import CURVE_COLUMNS, PLAN_PARAMETERS, PLAN_START
from wellpanel.operators.decline_fit import fit_decline
from wellpanel.schema import CHOKE, KEY_COLUMNS, PRESSURE
from wellpanel.sources.tables import read_columns, read_table, write_table
from wellpanel.sources.workspace import resolve_output_folder


def backdate_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PLAN_START,
) -> DataFrame:
    """Backfill each well's history to ``start`` with daily decline curve rows, merged with the observed readings.

    Writes all columns to ``backdated_panel``, sorted by well and time. Returns the pressures and rates.
    """
    readings_df = read_table(
        spark, data_dir, "well_readings", required=[*KEY_COLUMNS, *CURVE_COLUMNS]
    )
    merged_df = decline.backfill_readings(
        readings_df, _read_plans(spark, data_dir), start
    )
    output_df = write_table(
        _sort_by_well_and_time(merged_df),
        f"{resolve_output_folder(spark, output_dir)}/backdated_panel",
    )
    return output_df.select(*KEY_COLUMNS, "backfilled", *CURVE_COLUMNS)


def backdated_production_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PLAN_START,
) -> DataFrame:
    """Backfill the readings and enrich the backfilled rows with well properties and derived metrics.

    Observed rows are unchanged, with null metrics. Writes all columns to ``production_history``, sorted by well and time.
    """
    property_columns = [
        *production.REGISTER_LABELS,
        *production.REGISTER_ROUNDING_DECIMALS,
        CHOKE,
    ]
    readings_df = read_table(
        spark,
        data_dir,
        "well_readings",
        required=[*KEY_COLUMNS, *property_columns, *CURVE_COLUMNS],
    )
    merged_df = decline.backfill_readings(
        readings_df, _read_plans(spark, data_dir), start
    )
    properties_df = read_table(spark, data_dir, "well_properties")
    backfilled_df = production.with_well_properties(
        merged_df.filter("backfilled"),
        properties_df,
        unrounded=["bubble_point_pressure"],
    )
    observed_df = merged_df.filter("NOT backfilled")
    history_df = observed_df.unionByName(
        production.with_production_metrics(backfilled_df), allowMissingColumns=True
    )
    output_df = write_table(
        _sort_by_well_and_time(history_df),
        f"{resolve_output_folder(spark, output_dir)}/production_history",
    )
    return output_df.select(
        *KEY_COLUMNS,
        "backfilled",
        *property_columns,
        *CURVE_COLUMNS,
        *production.PRODUCTION_METRICS,
    )


def monthly_decline_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PLAN_START,
) -> DataFrame:
    """Write and return ``monthly_decline``: each well's planned month-end pressures and rates."""
    readings_df = read_columns(spark, data_dir, "well_readings", ["well_id", "ts"])
    curves_df = decline.monthly_curves(readings_df, _read_plans(spark, data_dir), start)
    return write_table(
        curves_df, f"{resolve_output_folder(spark, output_dir)}/monthly_decline"
    )


def monthly_production_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = PLAN_START,
) -> DataFrame:
    """Write and return ``production_plan``: the monthly curves enriched with well properties and derived metrics.

    Shows planners when a well's water cut or productivity will require intervention, and the equipment involved.
    """
    readings_df = read_columns(spark, data_dir, "well_readings", ["well_id", "ts"])
    curves_df = decline.monthly_curves(readings_df, _read_plans(spark, data_dir), start)
    enriched_df = production.with_well_properties(
        curves_df, read_table(spark, data_dir, "well_properties")
    )
    plan_df = production.with_production_metrics(enriched_df)
    return write_table(
        plan_df, f"{resolve_output_folder(spark, output_dir)}/production_plan"
    )


def decline_curve_on_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each reading's pressures and rates from its well's decline curve, and write ``restated_panel``."""
    readings_df = read_table(
        spark, data_dir, "well_readings", required=[*KEY_COLUMNS, *CURVE_COLUMNS]
    )
    restated_df = decline.restate_readings(readings_df, _read_plans(spark, data_dir))
    return write_table(
        restated_df, f"{resolve_output_folder(spark, output_dir)}/restated_panel"
    ).select(*KEY_COLUMNS, *CURVE_COLUMNS)


def decline_plan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error between each well's observed pressure and its planned decline curve."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["well_id", "ts", PRESSURE]
    )
    return decline.compute_plan_errors(readings_df, _read_plans(spark, data_dir))


def fit_pressure_decline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an exponential decline curve to each well's observed pressure, and write ``fitted_decline``."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["well_id", "ts", PRESSURE]
    )
    return write_table(
        fit_decline(readings_df),
        f"{resolve_output_folder(spark, output_dir)}/fitted_decline",
    )


def _sort_by_well_and_time(df: DataFrame) -> DataFrame:
    return df.orderBy(*map(F.asc_nulls_last, ["well_id", "ts", "row_id"]))


def _read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(
        spark, data_dir, "decline_params", ["well_id", *PLAN_PARAMETERS]
    )
