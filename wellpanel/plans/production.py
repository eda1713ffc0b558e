"""Jobs that compute production metrics by reading, well, field and equipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators import production, statistics
from wellpanel.operators.decline import PLAN_START
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.quantiles import QUARTILES
from wellpanel.schema import BOTTOMHOLE_PRESSURE, KEY_COLUMNS, OIL, PRESSURE, RATES
from wellpanel.sources.tables import read_columns, read_complete_rows, read_table
from wellpanel.sources.workspace import materialize


def attach_well_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its well's region, field, equipment and rock properties from ``well_properties``."""
    readings_df = read_columns(spark, data_dir, "well_readings", KEY_COLUMNS)
    enriched_df = production.with_well_properties(
        readings_df, read_table(spark, data_dir, "well_properties")
    )
    return enriched_df.select(
        *KEY_COLUMNS, *[name for name in enriched_df.columns if name not in KEY_COLUMNS]
    )


def production_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive liquid rate, water cut, gas-oil ratio, drawdown and productivity index for every reading."""
    readings_df = read_columns(
        spark,
        data_dir,
        "well_readings",
        [*KEY_COLUMNS, PRESSURE, BOTTOMHOLE_PRESSURE, *RATES],
    )
    return production.with_production_metrics(readings_df).select(
        *KEY_COLUMNS, *production.PRODUCTION_METRICS
    )


def cumulative_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of each well's rates, treating nulls as zero; the ``_gaps`` columns preserve nulls."""
    readings_df = read_columns(spark, data_dir, "well_readings", [*KEY_COLUMNS, *RATES])
    return production.with_cumulative_rates(
        readings_df.filter("well_id IS NOT NULL")
    ).drop(*RATES)


def well_history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each well's date range, data completeness and number of days to backfill."""
    return production.summarize_well_history(
        read_columns(spark, data_dir, "well_readings", ["well_id", "ts"]), PLAN_START
    )


def field_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate oil, gas and water volumes and compute the water cut by field and month."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["well_id", "ts", *RATES]
    )
    properties_df = read_columns(
        spark, data_dir, "well_properties", ["well_id", "field_name"]
    )
    return production.monthly_field_volumes(readings_df, properties_df)


def productivity_by_lift_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the productivity index of positive-drawdown readings by the well's lift and completion type."""
    group_columns = ["lift_type", "completion_type"]
    readings_df = read_complete_rows(
        spark,
        data_dir,
        "well_readings",
        ["well_id", OIL, PRESSURE, BOTTOMHOLE_PRESSURE],
    )
    properties_df = read_complete_rows(
        spark, data_dir, "well_properties", ["well_id", *group_columns]
    )
    drawdown = F.col(PRESSURE) - F.col(BOTTOMHOLE_PRESSURE)
    flowing_df = readings_df.filter(drawdown > 0).select(
        "well_id", F.try_divide(OIL, drawdown).alias("productivity")
    )
    enriched_df = materialize(join_lookup(flowing_df, properties_df, ["well_id"]))
    well_counts_df = enriched_df.groupBy(*group_columns).agg(
        F.count_distinct("well_id").alias("n_wells")
    )
    report_df = statistics.describe(enriched_df, ["productivity"], group_columns)
    return report_df.join(well_counts_df, group_columns).select(
        *group_columns, "n", "n_wells", "mean", "std", *QUARTILES
    )
