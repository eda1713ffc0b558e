"""Compute planned pressures and production rates from each well's exponential decline curve."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.operators.columns import with_sql_columns
from wellpanel.operators.errors import error_metrics
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.ordered import with_position
from wellpanel.operators.partitioning import choose_num_partitions
from wellpanel.schema import BOTTOMHOLE_PRESSURE, GAS, OIL, PRESSURE, RATES, WATER
from wellpanel.sources.workspace import materialize

PLAN_START = date(2018, 1, 1)
PLAN_PARAMETERS = (
    "p0",
    "decline_rate",
    "pwf_ratio",
    "q0",
    "gor",
    "water_start",
    "water_end",
)
CURVE_COLUMNS = (PRESSURE, BOTTOMHOLE_PRESSURE, *RATES)

# Lower bounds for the planned pressure and oil rate.
MIN_PRESSURE_PSI = 1000
MIN_OIL_BOPD = 100


def backfill_readings(
    readings: DataFrame, plans: DataFrame, start: date = PLAN_START
) -> DataFrame:
    """Append a ``backfilled`` row at midnight of each day from ``start`` to the day before a well's first reading."""
    by_well = readings.filter("well_id IS NOT NULL").groupBy("well_id")
    step_counts = by_well.agg(
        F.datediff(F.min("ts").cast("date"), F.lit(start)).alias("steps")
    )
    midnight = F.date_add(F.lit(start), "step").cast("timestamp_ntz")
    backfill_df = _generate_curve_rows(step_counts, plans).select(
        "well_id", midnight.alias("ts"), *CURVE_COLUMNS
    )
    return readings.withColumn("backfilled", F.lit(False)).unionByName(
        backfill_df.withColumn("backfilled", F.lit(True)), allowMissingColumns=True
    )


def monthly_curves(
    readings: DataFrame, plans: DataFrame, start: date = PLAN_START
) -> DataFrame:
    """Evaluate each reporting well's curve at every ``month_end`` from ``start`` to the latest reading overall."""
    # Adding a day rolls a month end into the next month, so only complete months are counted.
    day_after_latest = F.date_add(F.max("ts").cast("date"), 1)
    complete_months = (
        (F.year(day_after_latest) - start.year) * 12
        + F.month(day_after_latest)
        - start.month
    )
    wells = (
        readings.select("well_id")
        .dropna()
        .distinct()
        .withColumn("steps", readings.agg(complete_months).scalar())
    )
    month_end = F.last_day(F.add_months(F.lit(start), "step"))
    return _generate_curve_rows(wells, plans).select(
        "well_id", month_end.alias("month_end"), *CURVE_COLUMNS
    )


def restate_readings(readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Replace measured pressures and rates with curve values, one step per reading in arrival order."""
    numbered_df = with_position(readings.drop(*CURVE_COLUMNS), ["well_id"], ["row_id"])
    steps_df = numbered_df.withColumns(
        {"step": F.col("position") - 1, "steps": F.col("group_size")}
    )
    return _with_curve_columns(
        join_lookup(steps_df, _drop_incomplete_plans(plans), ["well_id"], "left")
    ).select(*readings.columns)


def compute_plan_errors(readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute error metrics for each well's planned pressure, counting days from its first pressure measurement."""
    measurements = readings.selectExpr(
        "well_id", "date(ts) AS day", f"{PRESSURE} AS actual"
    ).dropna()
    first_days = measurements.groupBy("well_id").agg(F.min("day").alias("first_day"))
    curves = materialize(
        first_days.join(
            plans.select("well_id", "p0", "decline_rate").dropna(), "well_id"
        )
    )
    predictions = with_sql_columns(
        join_lookup(measurements, curves, ["well_id"]),
        {"predicted": _pressure_expr("datediff(day, first_day)")},
    )
    return error_metrics(
        predictions, ["well_id"], ["n", "bias", "mae", "rmse", "mape_percent"]
    )


def _drop_incomplete_plans(plans: DataFrame) -> DataFrame:
    return plans.select("well_id", *PLAN_PARAMETERS).dropna()


def _generate_curve_rows(wells: DataFrame, plans: DataFrame) -> DataFrame:
    """Explode each well into ``steps`` rows of curve values."""
    well_plans = materialize(
        wells.filter("steps > 0").join(_drop_incomplete_plans(plans), "well_id", "left")
    )
    # Each well is still one small row, so base the partition count on the row count after the explode.
    num_partitions = choose_num_partitions(
        wells.sparkSession, well_plans.agg(F.sum("steps")).first()[0] or 0
    )
    steps_df = well_plans.repartition(num_partitions, "well_id").selectExpr(
        "*", "explode(sequence(0, steps - 1)) AS step"
    )
    return _with_curve_columns(steps_df)


def _pressure_expr(step: str) -> str:
    return f"greatest(p0 * exp(-decline_rate * {step}), {MIN_PRESSURE_PSI})"


def _with_curve_columns(steps_df: DataFrame) -> DataFrame:
    """Add the five curve columns, computed from the plan parameters, ``step`` and the total number of ``steps``."""
    # The curve is monotonic, so a well's maximum pressures are at an endpoint and no window function is needed.
    first_pressure = _pressure_expr("0")
    last_pressure = _pressure_expr("(steps - 1)")
    max_drawdown = f"greatest(greatest({first_pressure}, {last_pressure}) - greatest({first_pressure} * pwf_ratio, {last_pressure} * pwf_ratio), 1)"
    oil_rate = f"greatest(q0 * ({PRESSURE} - {BOTTOMHOLE_PRESSURE}) / {max_drawdown}, {MIN_OIL_BOPD})"
    return with_sql_columns(
        steps_df,
        {
            PRESSURE: f"nvl2(p0, {_pressure_expr('step')}, NULL)",
            BOTTOMHOLE_PRESSURE: f"{PRESSURE} * pwf_ratio",
            OIL: f"nvl2(p0, rint({oil_rate}), NULL)",
            GAS: f"rint({OIL} * gor / 1000)",
            WATER: "rint(water_start + step * (water_end - water_start) / greatest(steps - 1, 1))",
        },
    )
