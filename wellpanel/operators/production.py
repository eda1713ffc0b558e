"""Production metrics derived from readings and the well register."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.numeric import clip, round_half_even
from wellpanel.operators.columns import aggregate_sql, with_sql_columns
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.ordered import with_running_sums
from wellpanel.schema import (
    BOTTOMHOLE_PRESSURE,
    CHOKE,
    GAS,
    OIL,
    PRESSURE,
    RATE_ALIASES,
    TIME_ORDER,
    WATER,
)

# Daily volume is the day's mean rate, so more frequent readings do not inflate a well's production.
DAILY_VOLUMES = {"oil_bbl": OIL, "gas_mscf": GAS, "water_bbl": WATER}
DAY_KEY = ("well_id", "reading_date")

REGISTER_LABELS = ("region_name", "field_name", "completion_type", "lift_type")
# Decimal places for reporting register properties, and the choke operating range in percent.
REGISTER_ROUNDING_DECIMALS = {
    "bubble_point_pressure": 0,
    "porosity_percent": 1,
    "permeability_md": 1,
    "net_pay_thickness_ft": 1,
}
CHOKE_RANGE = (10.0, 64.0)

PRODUCTION_METRICS = (
    "liquid_rate_bpd",
    "water_cut_percent",
    "gas_oil_ratio",
    "drawdown_psi",
    "productivity_index",
)


def with_production_metrics(panel: DataFrame) -> DataFrame:
    """Add liquid rate, water cut, gas-oil ratio (MSCF per barrel), drawdown and productivity index."""
    oil = F.col(OIL)
    gas = F.col(GAS)
    water = F.col(WATER)
    drawdown = round_half_even(F.col(PRESSURE) - F.col(BOTTOMHOLE_PRESSURE))
    return panel.withColumns(
        {
            "liquid_rate_bpd": oil + water,
            "water_cut_percent": round_half_even(
                F.try_divide(water, oil + water) * 100, 1
            ),
            "gas_oil_ratio": round_half_even(F.try_divide(gas, oil), 1),
            "drawdown_psi": drawdown,
            "productivity_index": F.coalesce(
                round_half_even(F.try_divide(oil, drawdown), 2), F.lit(0.0)
            ),
        }
    )


def with_well_properties(
    panel: DataFrame, register: DataFrame, unrounded: Collection[str] = ()
) -> DataFrame:
    """Overwrite location, equipment, reservoir and choke columns from the register. Unmatched wells get nulls."""
    properties_df = register.select(
        "well_id",
        *REGISTER_LABELS,
        *[
            (
                name
                if name in unrounded
                else round_half_even(F.col(name), decimals).alias(name)
            )
            for name, decimals in REGISTER_ROUNDING_DECIMALS.items()
        ],
        round_half_even(clip(F.col("choke_base_percent"), *CHOKE_RANGE), 1).alias(
            CHOKE
        ),
    )
    return join_lookup(
        panel.drop(*properties_df.columns[1:]), properties_df, ["well_id"], "left"
    )


def with_cumulative_rates(readings: DataFrame) -> DataFrame:
    """Add per-well running totals, plus ``_gaps`` variants that are null where the row's rate is null."""
    totals = {f"cum_{fluid}": rate for fluid, rate in RATE_ALIASES.items()}
    cumulative_df = with_running_sums(readings, ["well_id"], TIME_ORDER, totals)
    return with_sql_columns(
        cumulative_df,
        {
            f"{total}_gaps": f"nvl2({rate}, {total}, NULL)"
            for total, rate in totals.items()
        },
    )


def daily_volumes(readings: DataFrame) -> DataFrame:
    """Aggregate reading counts and volumes per well and ``reading_date``, with a non-null count for each volume."""
    dated_df = readings.dropna(subset=["well_id", "ts"]).withColumn(
        "reading_date", F.col("ts").cast("date")
    )
    mean_exprs = {volume: f"avg({rate})" for volume, rate in DAILY_VOLUMES.items()}
    count_exprs = {
        f"n_{volume}": f"count({rate})" for volume, rate in DAILY_VOLUMES.items()
    }
    return aggregate_sql(
        dated_df, DAY_KEY, {"n_readings": "count(*)", **mean_exprs, **count_exprs}
    )


def merge_daily_volumes(partials_df: DataFrame) -> DataFrame:
    """Merge partial ``daily_volumes`` aggregates computed from disjoint sets of readings."""
    mean_exprs = {
        volume: f"try_divide(sum({volume} * n_{volume}), sum(n_{volume}))"
        for volume in DAILY_VOLUMES
    }
    count_exprs = {f"n_{volume}": f"sum(n_{volume})" for volume in DAILY_VOLUMES}
    return aggregate_sql(
        partials_df,
        DAY_KEY,
        {"n_readings": "sum(n_readings)", **mean_exprs, **count_exprs},
    )


def monthly_field_volumes(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate volumes and water cut per registered field and month. Wells without a field form a null group."""
    daily_df = daily_volumes(readings).withColumn(
        "month_start", F.trunc("reading_date", "month")
    )
    sum_exprs = {volume: f"coalesce(sum({volume}), 0)" for volume in DAILY_VOLUMES}
    # Pre-aggregate to one row per well and month so the register join has no skewed keys.
    monthly_df = aggregate_sql(
        daily_df, ["well_id", "month_start"], {"well_days": "count(*)", **sum_exprs}
    )
    joined_df = monthly_df.join(
        register.select("well_id", "field_name"), "well_id", "left"
    )
    total_exprs = {"n_wells": "count(*)", "well_days": "sum(well_days)", **sum_exprs}
    water_cut = F.expr("try_divide(100 * water_bbl, oil_bbl + water_bbl)")
    return aggregate_sql(
        joined_df, ["field_name", "month_start"], total_exprs
    ).withColumn("water_cut_percent", water_cut)


def summarize_well_history(readings: DataFrame, start: date) -> DataFrame:
    """Summarize each well's reporting period, missing days, and gaps from ``start`` and to the table's latest date."""
    coverage_exprs = {
        "n_readings": "count(*)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    dated_df = readings.filter("well_id IS NOT NULL").withColumn(
        "day", F.col("ts").cast("date")
    )
    wells_df = aggregate_sql(
        aggregate_sql(dated_df, ["well_id", "day"], coverage_exprs),
        ["well_id"],
        {
            "n_readings": "sum(n_readings)",
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
            "reported_days": "int(count(day))",
        },
    )
    first_date = F.col("first_ts").cast("date")
    last_date = F.col("last_ts").cast("date")
    table_end_date = readings.agg(F.max("ts").cast("date")).scalar()
    return wells_df.withColumns(
        {
            "missing_days": F.datediff(last_date, first_date)
            + 1
            - F.col("reported_days"),
            "backfill_days": F.when(first_date < start, 0).otherwise(
                F.datediff(first_date, F.lit(start))
            ),
            "days_silent": F.datediff(table_end_date, last_date),
        }
    )
