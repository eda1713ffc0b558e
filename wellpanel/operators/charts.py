"""Build the data for charts of actual versus predicted rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.names import rate_column, sanitize_file_name
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.ordered import with_running_sums
from wellpanel.schema import PREDICTION_COLUMNS, RATES, sheet_header
from wellpanel.sources.workspace import materialize

SERIES_KEY = ("model_name", "well_id")
SERIES_COLUMNS = (*RATES, *PREDICTION_COLUMNS)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add the ``target`` rate column (null if missing or unrecognized) and default ``cumulative`` to false."""
    return requests.withColumns(
        {
            "target": rate_column(F.col("rate_name")),
            "cumulative": F.coalesce("cumulative", F.lit(False)),
        }
    )


def build_single_rate_series(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the points of each requested single-rate chart. Running totals are null where the row's value is null."""
    charts = (
        parse_requests(requests)
        .filter("target IS NOT NULL")
        .select(*SERIES_KEY, "target", "cumulative")
    )

    def target_value_expr(columns: tuple[str, ...]) -> str:
        cases = " ".join(
            f"WHEN '{rate}' THEN if(cumulative AND {name} IS NOT NULL, total_{name}, {name})"
            for rate, name in zip(RATES, columns, strict=True)
        )
        return f"CASE target {cases} END"

    return _build_chart_points(charts, forecasts).selectExpr(
        "forecast_id",
        "target",
        "cumulative",
        *SERIES_KEY,
        "ts",
        f"{target_value_expr(RATES)} AS actual",
        f"{target_value_expr(PREDICTION_COLUMNS)} AS predicted",
    )


def build_all_rates_series(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the points of each requested all-rates chart. Running totals treat nulls as 0."""
    charts = (
        parse_requests(requests)
        .filter("rate_name IS NULL")
        .select(*SERIES_KEY, "cumulative")
    )
    value_exprs = [
        f"if(cumulative, total_{name}, {name}) AS {name}" for name in SERIES_COLUMNS
    ]
    return _build_chart_points(charts, forecasts).selectExpr(
        "forecast_id", "cumulative", *SERIES_KEY, "ts", *value_exprs
    )


def find_missing_wells(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the requested (model, well) pairs that have no saved forecast."""
    requested_keys = requests.select(*SERIES_KEY).distinct()
    forecast_keys = forecasts.select(*SERIES_KEY).distinct()
    return requested_keys.join(forecast_keys, list(SERIES_KEY), "left_anti")


def compute_request_outcomes(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the status, point count and chart file name for each request."""
    point_counts = forecasts.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_points"))
    joined_df = join_lookup(
        parse_requests(requests.distinct()),
        materialize(point_counts),
        SERIES_KEY,
        "left",
    )
    status = (
        F.when(F.col("rate_name").isNotNull() & F.col("target").isNull(), "bad_target")
        .when(F.col("n_points").isNull(), "not_found")
        .otherwise("ok")
    )
    chart_type = F.when(F.col("cumulative"), "cumulative").otherwise("actual_vs_pred")
    header = F.map_from_arrays(
        F.lit(list(RATES)), F.lit([sheet_header(rate) for rate in RATES])
    )[F.col("target")]
    file_name = F.concat(
        F.concat_ws("_", chart_type, "well_id", sanitize_file_name(header)),
        F.lit(".png"),
    )
    return joined_df.select(
        "request_id",
        status.alias("status"),
        F.when(status == "ok", F.col("n_points")).otherwise(0).alias("n_points"),
        F.when(status == "ok", file_name).alias("chart_name"),
    )


def _build_chart_points(charts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row per forecast and distinct requested chart, with a ``total_`` running sum for each series."""
    # A well has at most six chart types, so sort and sum its rows once, then explode them by chart type.
    chart_types = charts.groupBy(*SERIES_KEY).agg(
        F.collect_set(F.struct(*charts.columns[2:])).alias("kinds")
    )
    requested_df = join_lookup(forecasts, materialize(chart_types), SERIES_KEY)
    totals_df = with_running_sums(
        requested_df,
        SERIES_KEY,
        ["ts", "forecast_id"],
        {f"total_{name}": name for name in SERIES_COLUMNS},
    )
    return totals_df.selectExpr("* EXCEPT (kinds)", "inline(kinds)")
