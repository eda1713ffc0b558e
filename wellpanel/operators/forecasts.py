"""Compare model accuracy and derive well alerts from saved forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.alerts import HIGH_WATER, NORMAL, operating_alert
from wellpanel.operators.columns import SLOT, aggregate_sql, map_slots_to_names
from wellpanel.operators.lookup import join_lookup
from wellpanel.schema import GAS, RATES, WATER, prediction_column
from wellpanel.sources.workspace import materialize

_SERIES_KEY = ("model_name", "well_id")
DAILY_ALERT_KEY = (*_SERIES_KEY, "alert_date", "alert")


def compare_models(forecasts: DataFrame, well_register: DataFrame) -> DataFrame:
    """Return MAE and win counts of the tree and sequence models per field and target, on rows both predicted.

    Duplicate forecasts resolve to the latest one saved. The actual rate comes from the tree model's forecast.
    """

    def latest_value_expr(model: str, column: str) -> str:
        return f"max_by({column}, if(model_name = '{model}', forecast_id, NULL))"

    def abs_error_expr(model: str, rate: str) -> str:
        return f"abs({latest_value_expr('tree', rate)} - {latest_value_expr(model, prediction_column(rate))}) AS {model}"

    error_structs = ", ".join(
        f"struct({abs_error_expr('tree', rate)}, {abs_error_expr('sequence', rate)})"
        for rate in RATES
    )
    errors_df = aggregate_sql(
        forecasts.dropna(subset=["well_id", "ts"]),
        ["well_id", "ts"],
        {"misses": f"array({error_structs})"},
    )
    unpivoted_df = errors_df.selectExpr(
        "well_id", f"posexplode(misses) AS ({SLOT}, miss)"
    ).select("well_id", SLOT, "miss.*")
    # Pre-aggregate to three rows per well so that the join with the well register is not skewed.
    well_stats = aggregate_sql(
        unpivoted_df.dropna(),
        ["well_id", SLOT],
        {
            "n": "count(*)",
            "tree": "sum(tree)",
            "sequence": "sum(sequence)",
            "tree_wins": "count_if(tree < sequence)",
            "sequence_wins": "count_if(sequence < tree)",
        },
    )
    field_stats = aggregate_sql(
        well_stats.join(
            well_register.select("well_id", "field_name"), "well_id", "left"
        ),
        ["field_name", SLOT],
        {
            "n": "sum(n)",
            "tree_mae": "sum(tree) / sum(n)",
            "sequence_mae": "sum(sequence) / sum(n)",
            "tree_wins": "sum(tree_wins)",
            "sequence_wins": "sum(sequence_wins)",
        },
    )
    return map_slots_to_names(field_stats, RATES, "target")


def get_active_alerts(forecasts: DataFrame) -> DataFrame:
    """Return the alert and its current streak for each model and well whose latest prediction triggers one.

    The streak starts after the last row with a different label, so two aggregations find it without a sort.
    """
    labeled_df = forecasts.dropna(subset=["well_id", "ts"]).select(
        *_SERIES_KEY,
        F.struct("ts", "forecast_id").alias("moment"),
        operating_alert().alias("alert"),
    )
    latest_per_alert = aggregate_sql(
        labeled_df, [*_SERIES_KEY, "alert"], {"moment": "max(moment)"}
    )
    newest_first_expr = "sort_array(collect_list(struct(moment, alert)), false)"
    sorted_alerts = aggregate_sql(
        latest_per_alert, _SERIES_KEY, {"ends": newest_first_expr}
    )
    streaks = sorted_alerts.selectExpr(
        *_SERIES_KEY, "ends[0].alert AS alert", "get(ends, 1).moment AS last_other"
    )
    candidates = join_lookup(
        labeled_df.drop("alert"),
        materialize(streaks.filter(F.col("alert") != NORMAL)),
        _SERIES_KEY,
    )
    return aggregate_sql(
        candidates.filter("last_other IS NULL OR moment > last_other"),
        [*_SERIES_KEY, "alert"],
        {
            "latest_ts": "max(moment.ts)",
            "since_ts": "min(moment.ts)",
            "streak_rows": "count(*)",
        },
    )


def daily_alerts(forecasts: DataFrame) -> DataFrame:
    """Return one row per model, well, day and triggered alert, with the worst predicted value."""
    labeled_df = forecasts.dropna(subset=["well_id", "ts"]).withColumns(
        {"alert_date": F.col("ts").cast("date"), "alert": operating_alert()}
    )
    worst_value_expr = f"if(alert = '{HIGH_WATER}', max({prediction_column(WATER)}), min({prediction_column(GAS)}))"
    return aggregate_sql(
        labeled_df.filter(F.col("alert") != NORMAL),
        DAILY_ALERT_KEY,
        {"n_rows": "count(*)", "first_ts": "min(ts)", "worst_value": worst_value_expr},
    )


def merge_daily_alerts(partial_alerts: DataFrame) -> DataFrame:
    """Merge partial ``daily_alerts`` results computed from disjoint sets of predictions."""
    worst_value_expr = f"if(alert = '{HIGH_WATER}', max(worst_value), min(worst_value))"
    merge_exprs = {
        "n_rows": "sum(n_rows)",
        "first_ts": "min(first_ts)",
        "worst_value": worst_value_expr,
    }
    return aggregate_sql(partial_alerts, DAILY_ALERT_KEY, merge_exprs)
