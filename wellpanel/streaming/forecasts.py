"""Streaming jobs over incoming predictions."""

from pyspark.sql import DataFrame, SparkSession

from wellpanel.operators.columns import with_sql_columns
from wellpanel.operators.errors import rate_errors
from wellpanel.operators.forecasts import (
    DAILY_ALERT_KEY,
    daily_alerts,
    merge_daily_alerts,
)
from wellpanel.schema import PREDICTION_COLUMNS, RATES
from wellpanel.sources.tables import read_columns
from wellpanel.sources.workspace import materialize, resolve_output_folder
from wellpanel.streaming.runner import upsert_stream_aggregate, read_stream, run_stream
from wellpanel.streaming.sinks import KeyedTable


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert error metrics per model, month and rate into ``monthly_errors`` for drift monitoring."""
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_errors"
    forecasts_df = read_stream(
        spark,
        data_dir,
        "saved_forecasts",
        ["model_name", "ts", *RATES, *PREDICTION_COLUMNS],
        path,
    )
    with_month_df = with_sql_columns(
        forecasts_df.filter("ts IS NOT NULL"),
        {"month_start": "trunc(date(ts), 'month')"},
    )
    group_cols = ["model_name", "month_start"]
    errors_df = rate_errors(with_month_df, group_cols).filter("n > 0")
    return upsert_stream_aggregate(errors_df, [*group_cols, "target"], path)


def stream_decision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one alert per model, well, day and rule into ``daily_alerts``, enriched with the well's field name.

    Each micro-batch is merged with the stored alerts for its own wells, so no streaming state accumulates.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/daily_alerts"
    forecasts_df = read_stream(
        spark,
        data_dir,
        "saved_forecasts",
        ["model_name", "well_id", "ts", *PREDICTION_COLUMNS],
        path,
    )
    schema = with_sql_columns(
        daily_alerts(forecasts_df), {"field_name": "string(NULL)"}
    ).schema
    table = KeyedTable(spark, path, schema, DAILY_ALERT_KEY, bucket_by="well_id")

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_alerts_df = materialize(daily_alerts(batch_df))
        existing_alerts_df = table.look_up(new_alerts_df, batch_id).join(
            new_alerts_df, list(DAILY_ALERT_KEY), "left_semi"
        )
        merged_df = merge_daily_alerts(
            new_alerts_df.unionByName(existing_alerts_df.drop("field_name"))
        )
        # Join well properties after aggregating to avoid skew: by then, every well has only a few rows per day.
        wells_df = read_columns(
            spark, data_dir, "well_properties", ["well_id", "field_name"]
        )
        table.upsert(
            merged_df.join(wells_df, "well_id", "left").select(*schema.names), batch_id
        )

    run_stream(forecasts_df, upsert_alerts, path)
    return table.read()
