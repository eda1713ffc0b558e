"""Feature engineering jobs: categorical encoding, scaling, lookback windows and holdout splits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.operators import splits
from wellpanel.operators.columns import (
    expand_timestamp_columns,
    with_sql_columns,
    cast_flags_to_numbers,
)
from wellpanel.operators.encoding import LabelCodes, code_column
from wellpanel.operators.lookback import with_lookback
from wellpanel.operators.scaling import Scaler, summarize_columns
from wellpanel.schema import (
    BOTTOMHOLE_PRESSURE,
    CATEGORY_COLUMNS,
    CHOKE,
    FLAG_COLUMNS,
    INPUT_MEASURES,
    KEY_COLUMNS,
    PRESSURE,
    RATE_ALIASES,
    RATES,
    TIME_ORDER,
)
from wellpanel.sources.tables import read_columns, write_table
from wellpanel.sources.workspace import resolve_output_folder

_CODE_COLUMNS = tuple(code_column(name) for name in CATEGORY_COLUMNS)
# Columns to one-hot encode. Their order determines the indicator indices.
_ONE_HOT_COLUMNS = (
    "completion_type",
    "lift_type",
    "region_name",
    "shift",
    "well_id",
    "field_name",
)


def label_encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each category as its index in the column's sorted labels, and write the mapping to ``label_codes``."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["row_id", *CATEGORY_COLUMNS]
    )
    encoder = LabelCodes.fit(
        readings_df,
        CATEGORY_COLUMNS,
        f"{resolve_output_folder(spark, output_dir)}/label_codes",
    )
    return encoder.encode(readings_df, CATEGORY_COLUMNS).select(
        "row_id", *_CODE_COLUMNS
    )


def encode_new_rows_with_saved_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: date = date(2019, 1, 1),
) -> DataFrame:
    """Fit ``saved_labels`` on rows before ``fit_before`` and encode all rows; unseen labels share one extra code."""
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["row_id", "ts", *CATEGORY_COLUMNS]
    )
    before_cutoff = F.col("ts").cast("date") < fit_before
    encoder = LabelCodes.fit(
        readings_df.filter(before_cutoff),
        CATEGORY_COLUMNS,
        f"{resolve_output_folder(spark, output_dir)}/saved_labels",
    )
    unseen_count = F.expr(
        " + ".join(
            f"int({code_column(name)} = {encoder.size(name)})"
            for name in CATEGORY_COLUMNS
        )
    )
    in_fit = F.coalesce(before_cutoff, F.lit(False))
    encoded_df = encoder.encode(readings_df, CATEGORY_COLUMNS)
    return encoded_df.select(
        "row_id", in_fit.alias("in_fit"), *_CODE_COLUMNS, unseen_count.alias("n_unseen")
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categories and well ID in a sparse format that scales to any number of wells.

    Writes the index-to-name mapping to ``indicator_names``.
    """
    readings_df = read_columns(
        spark, data_dir, "well_readings", ["row_id", *_ONE_HOT_COLUMNS]
    )
    output_folder = resolve_output_folder(spark, output_dir)
    encoder = LabelCodes.fit(
        readings_df, _ONE_HOT_COLUMNS, f"{output_folder}/indicator_codes"
    )
    write_table(
        encoder.indicator_names(_ONE_HOT_COLUMNS).orderBy("position"),
        f"{output_folder}/indicator_names",
    )
    return encoder.one_hot(readings_df, _ONE_HOT_COLUMNS).select(
        "row_id", "n_indicators", "hot_positions"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the features to zero mean and unit variance, and save ``feature_scaler`` for use on new data."""
    feature_columns = [*INPUT_MEASURES, *FLAG_COLUMNS]
    readings_df = cast_flags_to_numbers(
        read_columns(spark, data_dir, "well_readings", ["row_id", *feature_columns]),
        FLAG_COLUMNS,
    )
    readings_df = with_sql_columns(
        readings_df, {name: f"double({name})" for name in FLAG_COLUMNS}
    )
    scaler = Scaler.standard(summarize_columns(readings_df, feature_columns))
    scaler.save(spark, f"{resolve_output_folder(spark, output_dir)}/feature_scaler")
    return scaler.scale(readings_df)


def minmax_scale_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the rates to [0, 1] for training, then inverse-transform them with the reloaded ``rate_scaler``."""
    readings_df = read_columns(spark, data_dir, "well_readings", ["row_id", *RATES])
    scaler_path = f"{resolve_output_folder(spark, output_dir)}/rate_scaler"
    scaler = Scaler.min_max(summarize_columns(readings_df, RATES))
    scaler.save(spark, scaler_path)
    scaled_columns = {f"{fluid}_scaled": rate for fluid, rate in RATE_ALIASES.items()}
    restored_df = Scaler.load(spark, scaler_path).restore(
        with_sql_columns(scaler.scale(readings_df), scaled_columns)
    )
    restored_exprs = [
        f"{rate} AS {fluid}_restored" for fluid, rate in RATE_ALIASES.items()
    ]
    return restored_df.selectExpr("row_id", *scaled_columns, *restored_exprs)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each reading's timestamp with year, month, day and hour columns."""
    return expand_timestamp_columns(
        read_columns(spark, data_dir, "well_readings", KEY_COLUMNS)
    )


def lookback_windows(
    spark: SparkSession, data_dir: str, lookback: int = 30, horizon: int = 1
) -> DataFrame:
    """Build sliding-window examples per well, with lagged pressures and choke sizes as features and rates as labels."""
    window_columns = {
        "input_row_ids": "row_id",
        "pressure_window": PRESSURE,
        "bottomhole_window": BOTTOMHOLE_PRESSURE,
        "choke_window": CHOKE,
    }
    readings_df = read_columns(
        spark,
        data_dir,
        "well_readings",
        [*KEY_COLUMNS, PRESSURE, BOTTOMHOLE_PRESSURE, CHOKE, *RATES],
    )
    valid_df = readings_df.filter("well_id IS NOT NULL")
    return with_lookback(
        valid_df, ["well_id"], TIME_ORDER, window_columns, lookback, horizon
    ).select(*KEY_COLUMNS, *window_columns, *RATES)


def ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel by well and time and hold out the last 20%, to evaluate on unseen wells."""
    split_df = splits.hold_out_last(
        read_columns(spark, data_dir, "well_readings", KEY_COLUMNS),
        [],
        ["well_id", *TIME_ORDER],
    )
    return split_df.withColumnRenamed("position", "sort_position")


def time_holdout_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 20% of each well's history, to evaluate on unseen time periods."""
    readings_df = read_columns(spark, data_dir, "well_readings", KEY_COLUMNS).filter(
        "well_id IS NOT NULL"
    )
    return splits.hold_out_last(readings_df, ["well_id"], TIME_ORDER).withColumnRenamed(
        "position", "well_position"
    )


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a deterministic, hash-based 10% sample of the readings for validation."""
    subset = F.when(splits.in_hash_sample("row_id"), splits.VALIDATION).otherwise(
        splits.TRAIN
    )
    return read_columns(spark, data_dir, "well_readings", ["row_id"]).withColumn(
        "subset", subset
    )
