"""Standard preprocessing of the panel for modelling and for exploratory analysis."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wellpanel.operators.columns import (
    existing_columns,
    fill_nulls_or_add_columns,
    cast_flags_to_numbers,
)
from wellpanel.operators.gaps import (
    forward_backward_fill_expr,
    fill_gaps,
    skip_null_keys_expr,
)
from wellpanel.operators.ordered import OrderedGroups
from wellpanel.operators.outliers import replace_outliers
from wellpanel.operators.profiling import find_unique_columns
from wellpanel.operators.quantiles import column_medians
from wellpanel.operators.scaling import Scaler, summarize_columns
from wellpanel.schema import (
    FLAG_COLUMNS,
    MEASURES,
    METADATA_COLUMNS,
    PANEL_COLUMNS,
    TIME_ORDER,
)
from wellpanel.sources import folders
from wellpanel.sources.tables import read_table, create_small_table, write_table
from wellpanel.sources.workspace import materialize, readings_cache_folder

_MEDIANS_SCHEMA = "measure string, median double"


class PreparedPanel(NamedTuple):
    """Imputed readings with per-well ``position`` and ``group_size`` columns, and the medians used to impute them."""

    rows: DataFrame
    medians: Mapping[str, float | None]


def prepare_for_models(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> PreparedPanel:
    """Cast flags to 0/1, forward/backward fill measures per well, then impute the rest with exact post-fill medians."""
    available_measures = existing_columns(readings, measures)
    filled_df = materialize(_fill_within_wells(readings, available_measures))
    medians = column_medians(filled_df, available_measures)
    return PreparedPanel(fill_nulls_or_add_columns(filled_df, medians), medians)


def load_prepared_readings(
    spark: SparkSession, data_dir: str, required_columns: Sequence[str] = PANEL_COLUMNS
) -> PreparedPanel:
    """Return the ``prepare_for_models`` result for the panel columns, cached on disk until the readings change."""
    readings = read_table(spark, data_dir, "well_readings", required_columns)
    cache_path = f"{readings_cache_folder(spark, data_dir)}/prepared"
    if version_dir := folders.current_version(spark, cache_path):
        filled_df = spark.read.parquet(f"{version_dir}/rows")
        medians = dict(
            spark.read.schema(_MEDIANS_SCHEMA)
            .parquet(f"{version_dir}/medians")
            .collect()
        )
    else:
        panel = readings.select(*existing_columns(readings, PANEL_COLUMNS))
        measures = existing_columns(panel, MEASURES)
        with folders.new_version(spark, cache_path) as version_dir:
            filled_df = write_table(
                _fill_within_wells(panel, measures), f"{version_dir}/rows"
            )
            medians = column_medians(filled_df, measures)
            write_table(
                create_small_table(spark, list(medians.items()), _MEDIANS_SCHEMA),
                f"{version_dir}/medians",
            )
    return PreparedPanel(fill_nulls_or_add_columns(filled_df, medians), medians)


def _fill_within_wells(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    wells = OrderedGroups(
        cast_flags_to_numbers(readings, FLAG_COLUMNS), ["well_id"], TIME_ORDER
    )
    fill_exprs = {
        name: skip_null_keys_expr(
            ["well_id"], name, forward_backward_fill_expr(wells, name)
        )
        for name in measures
    }
    return wells.with_columns(
        fill_exprs | {"position": wells.position(), "group_size": wells.size()}
    )


def fill_in_sheet_order(readings: DataFrame) -> DataFrame:
    """Interpolate measures and forward fill the other columns across the whole table, ordered by ``row_id``."""
    measures = existing_columns(readings, MEASURES)
    other_columns = [
        name for name in readings.columns if name not in (*measures, "row_id")
    ]
    return fill_gaps(
        readings, [], ["row_id"], carry=other_columns, interpolate=measures
    )


def clean_for_exploration(readings: DataFrame) -> DataFrame:
    """Fill missing values in ``row_id`` order, then run one pass of outlier replacement."""
    filled_df = materialize(fill_in_sheet_order(readings))
    return replace_outliers(filled_df, existing_columns(filled_df, MEASURES)).drop(
        "n_replaced"
    )


def scale_for_exploration(
    cleaned_df: DataFrame, metadata_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Min-max scale measures to [0, 1] and move them to the front, skipping metadata and all-unique columns."""
    candidates = [
        name
        for name in existing_columns(cleaned_df, MEASURES)
        if name not in metadata_columns
    ]
    unique_columns = find_unique_columns(cleaned_df, candidates)
    scalable_columns = [name for name in candidates if name not in unique_columns]
    summaries = (
        summarize_columns(cleaned_df, scalable_columns) if scalable_columns else {}
    )
    scaled_df = Scaler.min_max(summaries).scale(cleaned_df)
    return scaled_df.select(
        *scalable_columns,
        *[name for name in cleaned_df.columns if name not in scalable_columns],
    )
