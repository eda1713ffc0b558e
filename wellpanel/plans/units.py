"""Jobs that convert the panel and uploaded sheets from oilfield units."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wellpanel.functions.units import METRIC_DAILY, RESERVOIR_SI, SI_BASE, UnitSystem
from wellpanel.operators import conversion
from wellpanel.operators.sheets import ROW_KEY
from wellpanel.schema import KEY_COLUMNS, RESERVOIR_MEASURES
from wellpanel.sources.tables import (
    read_table,
    read_uploads,
    create_small_table,
    write_table,
)
from wellpanel.sources.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def convert_panel_field_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings to ``metric_panel`` in metric units with daily rates, and return the converted measures."""
    return _convert_and_write_panel(
        spark,
        data_dir,
        METRIC_DAILY,
        f"{resolve_output_folder(spark, output_dir)}/metric_panel",
    )


def convert_panel_si_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings to ``si_panel`` in SI base units, and return the converted measures."""
    return _convert_and_write_panel(
        spark, data_dir, SI_BASE, f"{resolve_output_folder(spark, output_dir)}/si_panel"
    )


def convert_sheets_field_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sheets to ``metric_sheets`` in metric units with daily rates, and return the converted cells."""
    return _convert_and_write_sheets(
        spark,
        data_dir,
        METRIC_DAILY,
        f"{resolve_output_folder(spark, output_dir)}/metric_sheets",
    )


def convert_sheets_si_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sheets to ``si_sheets`` in SI base units, and return the converted cells."""
    return _convert_and_write_sheets(
        spark,
        data_dir,
        SI_BASE,
        f"{resolve_output_folder(spark, output_dir)}/si_sheets",
    )


def reservoir_si_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the eleven reservoir measures in engineering SI units, and return the new columns.

    Writes both the original and the new columns to ``reservoir_si_panel``.
    """
    readings_df = read_table(
        spark, data_dir, "well_readings", required=[*KEY_COLUMNS, *RESERVOIR_MEASURES]
    )
    converted_df = conversion.add_converted_columns(
        readings_df, RESERVOIR_MEASURES, RESERVOIR_SI
    )
    output_df = write_table(
        converted_df, f"{resolve_output_folder(spark, output_dir)}/reservoir_si_panel"
    )
    return output_df.select(
        *KEY_COLUMNS,
        *conversion.converted_column_names(RESERVOIR_MEASURES, RESERVOIR_SI).values(),
    )


def _convert_and_write_panel(
    spark: SparkSession, data_dir: str, system: UnitSystem, path: str
) -> DataFrame:
    """Write the converted panel and a ``_columns`` table mapping old column names to new ones."""
    readings_df = read_table(spark, data_dir, "well_readings", required=KEY_COLUMNS)
    column_mapping = conversion.converted_column_names(readings_df.columns, system)
    if not column_mapping:
        _log.warning("No column of the readings is in a known oilfield unit")
    write_table(
        create_small_table(
            spark, list(column_mapping.items()), "old_name string, new_name string"
        ),
        f"{path}_columns",
    )
    return write_table(
        conversion.convert_and_rename_measures(readings_df, system), path
    ).select(*KEY_COLUMNS, *column_mapping.values())


def _convert_and_write_sheets(
    spark: SparkSession, data_dir: str, system: UnitSystem, path: str
) -> DataFrame:
    """Write the converted sheets, a ``_headers`` mapping, and a ``_without_units`` table of uploads with no known unit."""
    files_df, rows_df = read_uploads(spark, data_dir)
    conversions_df = conversion.resolve_sheet_conversions(files_df, system)
    write_table(conversion.build_header_mapping(conversions_df), f"{path}_headers")
    unmatched_df = conversions_df.filter(
        "get(array_compact(conversions), 0) IS NULL"
    ).drop("conversions")
    if unmatched_count := write_table(unmatched_df, f"{path}_without_units").count():
        _log.warning(
            "No header names a known unit in %d sheets; see %s_without_units",
            unmatched_count,
            path,
        )
    cells_df = write_table(conversion.convert_sheets(rows_df, conversions_df), path)
    return cells_df.filter("si_header IS NOT NULL").select(
        *ROW_KEY, "column_no", "si_header", "si_value"
    )
