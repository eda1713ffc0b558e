"""Convert the panel and uploaded sheets from oilfield units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.functions.cells import cell_number
from wellpanel.functions.sqltext import number, quoted
from wellpanel.functions.units import Conversion, UnitSystem, header_conversion
from wellpanel.operators.columns import with_sql_columns
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.sheets import ROW_KEY, delivered_once
from wellpanel.schema import MEASURE_UNITS


def converted_column_names(
    columns: Sequence[str], system: UnitSystem
) -> dict[str, str]:
    """Map each measure the unit system converts to its new name, e.g. ``depth_md`` to ``depth_md_m``."""
    return {
        name: f"{MEASURE_UNITS[name].quantity}_{conversion.suffix}"
        for name, conversion in _conversions_by_column(columns, system).items()
    }


def converted_labels(columns: Sequence[str], system: UnitSystem) -> dict[str, str]:
    """Map each converted measure to its report label, e.g. ``permeability_md`` to ``permeability (m²)``."""
    return {
        name: f"{MEASURE_UNITS[name].quantity} ({conversion.unit})"
        for name, conversion in _conversions_by_column(columns, system).items()
    }


def convert_values(panel: DataFrame, system: UnitSystem) -> DataFrame:
    """Convert the measure values, keeping column names and order."""
    return with_sql_columns(
        panel,
        {
            name: _conversion_expr(name, conversion)
            for name, conversion in _conversions_by_column(
                panel.columns, system
            ).items()
        },
    )


def convert_and_rename_measures(panel: DataFrame, system: UnitSystem) -> DataFrame:
    """Convert the measures and rename them for their new units. Other columns are unchanged."""
    return convert_values(panel, system).withColumnsRenamed(
        converted_column_names(panel.columns, system)
    )


def add_converted_columns(
    panel: DataFrame, columns: Sequence[str], system: UnitSystem
) -> DataFrame:
    """Append converted copies of the given measures, keeping the originals."""
    new_names = converted_column_names(columns, system)
    return with_sql_columns(
        panel,
        {
            new_names[name]: _conversion_expr(name, conversion)
            for name, conversion in _conversions_by_column(columns, system).items()
        },
    )


def resolve_sheet_conversions(files: DataFrame, system: UnitSystem) -> DataFrame:
    """Return each upload's ``header_cells`` and a parallel ``conversions`` array, null for headers without a unit."""
    conversions = F.transform(
        "header_cells", lambda header: header_conversion(header, system)
    )
    return files.select("upload_id", "header_cells", conversions.alias("conversions"))


def build_header_mapping(conversions: DataFrame) -> DataFrame:
    """Return the original and converted header for each converted column of each sheet."""
    exploded_df = conversions.selectExpr(
        "upload_id", "header_cells", "posexplode(conversions) AS (place, rule)"
    )
    return exploded_df.filter("rule IS NOT NULL").selectExpr(
        "upload_id",
        "place + 1 AS column_no",
        "header_cells[place] AS header_text",
        "rule.si_header",
    )


def convert_sheets(rows: DataFrame, conversions: DataFrame) -> DataFrame:
    """Convert sheets and return one row per cell, since the sheets have no common schema.

    Cells in a column with a unit get ``si_header`` and ``si_value``. Others keep their text in ``unchanged_text``.
    """
    joined_df = join_lookup(delivered_once(rows), conversions, ["upload_id"])
    zip_expr = "arrays_zip(coalesce(cells, array()), coalesce(conversions, array()))"
    cells_df = joined_df.selectExpr(
        *ROW_KEY, "header_cells", f"posexplode({zip_expr}) AS (place, pair)"
    )
    cell = F.col("pair")["0"]
    conversion = F.col("pair")["1"]
    return cells_df.select(
        *ROW_KEY,
        (F.col("place") + 1).alias("column_no"),
        F.get("header_cells", "place").alias("header_text"),
        F.when(conversion.isNull(), cell).alias("unchanged_text"),
        conversion["si_header"].alias("si_header"),
        (conversion["factor"] * cell_number(cell) + conversion["offset"]).alias(
            "si_value"
        ),
    )


def _conversions_by_column(
    columns: Sequence[str], system: UnitSystem
) -> dict[str, Conversion]:
    units = {
        name: MEASURE_UNITS[name].unit for name in columns if name in MEASURE_UNITS
    }
    return {name: system[unit] for name, unit in units.items() if unit in system}


def _conversion_expr(column: str, conversion: Conversion) -> str:
    scaled = f"{quoted(column)} * {number(conversion.factor)}"
    return f"{scaled} + {number(conversion.offset)}" if conversion.offset else scaled
