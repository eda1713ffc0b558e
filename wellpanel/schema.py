"""Column groups and units for the well panel, and schemas for the streaming tables."""

from typing import NamedTuple


class Measure(NamedTuple):
    """The physical quantity and oilfield unit of a numeric column."""

    quantity: str
    unit: str


MEASURE_UNITS = {
    "depth_md": Measure("depth_md", "ft"),
    "depth_tvd": Measure("depth_tvd", "ft"),
    "bubble_point_pressure": Measure("bubble_point_pressure", "psi"),
    "porosity_percent": Measure("porosity", "%"),
    "permeability_md": Measure("permeability", "mD"),
    "net_pay_thickness_ft": Measure("net_pay_thickness", "ft"),
    "reservoir_pressure_initial": Measure("reservoir_pressure_initial", "psi"),
    "bottomhole_pressure_psi": Measure("bottomhole_pressure", "psi"),
    "choke_size_percent": Measure("choke_size", "%"),
    "wellhead_temperature_c": Measure("wellhead_temperature", "°C"),
    "pump_frequency_hz": Measure("pump_frequency", "Hz"),
    "motor_current_a": Measure("motor_current", "A"),
    "vibration_mm_s": Measure("vibration", "mm/s"),
    "chemical_rate_l_hr": Measure("chemical_rate", "L/hr"),
    "oil_rate_bopd": Measure("oil_rate", "BOPD"),
    "gas_rate_mscf_day": Measure("gas_rate", "MSCF/day"),
    "water_rate_bwpd": Measure("water_rate", "BWPD"),
}

OIL, GAS, WATER = RATES = ("oil_rate_bopd", "gas_rate_mscf_day", "water_rate_bwpd")
# Despite its name, this column holds the reservoir pressure at the time of the reading.
PRESSURE = "reservoir_pressure_initial"
BOTTOMHOLE_PRESSURE = "bottomhole_pressure_psi"
CHOKE = "choke_size_percent"

KEY_COLUMNS = ("row_id", "well_id", "ts")
TIME_ORDER = ("ts", "row_id")
CATEGORY_COLUMNS = (
    "region_name",
    "field_name",
    "completion_type",
    "lift_type",
    "shift",
)
FLAG_COLUMNS = ("maintenance_event", "shutdown_flag")
MEASURES = tuple(MEASURE_UNITS)
PANEL_COLUMNS = (*KEY_COLUMNS, *CATEGORY_COLUMNS, *FLAG_COLUMNS, *MEASURES)

INPUT_MEASURES = tuple(name for name in MEASURES if name not in RATES)
# Descriptive well attributes rather than production data; excluded from scaling in exploratory analysis.
METADATA_COLUMNS = (
    "ts",
    "depth_md",
    "depth_tvd",
    "bubble_point_pressure",
    "porosity_percent",
)
ROCK_PROPERTIES = (
    "permeability_md",
    "net_pay_thickness_ft",
    "bubble_point_pressure",
    "porosity_percent",
)
RESERVOIR_FEATURES = (PRESSURE, BOTTOMHOLE_PRESSURE, *ROCK_PROPERTIES, CHOKE)
RESERVOIR_MEASURES = (*RESERVOIR_FEATURES, *RATES, "wellhead_temperature_c")
SENSOR_COLUMNS = (
    PRESSURE,
    BOTTOMHOLE_PRESSURE,
    CHOKE,
    "wellhead_temperature_c",
    "pump_frequency_hz",
    "motor_current_a",
    "vibration_mm_s",
    "chemical_rate_l_hr",
)
RATE_ALIASES = {"oil": OIL, "gas": GAS, "water": WATER}

_RENAMED_HEADERS = {"ts": "timestamp", "region_name": "region", "field_name": "field"}


def sheet_header(column: str) -> str:
    """Return the spreadsheet header for a panel column, such as ``depth_md (ft)``."""
    if column in MEASURE_UNITS:
        return f"{column} ({MEASURE_UNITS[column].unit})"
    return _RENAMED_HEADERS.get(column, column)


def prediction_column(rate: str) -> str:
    """Return the name of the prediction column for a rate."""
    return f"pred_{rate}"


PREDICTION_COLUMNS = tuple(prediction_column(rate) for rate in RATES)

STREAM_SCHEMAS = {
    "well_readings": {
        "row_id": "bigint",
        "well_id": "string",
        "ts": "timestamp_ntz",
        **dict.fromkeys(CATEGORY_COLUMNS, "string"),
        **dict.fromkeys(FLAG_COLUMNS, "boolean"),
        **dict.fromkeys(MEASURES, "double"),
    },
    "saved_forecasts": {
        "forecast_id": "bigint",
        "model_name": "string",
        "well_id": "string",
        "ts": "timestamp_ntz",
        **dict.fromkeys(RATES + PREDICTION_COLUMNS, "double"),
    },
    "upload_rows": {
        "upload_id": "bigint",
        "row_no": "bigint",
        "cells": "array<string>",
    },
}
