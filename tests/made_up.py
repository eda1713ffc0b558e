"""Generators for test input tables. All wells, files and corrupted cells are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wellpanel.operators.decline import PLAN_PARAMETERS
from wellpanel.operators.production import REGISTER_ROUNDING_DECIMALS, REGISTER_LABELS
from wellpanel.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    MEASURES,
    PANEL_COLUMNS,
    PREDICTION_COLUMNS,
    RATES,
    sheet_header,
)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NUMBER = pa.float64()
_FLAG = pa.bool_()
SCHEMAS = {
    "well_readings": {"row_id": _ID, "well_id": _TEXT, "ts": _TIME}
    | dict.fromkeys(CATEGORY_COLUMNS, _TEXT)
    | dict.fromkeys(FLAG_COLUMNS, _FLAG)
    | dict.fromkeys(MEASURES, _NUMBER),
    "well_properties": dict.fromkeys(["well_id", *REGISTER_LABELS], _TEXT)
    | dict.fromkeys([*REGISTER_ROUNDING_DECIMALS, "choke_base_percent"], _NUMBER),
    "decline_params": {"well_id": _TEXT} | dict.fromkeys(PLAN_PARAMETERS, _NUMBER),
    "upload_files": {
        "upload_id": _ID,
        "file_name": _TEXT,
        "received_at": _TIME,
        "header_cells": pa.list_(_TEXT),
    },
    "upload_rows": {"upload_id": _ID, "row_no": _ID, "cells": pa.list_(_TEXT)},
    "saved_forecasts": {
        "forecast_id": _ID,
        "model_name": _TEXT,
        "well_id": _TEXT,
        "ts": _TIME,
    }
    | dict.fromkeys(RATES + PREDICTION_COLUMNS, _NUMBER),
    "chart_requests": {"request_id": _ID, "requested_at": _TIME}
    | dict.fromkeys(["model_name", "well_id", "rate_name"], _TEXT)
    | {"cumulative": _FLAG},
}

START = datetime(2018, 2, 20)
# This local time does not exist in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2018, 3, 11, 2, 30)

_MISSING_VALUES = (None, None, math.nan, math.inf, -math.inf)
# Percentage of rows assigned to each well id.
_WELL_WEIGHTS = {"HOT": 35, "A": 12, "B": 12, "FLAT": 6, "TIMELESS": 3}
_WELL_WEIGHTS |= {"a": 8, "A ": 6, "": 5, None: 8, "nan": 3, "😀": 1, "～": 1}
_LABELS = (
    "x",
    "x",
    "y",
    "X",
    "x ",
    "",
    None,
    "nan",
    "é",
    "e\u0301",
    "～",
    "😀",
    'a,"b"\n\\c\r\n/..',
    "long " * 80,
)
_NUMBER_CELLS = ("1", " 2.5 ", "-.5", "5.", "+1e3", "1E-2", "0", "007", "6100.25")
_TIME_CELLS = (
    "2018-02-21",
    " 2018-02-22 00:00:00 ",
    "2018-03-11T02:30:00",
    "2020-02-29",
    "2018-02-23",
)
_INVALID_CELLS = (
    *(
        None,
        "",
        "  ",
        "n/a",
        "1,204.5",
        "inf",
        "NaN",
        "30d",
        "1f",
        "1e999",
        "0x10",
        ".",
        "1e",
        "٣",
        "1\n",
        "\t1",
    ),
    *(
        "2019-02-30",
        "2019-1-5",
        "2019",
        "2019-01-01 24:00:00",
        "2019-01-01 10:00:60",
        "2019-01-01 10:00",
        "0000-01-01",
    ),
    *("2019-01-01T10:00:00Z", "2019-01-01\n", "TRUE", " true ", "False", "yes"),
)
_EDGE_CASE_HEADERS = (
    *(
        None,
        "",
        "remarks",
        "Well_ID",
        "ts",
        "row_no",
        "a.b `c`",
        "oil_rate_bopd",
        "oil_rate_bopd (BOPD)",
    ),
    *(
        "gradient (psi) per (ft)",
        "from (ft) to (ft)",
        "rate (bopd)",
        "valve (bool)",
        "pump (BPD)",
        "pi (bbl/day/psi)",
    ),
)


def write_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], part: int | None = None
) -> str:
    """Write an input table as Parquet, or one part file of it if ``part`` is given. Omitted columns are null."""
    path = data_dir / f"{table_name}.parquet"
    path = path if part is None else path / f"part-{part:03d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )
    return str(data_dir)


def write_workbooks(data_dir: Path, workbooks: Iterable[list[Mapping]]) -> str:
    """Write workbooks as uploads received in the given order. Each is a list of rows that map headers to values."""
    files, rows = [], []
    for upload_id, sheet in enumerate(workbooks):
        received_at = START + timedelta(hours=upload_id)
        files.append(
            {
                "upload_id": upload_id,
                "file_name": "a.xlsx",
                "received_at": received_at,
                "header_cells": [*sheet[0]],
            }
        )
        sheet_cells = [
            ["" if value is None else str(value) for value in row.values()]
            for row in sheet
        ]
        rows += [
            {"upload_id": upload_id, "row_no": row_no, "cells": cells}
            for row_no, cells in enumerate(sheet_cells, 1)
        ]
    write_rows(data_dir, "upload_files", files)
    return write_rows(data_dir, "upload_rows", rows)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows for all seven tables, keyed by table name."""
    rng = random.Random(7)
    files, rows = _make_uploads(rng)
    return {
        "well_readings": _make_readings(rng),
        "well_properties": _make_register(rng),
        "decline_params": _make_plans(),
        "upload_files": files,
        "upload_rows": rows,
        "saved_forecasts": _make_forecasts(rng),
        "chart_requests": _make_requests(rng),
    }


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all seven tables, each as three part files with rows in random order."""
    for table_name, rows in make_edge_case_tables().items():
        random.Random(1).shuffle(rows)
        for part in range(3):
            write_rows(data_dir, table_name, rows[part::3], part)
    return str(data_dir)


def make_learnable_readings() -> list[dict]:
    """Generate readings whose rates are a product of permeability, net pay, choke and lift type, with noise and gaps."""
    rng, rows = random.Random(11), []
    days_per_well = {"BUSY": 1100, "THIRTY": 30, "SHORT": 29, None: 35} | {
        f"W{index:02d}": 42 for index in range(90)
    }
    for well_id, num_days in days_per_well.items():
        rock_properties = {
            "permeability_md": rng.uniform(100, 900),
            "net_pay_thickness_ft": rng.uniform(40, 200),
        }
        lift_type = rng.choice(["pump", "flowing"])
        for day in range(num_days):
            choke = 30 + 6 * math.sin(day / 20)
            base_rate = (
                math.prod(rock_properties.values())
                * choke
                / 500
                * (1.2 if lift_type == "pump" else 1)
            )
            rates = {
                rate: base_rate * factor * rng.gauss(1, 0.02)
                for rate, factor in zip(RATES, (1, 0.2, 0.8))
            }
            measures = {
                name: _maybe_missing(rng, value)
                for name, value in (rates | {"choke_size_percent": choke}).items()
            }
            shift = rng.choice(["day", "night", None])
            labels = dict.fromkeys(CATEGORY_COLUMNS, "same") | {
                "lift_type": lift_type,
                "shift": shift,
            }
            key = {
                "row_id": len(rows) + 1,
                "well_id": well_id,
                "ts": START + timedelta(days=day),
            }
            rows.append(
                key
                | labels
                | dict.fromkeys(FLAG_COLUMNS, False)
                | dict.fromkeys(MEASURES, 1.0)
                | rock_properties
                | measures
            )
    return rows


def _random_well(rng: random.Random) -> str | None:
    return rng.choices(list(_WELL_WEIGHTS), list(_WELL_WEIGHTS.values()))[0]


def _random_timestamp(
    rng: random.Random, well_id: str | None, num_days: int
) -> datetime | None:
    if well_id == "TIMELESS" or rng.random() < 0.1:
        return None
    if rng.random() < 0.25:
        return DST_GAP_TIMESTAMP
    offset = timedelta(days=90 if well_id == "B" else 0)
    return (
        START
        - offset
        + timedelta(days=rng.randrange(num_days), microseconds=rng.choice([0, 0, 1]))
    )


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float = 0.06
) -> float | None:
    return rng.choice(_MISSING_VALUES) if rng.random() < missing_rate else value


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(600):
        well_id = _random_well(rng)
        values = {
            name: round(rng.gauss(1000 + 200 * position, 150), 1)
            for position, name in enumerate(MEASURES)
        }
        values |= {
            "oil_rate_bopd": rng.choice(
                [0.0, -0.0, -5.0, *(round(rng.paretovariate(1.5) * 99),) * 9]
            )
        }
        values |= {"reservoir_pressure_initial": 3000.5 - index, "depth_tvd": 0.1}
        values = dict.fromkeys(MEASURES, 0.1) if well_id == "FLAT" else values
        row = {name: _maybe_missing(rng, value) for name, value in values.items()}
        # Cover an all-null column, an all-distinct column, a long sensor outage, and a well with a missing sensor.
        row |= {"motor_current_a": None, "vibration_mm_s": 1 + index / 1000}
        if 100 < index < 450 or well_id == "A":
            row["pump_frequency_hz"] = None
        row |= {name: rng.choice(_LABELS) for name in CATEGORY_COLUMNS}
        row |= {name: rng.choice([True, False, None]) for name in FLAG_COLUMNS}
        rows.append(
            row
            | {
                "row_id": index * 3 - 50,
                "well_id": well_id,
                "ts": _random_timestamp(rng, well_id, 100),
            }
        )
    single_reading = {
        "row_id": 2**62,
        "well_id": "LONE",
        "ts": datetime(2019, 1, 31),
        "lift_type": "new",
        "oil_rate_bopd": 7.0,
    }
    return [*rows, single_reading | {"vibration_mm_s": 1.7}]


def _make_register(rng: random.Random) -> list[dict]:
    choke_by_well = {
        "HOT": 5,
        "A": 70,
        "B": 22.25,
        "": None,
        "FLAT": math.nan,
        "nan": math.inf,
        "SILENT": 30,
    }
    return [
        {"well_id": well_id}
        | {name: rng.choice(["x", "x", "", None]) for name in REGISTER_LABELS}
        | {
            name: _maybe_missing(
                rng, rng.choice([0.25, 0.35, 2.5, 3.5, 12.05, -0.5]), 0.2
            )
            for name in REGISTER_ROUNDING_DECIMALS
        }
        | {"choke_base_percent": choke}
        for well_id, choke in choke_by_well.items()
    ]


def _make_plans() -> list[dict]:
    defaults = dict(
        zip(PLAN_PARAMETERS, [5000.0, 0.002, 0.7, 9000.0, 500.0, 200.5, 7000.0])
    )
    overrides_by_well = {
        "HOT": {},
        "A": {"decline_rate": -0.001},
        "B": {"pwf_ratio": 1.0},
        "a": {"decline_rate": 0.2, "q0": 50.0},
        "": {"pwf_ratio": -0.3},
        "nan": {"gor": math.nan},
        "FLAT": {"p0": None},
        "LONE": {"p0": 500.0},
        "SILENT": {},
    }
    return [
        {"well_id": well_id} | defaults | overrides
        for well_id, overrides in overrides_by_well.items()
    ]


def _make_uploads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    standard_headers = [sheet_header(name) for name in PANEL_COLUMNS[1:]]
    file_names = ["a.xlsx", "b.xls", ".xlsx", "é d.xlsx"]
    file_names += ["a.XLSX", "a.csv", "a.xlsx ", "a.xlsx\n", "a.xlsx.tmp", None, "xlsx"]

    def make_cell(header: str | None, invalid_rate: float) -> str | None:
        if rng.random() < invalid_rate:
            return rng.choice(_INVALID_CELLS)
        choices = {
            "well_id": list(_WELL_WEIGHTS),
            "timestamp": _TIME_CELLS,
        } | dict.fromkeys(FLAG_COLUMNS, ("TRUE", "false"))
        return rng.choice(choices.get(header, _NUMBER_CELLS))

    files = []
    rows = [{"upload_id": 999, "row_no": 1, "cells": ["of an unknown upload"]}]
    for upload_id in range(24):
        headers = rng.sample(
            standard_headers,
            len(standard_headers) if upload_id > 19 else rng.randrange(15, 27),
        )
        headers += (
            _EDGE_CASE_HEADERS if upload_id > 19 else rng.sample(_EDGE_CASE_HEADERS, 5)
        )
        rng.shuffle(headers)
        headers = {0: None, 1: []}.get(upload_id, headers)
        received_at = (
            DST_GAP_TIMESTAMP
            if upload_id > 19
            else START - timedelta(hours=upload_id % 5)
        )
        file_name = file_names[upload_id % len(file_names)]
        files.append(
            {
                "upload_id": upload_id,
                "file_name": file_name,
                "received_at": received_at,
                "header_cells": headers,
            }
        )
        for row_no in range(1, {2: 1, 23: 120}.get(upload_id, 9)):
            cells = [
                make_cell(header, 0.3 * (upload_id % 2))
                for header in headers or ["unnamed"]
            ]
            cells = rng.choices(
                [cells, cells[:4], [*cells, "extra"], None, []], [20, 1, 1, 1, 1]
            )[0]
            rows += [
                {"upload_id": upload_id, "row_no": row_no, "cells": cells}
            ] * rng.choice([1, 1, 1, 3])
    return files, rows + rows[-1:] * 150


def _make_forecasts(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(600):
        well_id = _random_well(rng)
        actuals = {
            rate: 0.1 if well_id == "FLAT" else rng.choice([0.0, 150.5, 900.0, 4800.0])
            for rate in RATES
        }
        boundary_values = rng.choices([-3.0, 199.9, 200.0, 5000.0, 5000.1, 8000.0], k=3)
        predictions = [0.1, 0.1, 7.0] if well_id == "FLAT" else boundary_values
        values = {
            name: _maybe_missing(rng, value)
            for name, value in (
                actuals | dict(zip(PREDICTION_COLUMNS, predictions))
            ).items()
        }
        model_name = rng.choice(["tree", "tree", "sequence", "sequence", "Tree", ""])
        key = {
            "forecast_id": index * 2,
            "model_name": model_name,
            "well_id": well_id,
            "ts": _random_timestamp(rng, well_id, 12),
        }
        rows.append(key | values)
    return [*rows, {"forecast_id": -1, "model_name": "never/scored", "well_id": "A"}]


def _make_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": index,
            "requested_at": START,
            "model_name": rng.choice(["tree", "sequence", "Tree", "", "unknown"]),
            "well_id": rng.choice(
                [_random_well(rng), _random_well(rng), "no/such well"]
            ),
            "rate_name": rng.choice(
                [None, None, None, "oil", "GAS", "Water", " oil", "oil\n", "", "steam"]
            ),
            "cumulative": rng.choice([True, False, None]),
        }
        for index in range(300)
    ]
    return rows + rows[:20]
