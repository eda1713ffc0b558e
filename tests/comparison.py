"""Helpers for comparing Spark results with DuckDB and pandas on the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.made_up import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql).to_arrow_table()


def read_readings_as_pandas(data_dir: str) -> pd.DataFrame:
    """Load the well readings into pandas, sorted by ``row_id``, with infinities replaced by NaN."""
    readings = pd.read_parquet(f"{data_dir}/well_readings.parquet")
    return readings.replace([np.inf, -np.inf], np.nan).sort_values(
        "row_id", ignore_index=True
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    actual, expected = (
        side.sort_by([(name, "ascending") for name in sort_keys])
        for side in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        # Permeability in square metres is around 1e-13, so scale the absolute tolerance to the column's magnitude.
        scale = min(1.0, np.abs(expected_values).max(initial=0.0)) or 1.0
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9 * scale, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"


def with_expected_alert(predictions: DataFrame) -> DataFrame:
    """Add the ``alert`` column expected from the operating rules, using hard-coded thresholds."""
    rules = "if(pred_water_rate_bwpd > 5000, 'high_water', if(pred_gas_rate_mscf_day < 200, 'low_gas', 'normal'))"
    return predictions.selectExpr("*", f"{rules} AS alert")
