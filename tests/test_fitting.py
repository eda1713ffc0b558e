"""Tests for iterative, optimisation and random sampling jobs against brute-force references."""

from datetime import timedelta

import numpy as np
import pytest

from tests.comparison import assert_same_rows, read_readings_as_pandas
from tests.made_up import START, write_rows
from wellpanel.operators.outliers import replace_outliers_iteratively
from wellpanel.plans.cleaning import replace_outliers_until_stable
from wellpanel.plans.decline import (
    fit_pressure_decline,
    monthly_decline_panel,
    monthly_production_plan,
)
from wellpanel.plans.features import random_holdout
from wellpanel.schema import PRESSURE
from wellpanel.sources.tables import create_small_table


def assert_stabilised(report_row, original: np.ndarray, cleaned: np.ndarray) -> None:
    values = original[~np.isnan(original)]
    outlier_counts = []
    while len(outlier_counts) < 10 and np.ptp(values) > 0:
        is_outlier = np.abs(values - values.mean()) > 3 * values.std(ddof=1)
        if not is_outlier.any():
            break
        values[is_outlier] = values.mean()
        outlier_counts.append(is_outlier.sum())
    assert tuple(report_row[1:5]) == (
        len(values),
        len(outlier_counts),
        sum(outlier_counts),
        len(outlier_counts) < 10,
    )
    assert report_row[5:] == pytest.approx(
        (values.mean(), values.std(ddof=1), values.min(), values.max()), rel=1e-9
    )
    np.testing.assert_allclose(cleaned[~np.isnan(original)], values, rtol=1e-9)


def test_iterative_outlier_replacement_on_sample_data(spark, sample_dir, tmp_path):
    report = replace_outliers_until_stable(spark, sample_dir, tmp_path).collect()
    readings = read_readings_as_pandas(sample_dir)
    cleaned = spark.read.parquet(f"{tmp_path}/cleaned_panel").sort("row_id").toPandas()
    assert len(report) == 17 and list(cleaned.columns) == list(readings.columns)
    for row in report:
        assert_stabilised(
            row, readings[row.measure].to_numpy(), cleaned[row.measure].to_numpy()
        )


def test_imputed_values_can_be_replaced_in_later_iterations(spark):
    noise = np.random.default_rng(2).normal(size=200)
    columns = {
        "never_settles": np.append(noise[1:], 1e60),
        "both_sides": np.append(noise[4:], [1e9, -1e6, 1e3, np.nan]),
        "nearly_constant": np.append(np.full(199, 3.0), 1e12),
        "constant": np.full(200, 0.1),
    }
    df = create_small_table(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )
    cleaned_df, report_df = replace_outliers_iteratively(
        df.replace(np.nan, None), list(columns)
    )
    assert not report_df.first().converged
    for row in report_df.collect():
        assert_stabilised(
            row, columns[row.measure], cleaned_df.toPandas()[row.measure].to_numpy()
        )


def assert_best_fits(spark, data_dir: str) -> None:
    readings = (
        read_readings_as_pandas(data_dir)
        .dropna(subset=["well_id", "ts"])
        .query(f"{PRESSURE} > 0")
    )
    readings_by_well = {
        well_id: rows
        for well_id, rows in readings.groupby("well_id")
        if rows.ts.dt.date.nunique() >= 3
    }
    fits = fit_pressure_decline(spark, data_dir).collect()
    assert sorted(fit.well_id for fit in fits) == sorted(readings_by_well)
    for fit in fits:
        dates = readings_by_well[fit.well_id].ts.dt.normalize()
        pressure = readings_by_well[fit.well_id][PRESSURE].to_numpy()
        days = (dates - dates.min()).dt.days.to_numpy()
        decay = np.exp(-np.outer(np.linspace(0, 0.01, 20_001), days))
        candidate_curves = decay * (decay @ pressure / (decay**2).sum(axis=1))[:, None]
        expected_rmse = np.sqrt(
            np.mean((pressure - fit.p0 * np.exp(-fit.decline_rate * days)) ** 2)
        )
        assert (fit.n, fit.first_date) == (len(pressure), dates.min().date())
        assert fit.p0 > 0 and 0 <= fit.decline_rate <= 0.01
        assert (fit.rmse, fit.baseline_rmse) == pytest.approx(
            (expected_rmse, pressure.std()), abs=1e-8
        )
        assert (
            fit.rmse
            <= np.sqrt(((candidate_curves - pressure) ** 2).mean(axis=1)).min() + 1e-6
        )


def test_decline_fit_on_sample_and_edge_case_data(spark, sample_dir, awkward_dir):
    assert_best_fits(spark, sample_dir)
    assert_best_fits(spark, awkward_dir)


def test_decline_fit_on_boundary_cases(spark, tmp_path):
    histories = {
        "exact": {day: 5000 * np.exp(-0.00123 * day) for day in range(0, 700, 7)},
        "rising": {day: 3000.0 + day for day in range(50)},
        "too_steep": {day: 5000 * np.exp(-0.05 * day) for day in range(50)},
        "two_dips": {0: 9000.0, 300: 500.0, 400: 500.0, 5000: 3200.0, 5001: 3200.0},
        "stray_date": {-17_000: 6000.0} | {day: 4000.0 - day for day in range(40)},
        "too_short": {0: 10.0, 1: 9.0, 2: -1.0},
    }
    points = [
        (well_id, day, value)
        for well_id, history in histories.items()
        for day, value in history.items()
    ]
    rows = [
        {
            "row_id": index,
            "well_id": well_id,
            "ts": START + timedelta(days=day),
            PRESSURE: value,
        }
        for index, (well_id, day, value) in enumerate(points)
    ]
    assert_best_fits(spark, write_rows(tmp_path, "well_readings", rows))


def test_production_plan_adds_columns_to_monthly_decline_panel(spark, awkward_dir):
    plan_df = monthly_production_plan(spark, awkward_dir)
    curves_df = monthly_decline_panel(spark, awkward_dir)
    assert_same_rows(plan_df.select(*curves_df.columns), curves_df)
    first_month = plan_df.where("well_id = 'HOT' AND month_end = '2018-01-31'").first()
    assert (
        first_month.oil_rate_bopd,
        first_month.water_rate_bwpd,
        first_month.choke_size_percent,
    ) == (9000, 200, 10)
    assert (
        first_month.water_cut_percent,
        first_month.drawdown_psi,
        first_month.productivity_index,
    ) == (2.2, 1500, 6)


def test_random_holdout_samples_ten_percent_uniformly_regardless_of_file_layout(
    spark, tmp_path
):
    rows = [{"row_id": row_id} for row_id in range(-10_000, 30_000)]
    write_rows(tmp_path / "one_file", "well_readings", rows)
    for part in range(3):
        write_rows(tmp_path / "three_files", "well_readings", rows[::-1][part::3], part)
    split_df = random_holdout(spark, f"{tmp_path}/one_file")
    assert_same_rows(split_df, random_holdout(spark, f"{tmp_path}/three_files"))
    is_validation = split_df.sort("row_id").toPandas().subset == "validation"
    for sample in (
        is_validation,
        is_validation[::2],
        is_validation[::10],
        is_validation[:500],
        is_validation[-5000:],
    ):
        assert abs(sample.sum() - len(sample) / 10) <= 1 + 1.5 * len(sample) ** 0.5
