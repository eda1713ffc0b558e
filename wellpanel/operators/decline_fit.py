"""Least-squares fit of ``pressure = p0 * exp(-decline_rate * days)`` to each well's measurements.

The curve has one value per day, so fitting a day's readings is equivalent to fitting their mean weighted
by their count. Spark first aggregates to one row per well and day, which bounds each well's data by the
number of days regardless of its reporting frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellpanel.operators.columns import aggregate_sql
from wellpanel.schema import PRESSURE

MAX_DECLINE_RATE = 0.01
MIN_DAYS = 3

# The initial grid combines linear and logarithmic spacing to resolve both short and very long histories.
_INITIAL_RATE_GRID = np.union1d(
    np.linspace(0, MAX_DECLINE_RATE, 41), np.geomspace(1e-8, MAX_DECLINE_RATE, 48)
)
_REFINEMENT_STEPS = 10
_WELLS_PER_CHUNK = 32


def fit_decline(readings: DataFrame) -> DataFrame:
    """Return the best-fit curve, its RMSE and a constant baseline's RMSE per well with enough days of positive pressure."""
    measurements = readings.selectExpr(
        "well_id", "unix_date(date(ts)) AS day", f"{PRESSURE} AS pressure"
    ).dropna()
    daily_stats = aggregate_sql(
        measurements.filter("pressure > 0"),
        ["well_id", "day"],
        {
            "n": "count(*)",
            "mean": "avg(pressure)",
            "scatter": "var_pop(pressure) * count(*)",
        },
    )
    wells = aggregate_sql(
        daily_stats.repartition("well_id"),
        ["well_id"],
        {
            "n": "sum(n)",
            "first_date": "date_from_unix_date(min(day))",
            "scatter": "sum(scatter)",
            "days": "sort_array(collect_list(struct(day, n, mean)))",
        },
    )
    schema = (
        "well_id string, n bigint, first_date date, scatter double, fit array<double>"
    )
    fitted_df = wells.filter(f"size(days) >= {MIN_DAYS}").mapInArrow(
        _fit_well_batches, schema
    )
    return fitted_df.selectExpr(
        "well_id",
        "n",
        "first_date",
        "fit[0] AS p0",
        "fit[1] AS decline_rate",
        "sqrt((scatter + fit[2]) / n) AS rmse",
        "sqrt((scatter + fit[3]) / n) AS baseline_rmse",
    )


def _fit_well_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch.slice(offset, _WELLS_PER_CHUNK)
            for offset in range(0, len(batch), _WELLS_PER_CHUNK)
        ):
            days, counts, means = (
                field.to_numpy() for field in chunk["days"].flatten().flatten()
            )
            fits = _fit_decline_curves(
                chunk["days"].value_lengths().to_numpy(), days, counts, means
            )
            yield chunk.drop_columns("days").append_column(
                "fit", pa.array(fits.tolist(), pa.list_(pa.float64()))
            )


def _fit_decline_curves(
    lengths: np.ndarray, days: np.ndarray, counts: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Fit each well's daily means and return ``[p0, decline_rate, SSE, SSE of a constant baseline]`` per well.

    The daily arrays are concatenated across wells. The optimal ``p0`` for a given rate has a closed form, so only the
    rate is searched. An iteratively refined grid search is used because spikes can create multiple local minima.
    """
    well_indices = np.arange(len(lengths))
    offsets = np.cumsum(lengths) - lengths

    def weighted_sum_by_well(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * counts, offsets, axis=-1)

    def repeat_per_day(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, lengths, axis=-1)

    elapsed_days, rates = days - repeat_per_day(days[offsets]), np.tile(
        _INITIAL_RATE_GRID[:, None], len(well_indices)
    )
    for _ in range(_REFINEMENT_STEPS + 1):
        decay = np.exp(repeat_per_day(rates) * -elapsed_days)
        p0 = weighted_sum_by_well(decay * means) / weighted_sum_by_well(decay**2)
        sse = weighted_sum_by_well((means - repeat_per_day(p0) * decay) ** 2)
        best_index = sse.argmin(axis=0)
        best_fit = [
            candidates[best_index, well_indices] for candidates in (p0, rates, sse)
        ]
        rate_bounds = (
            rates[np.clip(best_index + step, 0, len(rates) - 1), well_indices]
            for step in (-1, 1)
        )
        rates = np.linspace(*rate_bounds, 17)
    baseline = weighted_sum_by_well(means) / weighted_sum_by_well(np.ones(len(means)))
    return np.column_stack(
        [*best_fit, weighted_sum_by_well((means - repeat_per_day(baseline)) ** 2)]
    )
