"""Tests for quantiles, summary statistics, sketches and correlations, checked against numpy and pandas."""

import numpy as np
import pandas as pd
import pytest
from wellpanel.operators.columns import nullify_non_finite
from wellpanel.operators.correlation import correlation_matrix, rank_by_abs_correlation
from wellpanel.operators.profiling import estimate_distinct_counts
from wellpanel.operators.quantiles import exact_quantiles
from wellpanel.operators.statistics import approx_describe

PROBABILITIES = {
    "lowest": 0.0,
    "third": 1 / 3,
    "median": 0.5,
    "upper": 0.75,
    "highest": 1.0,
}
REPORT_COLUMNS = ["n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value"]


@pytest.fixture(scope="module")
def hard_values() -> pd.DataFrame:
    """Distributions that a single histogram cannot resolve: near-equal values, many ties, and very wide ranges."""
    rng, size = np.random.default_rng(3), 3000
    return pd.DataFrame(
        {
            "key": rng.choice(
                ["big", "other", *map(str, range(60))],
                size,
                p=[0.6, 0.1, *[0.005] * 60],
            ),
            "crowded": 1e9 + rng.integers(0, 4000, size) * 2.0**-23,
            "tied": rng.choice([0.0, -0.0, 5.0, np.nan], size),
            "wide": rng.normal(size=size) * 10.0 ** rng.integers(-200, 200, size),
            "two_camps": np.where(np.arange(size) % 2, 1e-13, 1e13)
            * (1 + rng.random(size)),
            "empty": np.nan,
        }
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_quantiles_are_exact(spark, hard_values, as_if_large, by):
    columns = list(hard_values.columns[1:])
    df = nullify_non_finite(spark.createDataFrame(hard_values))
    actual = exact_quantiles(df, columns, PROBABILITIES, by).collect()
    assert len(actual) == 4 * (62 if by else 1)
    for row in actual:
        values = (hard_values[hard_values.key == row.key] if by else hard_values)[
            columns[row.slot]
        ].dropna()
        expected = np.quantile(values, list(PROBABILITIES.values()))
        np.testing.assert_allclose(
            [row[name] for name in PROBABILITIES], expected, rtol=1e-15
        )


def assert_summary_matches(row, values: pd.Series) -> None:
    actual = [np.nan if row[name] is None else row[name] for name in REPORT_COLUMNS]
    np.testing.assert_allclose(
        actual, values.describe(), rtol=1e-10, atol=1e-12 * values.abs().max()
    )
    assert (
        row.ci99_low
        <= row.ci95_low
        <= row.ci90_low
        <= row.mean
        <= row.ci90_high
        <= row.ci95_high
        <= row.ci99_high
    )
    if values.nunique() == 1:
        assert row.std == (0 if row.n > 1 else None)
        assert row.ci99_low == row.ci99_high == row.mean == values.max()


def assert_within_rank_error(row, values: pd.Series) -> None:
    assert (row.n, row.min_value, row.max_value) == (
        values.count(),
        values.min(),
        values.max(),
    )
    assert row.mean == pytest.approx(values.mean())
    for probability, estimate in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
        assert (values < estimate).sum() <= (probability + 0.001) * row.n + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * row.n - 1


def test_approx_quartiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    ids_df = spark.range(400_000, numPartitions=9)
    df = ids_df.selectExpr("nullif(id % 3, 2) AS key", "exp(randn(1) + id / 1e5) AS x")
    pdf = df.toPandas()
    report = approx_describe(df, ["x"], by="key").collect()
    assert {(row.overall, row.key) for row in report} == {
        (True, None),
        (False, 0),
        (False, 1),
    }
    for row in report:
        assert_within_rank_error(
            row, pdf.x if row.overall else pdf.x[pdf.key == row.key]
        )


def test_estimates_distinct_counts_for_high_cardinality_columns(spark):
    df = spark.range(500_000).selectExpr("id", "id DIV 2 AS half")
    half_stats, id_stats = sorted(estimate_distinct_counts(df, df.columns).collect())
    assert id_stats.maybe_unique and not half_stats.maybe_unique
    assert half_stats.distinct_estimate == pytest.approx(250_000, rel=0.05)


def test_correlation_is_numerically_stable(spark, as_if_large):
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    odd_rows = np.arange(400) % 2 == 1
    pdf = pd.DataFrame(
        {
            "tiny": (base + rng.normal(size=400)) * 1e-16,
            "far_when_paired": np.where(odd_rows, 1e7 + base, 0.0),
            "constant_when_paired": np.where(odd_rows, 0.1, base),
            "sparse": np.where(odd_rows, base + rng.normal(size=400), np.nan),
        }
    )
    for row in correlation_matrix(
        nullify_non_finite(spark.createDataFrame(pdf)), list(pdf.columns)
    ).collect():
        x, y = pdf[[row.feature_x, row.feature_y]].dropna().to_numpy().T
        is_constant = np.ptp(x) == 0 or np.ptp(y) == 0
        assert row.n == len(x)
        assert row.pearson_r == (
            None if is_constant else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        )


def test_rejects_unknown_target(spark):
    with pytest.raises(ValueError, match="steam"):
        rank_by_abs_correlation(
            correlation_matrix(spark.range(3), ["id"]), ["id"], ["steam"]
        )
