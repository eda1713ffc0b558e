"""Tests for column expressions against hand-computed or published reference values."""

import math
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from wellpanel.functions.names import folder_name
from wellpanel.functions.numeric import clip, round_to_significant_bits, round_half_even
from wellpanel.functions.ordering import sort_key
from wellpanel.functions.units import METRIC_DAILY, SI_BASE, header_conversion
from wellpanel.sources.tables import create_small_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_func, values, data_type):
        df = create_small_table(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_func(F.col("value"))).collect()]

    return evaluate_expression


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_even_matches_numpy(evaluate, decimals):
    values = [0.5, 1.5, 2.5, -2.5, 0.25, 0.35, 2.675, 1.005, 12.05]
    rounded = evaluate(lambda value: round_half_even(value, decimals), values, "double")
    assert rounded == list(np.round(values, decimals))


def test_clip_preserves_nulls(evaluate):
    assert evaluate(
        lambda value: clip(value, 10.0, 64.0), [3.0, 20.0, 99.0, None], "double"
    ) == [10, 20, 64, None]


@pytest.mark.parametrize("bits", [10, 22, 34])
def test_round_to_significant_bits_is_monotonic_and_within_tolerance(evaluate, bits):
    rng = np.random.default_rng(0)
    values = np.sort(
        [
            *rng.normal(size=300) * 10.0 ** rng.integers(-280, 307, 300),
            *1 + rng.random(300) / 99,
        ]
    )
    rounded = np.array(
        evaluate(lambda value: round_to_significant_bits(value, bits), values, "double")
    )
    assert (np.diff(rounded) >= 0).all()
    np.testing.assert_allclose(rounded, values, rtol=2.0**-bits)
    assert (np.frexp(rounded)[0] * 2**bits % 1 == 0).all()


def test_sort_key_matches_multi_column_sort_order(spark):
    texts = [None, "", "a", "a\0", "a ", "ab", "B", "～", "😀"]
    times_around_dst_gap = [
        datetime(2018, 3, 11, hour, 30 - hour) for hour in (1, 2, 3)
    ]
    times = [
        None,
        datetime.min,
        datetime.max,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
    ]
    rows = list(
        product(
            texts,
            times + times_around_dst_gap,
            [None, -(2**63), -1, 0, 15, 16, 2**63 - 1],
        )
    )
    df = create_small_table(spark, rows, "text string, time timestamp_ntz, id bigint")
    assert (
        df.sort(F.expr(sort_key(df.dtypes))).toArrow()
        == df.sort(*map(F.asc_nulls_last, df)).toArrow()
    )
    with pytest.raises(ValueError, match="Cannot order by rate"):
        sort_key([("rate", "double")])


def test_header_conversion_applies_first_matching_unit_rule(evaluate):
    headers = [
        "gradient (psi) per (ft)",
        "from (ft) to (ft)",
        "rate (bopd)",
        "pump (BPD)",
        None,
    ]
    si_headers = evaluate(
        lambda header: header_conversion(header, METRIC_DAILY)["si_header"],
        headers,
        "string",
    )
    assert si_headers == ["gradient (psi) per (m)", "from (m) to (m)", None, None, None]
    assert evaluate(
        lambda header: header_conversion(header, SI_BASE), ["t (°C)"], "string"
    ) == [("t (K)", 1.0, 273.15)]


def test_folder_names_are_short_safe_and_distinct(evaluate):
    names = evaluate(folder_name, ["a", "A", "a ", "a/", "", "..", "É" * 500], "string")
    assert len({name.lower() for name in names}) == 7
    assert all(
        name.isascii() and len(name) < 60 and not set(name) & set("/. ")
        for name in names
    )
