"""Numeric expressions that follow the library's conventions: null is the only missing value, and ties round to even."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round as numpy does: scale by a power of ten in double precision, round half to even, and scale back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale if decimals else F.rint(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic, so the result identifies a histogram bucket of fixed relative width
    without a prior pass to compute the range of the data.
    """
    headroom = 2.0 ** (54 - bits)
    scaled = value / headroom
    product = scaled * (2.0 ** (53 - bits) + 1)
    return (product - (product - scaled)) * headroom
