"""Numeric helpers for monetary calculations where edge cases matter: rounding, clamping and means."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

_SPLITTER = float(2**27 + 1)


def _product_error(value, scale: float):
    """Return the exact floating-point rounding error of ``value * scale`` (Dekker, 1971)."""
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    return (high * scale - value * scale) + (value - high) * scale


def round_binary(value: Column, places: int = 2) -> Column:
    """Round a double half to even based on its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and round 2.675 to 2.68,
    although that double is slightly less than 2.675. Here, an apparent tie after scaling is broken
    in the direction of the exact product.
    """
    scale = 10.0**places
    scaled = value * scale
    tie_adjusted = scaled + signum(_product_error(value, scale)) * 0.25
    return (
        rint(when(F.abs(scaled - rint(scaled)) == 0.5, tie_adjusted).otherwise(scaled))
        / scale
    )


def round_binary_array(values: np.ndarray, places: int = 2) -> np.ndarray:
    """Round a NumPy array the same way as ``round_binary``, for use in vectorized transforms."""
    scale = 10.0**places
    scaled = values * scale
    tie_adjusted = scaled + np.sign(_product_error(values, scale)) * 0.25
    return (
        np.rint(np.where(np.abs(scaled - np.rint(scaled)) == 0.5, tie_adjusted, scaled))
        / scale
    )


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide as decimals and round half to even to two places. Return null if the divisor is 0."""
    return bround(
        try_divide(dividend.cast("decimal(25,7)"), divisor.cast("decimal(19,0)")), 2
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def unrounded_mean(value: Column | str) -> Column:
    """Compute the mean of a decimal column as a double. ``avg`` would round it to the input scale plus four."""
    return try_divide(F.sum(value).cast("double"), count(value))
