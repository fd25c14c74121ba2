"""Exact summation of doubles, so that partial sums can be subtracted without loss of precision.

Every finite double is an integer multiple of 2 ** -1074. In base 2 ** 52, that integer has at most two nonzero
digits. The digits in each place are summed as exact integers, and only the final result is rounded.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, collect_set, expr, floor, lit, log2

from riskloom.functions.numbers import is_finite

_DIGIT_BITS = 52
_LEAST_EXPONENT = -1074
_TOP_PLACE = 40


def _place_value(place: int) -> float:
    return 2.0 ** (place * _DIGIT_BITS + _LEAST_EXPONENT)


def places_in_use(rows: DataFrame, value: str) -> list[int]:
    """Return the digit places, out of 41, used by a SQL expression of type double. Monetary amounts use three."""
    exponent = floor(log2(F.abs(expr(value))))
    exponents = rows.where(is_finite(expr(value))).agg(collect_set(exponent)).first()[0]
    # Pad the 53-bit significand by one bit on each side to allow for rounding error in log2.
    bit_positions = [
        exponent + offset
        for exponent in exponents
        for offset in (-_DIGIT_BITS - 1, -_DIGIT_BITS // 2, 1)
    ]
    return sorted(
        {
            max(position - _LEAST_EXPONENT, 0) // _DIGIT_BITS
            for position in bit_positions
        }
    )


def digit_sql(value: str, place: int) -> str:
    """Build the SQL for a double's signed digit at the given place. Infinity and NaN evaluate to 0."""
    remainder_sql = (
        value if place == _TOP_PLACE else f"{value} % {_place_value(place + 1)!r}D"
    )
    return f"CAST(bigint(if(abs({value}) < double('inf'), {remainder_sql} / {_place_value(place)!r}D, 0)) AS decimal(28,0))"


def from_digit_sums(digit_sums: Mapping[int, Column]) -> Column:
    """Reconstruct a double from per-place digit sums. Exact for a single value, otherwise accurate to 1 ULP.

    Each sum's overflow is carried to the next place, which makes every term exactly representable as a double.
    Terms are added from most to least significant, so any cancellation happens before rounding.
    """
    base = lit(1 << _DIGIT_BITS)
    addends_by_place = defaultdict(list)
    for place, total in digit_sums.items():
        if place == _TOP_PLACE:
            addends_by_place[place].append(total)
        else:
            addends_by_place[place].append(total % base)
            addends_by_place[place + 1].append(call_function("div", total, base))
    terms = [
        reduce(operator.add, addends_by_place[place]).cast("double")
        * _place_value(place)
        for place in sorted(addends_by_place, reverse=True)
    ]
    return reduce(operator.add, terms, lit(0.0))
