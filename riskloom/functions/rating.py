"""Premium calculation.

A premium is the base rate multiplied by five rating factors and adjusted for credit. ``price`` uses native
column expressions and backs the feature services. ``price_record`` and ``price_frame`` apply the same rate
tables as row-wise and pandas transforms, and serve as templates for rules that column expressions cannot express.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, nanvl

from riskloom.functions.bands import Bands
from riskloom.functions.evaluation import with_pushdown_barrier
from riskloom.functions.numbers import clamp, round_binary, round_binary_array

# Rate tables: annual base rate, defaults for missing inputs, and rating factors by band.
BASE_RATE = 800.0
INPUT_DEFAULTS = {
    "age": 35,
    "region_risk_zone": 3,
    "credit_score": 700,
    "vehicle_age": 3,
    "requested_coverage": 100000,
    "requested_deductible": 500,
}
AGE_FACTORS = Bands(
    (("<", 25, 1.4), ("<", 30, 1.1), ("<=", 65, 1.0), ("<=", 75, 1.2)), 1.5
)
ZONE_FACTORS = Bands(
    (
        ("==", 1, 0.85),
        ("==", 2, 0.95),
        ("==", 3, 1.0),
        ("==", 4, 1.15),
        ("==", 5, 1.35),
    ),
    1.0,
)
VEHICLE_AGE_FACTORS = Bands((("<=", 2, 1.15), ("<=", 5, 1.0), ("<=", 10, 0.9)), 0.85)
CREDIT_FACTORS = Bands(((">=", 800, 0.85), (">=", 700, 1.0), (">=", 600, 1.15)), 1.35)

FACTOR_COLUMNS = (
    "age_factor",
    "location_factor",
    "vehicle_age_factor",
    "coverage_factor",
    "deductible_credit",
)
BASE_PREMIUM_COLUMN = "estimated_base_premium"
MONTHLY_PREMIUM_COLUMN = "estimated_monthly_premium"
ANNUAL_PREMIUM_COLUMN = "estimated_annual_premium"
OUTPUT_TYPES = dict.fromkeys(
    (
        *FACTOR_COLUMNS,
        BASE_PREMIUM_COLUMN,
        MONTHLY_PREMIUM_COLUMN,
        ANNUAL_PREMIUM_COLUMN,
    ),
    "double",
)


def _compute_factors(inputs: Mapping, lookup_fn: Callable, clamp_fn: Callable) -> dict:
    """Compute the five rating factors, in multiplication order, from columns, arrays or scalars."""
    return {
        "age_factor": lookup_fn(AGE_FACTORS, inputs["age"]),
        "location_factor": lookup_fn(ZONE_FACTORS, inputs["region_risk_zone"]),
        "vehicle_age_factor": lookup_fn(VEHICLE_AGE_FACTORS, inputs["vehicle_age"]),
        "coverage_factor": clamp_fn(
            0.8 + inputs["requested_coverage"] / 500000 * 0.4, 0.8, 1.4
        ),
        "deductible_credit": clamp_fn(
            1.0 - inputs["requested_deductible"] / 5000, 0.7, 1.0
        ),
    }


def input_or_default(value: Column, name: str) -> Column:
    """Cast a rating input to double, replacing null or NaN with its default."""
    default = lit(float(INPUT_DEFAULTS[name]))
    return coalesce(nanvl(value.cast("double"), default), default)


def rating_inputs(rows: DataFrame) -> dict[str, Column]:
    """Return the six rating inputs with defaults applied. Columns may be missing; arrays use their first element."""
    dtypes = dict(rows.dtypes)

    def get_raw_input(name: str) -> Column:
        if name not in dtypes:
            return lit(None)
        return get(name, 0) if dtypes[name].startswith("array") else col(name)

    return {
        name: input_or_default(get_raw_input(name), name) for name in INPUT_DEFAULTS
    }


def price(rows: DataFrame) -> DataFrame:
    """Add the five rating factors and three premiums. Each premium is rounded to cents before the next is derived."""
    inputs = rating_inputs(rows)
    premiums = {
        BASE_PREMIUM_COLUMN: math.prod(map(col, FACTOR_COLUMNS), start=lit(BASE_RATE)),
        ANNUAL_PREMIUM_COLUMN: col(BASE_PREMIUM_COLUMN)
        * CREDIT_FACTORS.of(inputs["credit_score"]),
        MONTHLY_PREMIUM_COLUMN: col(ANNUAL_PREMIUM_COLUMN) / 12,
    }
    rows = rows.withColumns(_compute_factors(inputs, Bands.of, clamp))
    for name, amount in premiums.items():
        rows = rows.withColumn(name, with_pushdown_barrier(amount)).withColumn(
            name, round_binary(col(name))
        )
    return rows


def price_record(record: Mapping) -> dict[str, float]:
    """Price a single request given as a mapping."""
    inputs = INPUT_DEFAULTS | {
        name: record[name] for name in INPUT_DEFAULTS if not pd.isna(record.get(name))
    }
    quote = _compute_factors(
        inputs, Bands.of_value, lambda value, low, high: min(max(value, low), high)
    )
    quote[BASE_PREMIUM_COLUMN] = round(math.prod(quote.values(), start=BASE_RATE), 2)
    quote[ANNUAL_PREMIUM_COLUMN] = round(
        quote[BASE_PREMIUM_COLUMN] * CREDIT_FACTORS.of_value(inputs["credit_score"]), 2
    )
    quote[MONTHLY_PREMIUM_COLUMN] = round(quote[ANNUAL_PREMIUM_COLUMN] / 12, 2)
    return quote


def price_frame(requests: pd.DataFrame) -> pd.DataFrame:
    """Price a batch of requests given as a pandas DataFrame."""
    inputs = {
        name: requests[name].astype("float64").fillna(default).to_numpy()
        for name, default in INPUT_DEFAULTS.items()
    }
    quotes = _compute_factors(inputs, Bands.of_array, np.clip)
    quotes[BASE_PREMIUM_COLUMN] = round_binary_array(
        math.prod(quotes.values(), start=BASE_RATE)
    )
    quotes[ANNUAL_PREMIUM_COLUMN] = round_binary_array(
        quotes[BASE_PREMIUM_COLUMN] * CREDIT_FACTORS.of_array(inputs["credit_score"])
    )
    quotes[MONTHLY_PREMIUM_COLUMN] = round_binary_array(
        quotes[ANNUAL_PREMIUM_COLUMN] / 12
    )
    return pd.DataFrame(quotes, index=requests.index)
