"""Canonical entity keys: a prefix followed by a zero-padded number."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    when,
)

# Number of digits after each key prefix.
KEY_WIDTHS = {
    "CUST": 8,
    "POL": 8,
    "CLM": 10,
    "TXN": 12,
    "PROV": 6,
    "MERCH": 6,
    "ADJ": 4,
}


def entity_key(number: Column, prefix: str, width: int | None = None) -> Column:
    """Format a non-negative number as an entity key. Numbers longer than ``width`` are not truncated."""
    digits = ltrim(number.cast("string"), lit("0"))
    padded_length = greatest(length(digits), lit(width or KEY_WIDTHS[prefix]))
    return concat(lit(prefix), lpad(digits, padded_length, "0"))


def normalize_key(raw_key: Column, prefix: str, width: int | None = None) -> Column:
    """Normalize a raw key to canonical form, or return null unless it contains exactly one run of digits."""
    digits = regexp_extract(raw_key, r"\A[^0-9]*+([0-9]++)[^0-9]*+\z", 1)
    return when(digits != "", entity_key(digits, prefix, width))
