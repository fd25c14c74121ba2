"""Boundary and edge-case tests for column functions."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskloom.functions import rating, tiers
from riskloom.functions.json_fields import (
    as_number,
    as_string,
    first_if_list,
    with_json_object,
)
from riskloom.functions.keys import KEY_WIDTHS, entity_key, normalize_key
from riskloom.functions.numbers import (
    clamp,
    round_binary,
    round_binary_array,
    rounded_quotient,
)
from riskloom.functions.times import (
    HOUR,
    floor_time,
    from_micros,
    parse_date,
    parse_event_time,
    to_micros,
)
from tests.support import at, create_df


def assert_maps(spark, data_type: str, column_fn, cases: dict) -> None:
    df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert (
        dict(zip(cases, df.select(column_fn(col("x"))).toArrow()[0].to_pylist()))
        == cases
    )


@pytest.mark.parametrize("places", [1, 2])
def test_round_binary_matches_python_round_near_midpoints(spark, places):
    near_midpoints = np.concatenate(
        [np.arange(-20_000, 20_000) * 0.005, np.arange(40_000) / 100 / 12]
    )
    rounded_df = spark.createDataFrame(pa.table({"x": near_midpoints})).select(
        round_binary(col("x"), places)
    )
    assert rounded_df.toArrow()[0].to_pylist() == [
        round(value, places) for value in near_midpoints.tolist()
    ]


@given(st.integers(-(10**9), 10**9), st.sampled_from([-math.inf, None, math.inf]))
def test_round_binary_array_matches_python_round(half_cents, direction):
    value = (
        half_cents / 200
        if direction is None
        else math.nextafter(half_cents / 200, direction)
    )
    assert round_binary_array(np.array([value]))[0] == round(value, 2)


def test_rounded_quotient_rounds_half_to_even(spark):
    cases = {1: Decimal("0.12"), 3: Decimal("0.38"), -1: Decimal("-0.12"), None: None}
    assert_maps(spark, "int", lambda x: rounded_quotient(x, lit(8)), cases)
    assert_maps(
        spark,
        "int",
        lambda x: rounded_quotient(lit(1), x),
        {0: None, 3: Decimal("0.33")},
    )


def test_clamp_preserves_null(spark):
    assert_maps(
        spark, "int", lambda x: clamp(x, 0, 10), {-1: 0, 5: 5, 11: 10, None: None}
    )


@pytest.mark.parametrize(
    "bands, cases",
    [
        (
            rating.AGE_FACTORS,
            {24: 1.4, 25: 1.1, 29: 1.1, 30: 1.0, 65: 1.0, 66: 1.2, 75: 1.2, 76: 1.5},
        ),
        (
            rating.ZONE_FACTORS,
            {0: 1.0, 1: 0.85, 2: 0.95, 3: 1.0, 4: 1.15, 5: 1.35, 6: 1.0},
        ),
        (
            rating.VEHICLE_AGE_FACTORS,
            {-1: 1.15, 2: 1.15, 3: 1.0, 5: 1.0, 6: 0.9, 10: 0.9, 11: 0.85},
        ),
        (
            rating.CREDIT_FACTORS,
            {599: 1.35, 600: 1.15, 699: 1.15, 700: 1.0, 799: 1.0, 800: 0.85},
        ),
        (
            tiers.CREDIT_TIERS,
            {
                579: "F",
                580: "D",
                669: "D",
                670: "C",
                739: "C",
                740: "B",
                799: "B",
                800: "A",
            },
        ),
        (tiers.RISK_SEGMENTS, {39.9: "low", 40: "medium", 69.9: "medium", 70: "high"}),
        (
            tiers.UNDERWRITING_TIERS,
            {29.9: "preferred", 30: "standard", 49.9: "standard"},
        ),
        (
            tiers.UNDERWRITING_TIERS,
            {50: "substandard", 69.9: "substandard", 70: "decline"},
        ),
    ],
)
def test_band_boundaries(spark, bands, cases):
    assert_maps(spark, "double", bands.of, {**cases, None: None})
    assert [bands.of_value(value) for value in cases] == [*cases.values()]
    assert bands.of_array(np.array([*cases])).tolist() == [*cases.values()]


def test_risk_from_credit(spark):
    cases = {0: 100, 300: 100, 700: Decimal("27.3"), 850: 0, 999: 0, None: None}
    assert_maps(spark, "int", tiers.risk_from_credit, cases)
    assert_maps(
        spark,
        "int",
        lambda x: tiers.risk_from_credit(x, lit(5.0)),
        {700: Decimal("32.3"), 310: 100},
    )


def test_premiums_match_hand_calculated_values(spark):
    cases = {
        (35, 3, 720, 5, 250000, 1000): (640.00, 640.00, 53.33),
        (None, None, None, None, math.nan, None): (633.60, 633.60, 52.80),
        (24, 5, 599, 2, math.inf, 0): (2434.32, 3286.33, 273.86),
        (76, 1, 800, 11, -5, 2000): (485.52, 412.69, 34.39),
        (25, 4, 600, 10, 500000, 250): (1038.31, 1194.06, 99.50),
        (75, 2, 699, 3, 250000, 500): (820.80, 943.92, 78.66),
    }
    premium_cols = (
        rating.BASE_PREMIUM_COLUMN,
        rating.ANNUAL_PREMIUM_COLUMN,
        rating.MONTHLY_PREMIUM_COLUMN,
    )
    requests_df = create_df(
        spark, ", ".join(f"{name} double" for name in rating.INPUT_DEFAULTS), [*cases]
    )
    assert [
        tuple(row) for row in rating.price(requests_df).select(*premium_cols).collect()
    ] == [*cases.values()]
    priced_pdf = rating.price_frame(requests_df.toArrow().to_pandas())
    assert [*priced_pdf[[*premium_cols]].itertuples(index=False)] == [*cases.values()]
    for inputs, expected in cases.items():
        assert (
            tuple(
                map(
                    rating.price_record(dict(zip(rating.INPUT_DEFAULTS, inputs))).get,
                    premium_cols,
                )
            )
            == expected
        )


def test_rating_uses_first_array_element_and_defaults_missing_columns(spark):
    requests_df = create_df(
        spark, "age array<int>", [([20, 50],), ([],), ([None],), (None,)]
    )
    assert [row.age_factor for row in rating.price(requests_df).collect()] == [
        1.4,
        1.0,
        1.0,
        1.0,
    ]


def test_normalize_key(spark):
    cases = {
        " cust77\n": "CUST00000077",
        "CUST00000077": "CUST00000077",
        "0000000000012": "CUST00000012",
        "0": "CUST00000000",
        "123456789012345678901234": "CUST123456789012345678901234",
        "7-7": None,
        "٧٧": None,
        "": None,
        None: None,
    }
    assert_maps(spark, "string", lambda x: normalize_key(x, "CUST"), cases)


def test_entity_key_format_for_each_prefix(spark):
    keys = (
        spark.range(42, 43)
        .select(*(entity_key(col("id"), prefix) for prefix in KEY_WIDTHS))
        .first()
    )
    assert (
        " ".join(keys)
        == "CUST00000042 POL00000042 CLM0000000042 TXN000000000042 PROV000042 MERCH000042 ADJ0042"
    )


def test_parse_event_time(spark):
    valid_cases = {
        "2025-03-09T02:30:00": at("2025-03-09 02:30"),
        "2025-06-30 23:59:59.000001Z": at("2025-06-30 23:59:59.000001"),
        "2025-07-01T01:00:00.5+02:00": at("2025-06-30 23:00:00.5"),
        "2025-06-30T23:00:00-03:30": at("2025-07-01 02:30"),
        "2025-06-30T23:00:00-00:30": at("2025-06-30 23:30"),
        "2025-06-30T23:59:00+23:59": at("2025-06-30 00:00"),
    }
    invalid_inputs = [
        "2025-02-30T00:00:00",
        "2025-06-30T24:00:00",
        "2025-06-30T10:00",
        "2025-06-30T10:00:00+24:00",
        "2025-06-30T10:00:00.1234567",
        "2025-06-30T10:00:00\n",
        " 2025-06-30T10:00:00",
        "2025-06-30",
        None,
    ]
    assert_maps(
        spark, "string", parse_event_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_date(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "02/29/2024",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(
        spark,
        "string",
        parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        at("2025-03-09 02:30:00.000001"),
        at("2025-11-02 01:30"),
        at("1969-12-31 23:59:59.999999"),
    ]
    incremented = {ts: ts + timedelta(microseconds=1) for ts in timestamps}
    assert_maps(
        spark, "timestamp_ntz", lambda x: from_micros(to_micros(x) + 1), incremented
    )
    floored = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert_maps(spark, "timestamp_ntz", lambda x: floor_time(x, HOUR), floored)


def test_json_parsing_requires_a_single_well_formed_object(spark):
    # The malformed payloads are synthetic.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    non_objects = ['[{"a": 1}]', '{"a": 1}, "seal": 0}', "null", '"a"', "", None]
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"b": {"c": [1]}}',
        '{"a": 1, "a": 2}',
        '{"damage": "none", "seal": 3}',
    ]
    df = create_df(
        spark, "text string", [(text,) for text in malformed + non_objects + valid]
    )
    parsed_df = with_json_object(df, "body", col("text"), ["a"])
    assert [
        row.text for row in parsed_df.where("body IS NOT NULL").select("text").collect()
    ] == valid


def test_json_fields_are_not_type_coerced(spark):
    cases = {
        '{"a": 0.05}': (0.05, None),
        '{"a": -3}': (-3.0, None),
        '{"a": 1e3}': (1000.0, None),
        '{"a": "12"}': (None, "12"),
        '{"a": " \\u00e9\\n"}': (None, " é\n"),
        '{"a": [7, "x"]}': (7.0, None),
        '{"a": [[7]]}': (None, None),
        '{"a": []}': (None, None),
        '{"a": "[7]"}': (None, "[7]"),
        '{"a": true}': (None, None),
        '{"a": {"b": 1}}': (None, None),
        '{"A": 1}': (None, None),
    }
    parsed_df = with_json_object(
        create_df(spark, "text string", [(text,) for text in cases]),
        "body",
        col("text"),
        ["a"],
    )
    value = first_if_list(col("body.a"))
    assert {
        row[0]: row[1:]
        for row in parsed_df.select(
            "text", as_number(value), as_string(value)
        ).collect()
    } == cases
