"""Tests for user-defined DataFrame, per-record and pandas transforms."""

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit

from riskloom.operators.transforms import PandasTransform, RecordTransform, Transform
from riskloom.schema import SchemaError
from tests.support import assert_rows_equal, create_df, settings, values

TRANSFORM_ARGS = (
    {"amount": "double"},
    ["customers:age"],
    {"doubled": "bigint", "age_known": "string"},
)


@pytest.fixture
def requests(spark):
    return create_df(
        spark,
        "id int, amount int, age int",
        [(n, n, None if n % 2 else 40) for n in range(20)],
    ).coalesce(2)


def test_all_transform_types_return_same_rows_and_cast_outputs(spark, requests):
    def transform_df(df):
        return df.withColumns(
            {"doubled": col("amount") * 2, "age_known": col("age").isNotNull()}
        )

    def transform_record(record):
        return {
            "doubled": record["amount"] * 2,
            "age_known": record["age"] is not None,
            "ignored": 1,
        }

    def transform_pandas(pdf):
        return pd.DataFrame(
            {"doubled": pdf.amount * 2, "age_known": pdf.age.notna()}
        ).iloc[::-1]

    expected = [(n, 2 * n, "false" if n % 2 else "true") for n in range(20)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        for transform_cls, func in (
            (Transform, transform_df),
            (RecordTransform, transform_record),
            (PandasTransform, transform_pandas),
        ):
            result = transform_cls(func, *TRANSFORM_ARGS).apply(requests)
            assert result.dtypes[3:] == [*TRANSFORM_ARGS[2].items()]
            assert values(result, "id", "doubled", "age_known") == expected


@pytest.mark.parametrize(
    ("kind", "returned"),
    [
        ("int", [1.5, -2.5]),
        ("int", [1.5, "7", True, None, Decimal("3.9"), 4]),
        (
            "string",
            [
                1.5,
                "none",
                2,
                False,
                None,
                1e20,
                Decimal("1.50"),
                date(2025, 7, 1),
                b"raw",
            ],
        ),
        ("decimal(5,1)", [1.25, 2, "3.45", Decimal("4.55")]),
        ("float", [0.1, 2**40 + 1]),
        ("boolean", [0, 2.5, "yes"]),
        ("date", ["2025-07-01", date(2025, 7, 2), None]),
        ("array<int>", [[1], None]),
        ("double", [None, None]),
    ],
)
def test_output_conversion_matches_spark_cast(spark, kind, returned):
    def transform_df(df):
        return df.withColumn(
            "out", array(*(lit(value).cast(kind) for value in returned))[col("id")]
        )

    def transform_pandas(pdf):
        return pd.DataFrame({"out": [returned[row_id] for row_id in pdf.id]})

    transform_args = ({"id": "int"}, [], {"out": kind})
    df = spark.range(0, len(returned), 1, 1)
    expected = Transform(transform_df, *transform_args).apply(df)
    assert_rows_equal(
        RecordTransform(
            lambda record: {"out": returned[record["id"]]}, *transform_args
        ).apply(df),
        expected,
    )
    assert_rows_equal(
        PandasTransform(transform_pandas, *transform_args).apply(df), expected
    )


def test_nulls_in_pandas_batch_do_not_affect_other_rows(spark):
    inputs = {
        "small": "int",
        "large": "bigint",
        "flag": "boolean",
        "listed": "array<bigint>",
    }
    outputs = {
        "spelt": "string",
        "same": "bigint",
        "negated": "boolean",
        "copied": "array<bigint>",
    }

    def transform_pandas(pdf):
        return pd.DataFrame(
            {
                "spelt": pdf.small,
                "same": pdf.large,
                "negated": ~pdf.flag,
                "copied": pdf.listed,
            }
        )

    large_int = 2**53 + 1
    input_rows = [(7, large_int, True, [large_int]), (None, None, None, [None])]
    expected_non_null = [("7", large_int, False, [large_int])]
    for rows, expected_rows in (
        (input_rows[:1], expected_non_null),
        ([*input_rows, (None,) * 4], [(None,) * 4, input_rows[1], *expected_non_null]),
    ):
        df = create_df(
            spark, ", ".join(f"{name} {dtype}" for name, dtype in inputs.items()), rows
        ).coalesce(1)
        assert (
            values(
                PandasTransform(transform_pandas, inputs, [], outputs).apply(df),
                *outputs,
            )
            == expected_rows
        )


@pytest.mark.parametrize("missing", ["amount", "age"])
def test_missing_input_column_raises(requests, missing):
    with pytest.raises(SchemaError, match=missing):
        RecordTransform(dict, *TRANSFORM_ARGS).apply(requests.drop(missing))


def test_missing_output_column_raises(requests):
    with pytest.raises(SchemaError, match="lacks doubled"):
        Transform(lambda df: df, *TRANSFORM_ARGS).apply(requests)
    for transform_cls in (RecordTransform, PandasTransform):
        with pytest.raises(PythonException, match="lacks doubled"):
            transform_cls(lambda x: x, *TRANSFORM_ARGS).apply(requests).collect()


def test_row_count_mismatch_raises(requests):
    first_row_transform = PandasTransform(
        lambda pdf: pdf.assign(doubled=1, age_known="x").head(1), *TRANSFORM_ARGS
    )
    with pytest.raises(PythonException, match="returned 1 rows"):
        first_row_transform.apply(requests).collect()
