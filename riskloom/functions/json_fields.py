"""Strict parsing of JSON objects whose fields may be missing, null or of the wrong type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    when,
    xxhash64,
)

from riskloom.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_json_object(
    df: DataFrame, output_col: str, json_text: Column, fields: Iterable[str]
) -> DataFrame:
    """Add a struct column with one variant per field, or null unless the text is exactly one valid JSON object.

    A missing field becomes a SQL null and a JSON null becomes a variant null. Spark's parser ignores anything
    after the first value, so the text is wrapped in an envelope with its checksum appended as the ``seal`` field.
    The parser only reaches the checksum if the text has no trailing content.
    """
    checksum = xxhash64(json_text)
    envelope = concat(
        lit('{"body":'), json_text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    body_schema = ", ".join(f"`{field}`: variant" for field in fields)
    parsed = from_json(
        envelope,
        f"body struct<{body_schema}>, seal bigint, damage string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = col(output_col)["damage"].isNull() & (
        col(output_col)["seal"] == checksum
    )
    return df.withColumn(output_col, with_pushdown_barrier(parsed)).withColumn(
        output_col, when(is_valid, col(output_col)["body"])
    )


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_null_or_missing(value: Column) -> Column:
    """Check whether a variant is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(is_number(value), value.try_cast("double"))


def first_if_list(value: Column) -> Column:
    """Return the first element of a JSON array, or SQL null if it is empty. Other values pass through unchanged."""
    elements = value.try_cast("array<variant>")
    return when(elements.isNull(), value).otherwise(get(elements, 0))
