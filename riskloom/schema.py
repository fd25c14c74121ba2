"""Schema validation and conversion helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


class SchemaError(ValueError):
    """Raised when data does not match its declared columns, types or not-null constraints."""


def to_ddl(columns: ColumnTypes) -> str:
    """Convert column types to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def arrow_schema(columns: ColumnTypes) -> pa.Schema:
    """Convert column types to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``SchemaError`` if any required column is missing."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{dataset_name} lacks {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, columns: ColumnTypes, dataset_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the declared columns, casting the latter to their declared types."""
    actual_types = dict(df.dtypes)
    names = list(dict.fromkeys([*keep, *columns]))
    require_columns(actual_types, names, dataset_name)
    target_types = [(name, columns.get(name, actual_types[name])) for name in names]
    if target_types == df.dtypes:
        return df
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if dtype == actual_types[name]
                else f"CAST(`{name}` AS {dtype}) AS `{name}`"
            )
            for name, dtype in target_types
        )
    )


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Add column comments to the schema metadata. They are preserved in Parquet and shown by ``DESCRIBE``."""

    def add_comment(field: StructField) -> StructField:
        comment_metadata = (
            {"comment": comments[field.name]} if field.name in comments else {}
        )
        return StructField(
            field.name,
            field.dataType,
            field.nullable,
            field.metadata | comment_metadata,
        )

    return df.to(StructType([*map(add_comment, df.schema)]))


def create_summary_df(
    spark: SparkSession, records: Sequence[Mapping], columns: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from a small list of precomputed summary records. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema(columns)), to_ddl(columns)
    )
