"""Column expression helpers and utilities for adding columns to a DataFrame with an arbitrary schema."""

import json
import string
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode_outer,
    from_json,
    lit,
    pmod,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.arrays import bounded_slices
from riskloom.operators.versions import first_rows

SLICE_SIZE = 2 << 20


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def typed_lit(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or mapping to a single literal of the given data type."""
    return from_json(lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is wrapped in a generator as an optimization barrier. Otherwise, predicate pushdown would
    inline and re-evaluate the expression in every downstream filter on one of its fields.
    """
    struct_col = unique_column_name(rows, "_record")
    exploded_df = rows.select("*", explode_outer(array(struct_expr)).alias(struct_col))
    return (
        exploded_df.drop(*exploded_df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def with_arrow_columns(
    rows: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Mapping],
    output_schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to Arrow arrays of ``input_cols`` and add the columns declared in the ``output_schema`` DDL string.

    ``func`` returns a mapping of column name to values. It receives slices of whole rows totaling about
    ``slice_size`` bytes or elements of the first input, which bounds worker memory to that size plus the
    largest row. Other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Mapping) -> pa.StructArray:
        # Python workers are reused, so Arrow would otherwise retain the memory allocated for the largest slice.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        slices = bounded_slices(
            length_func(columns[0]).fill_null(0).to_numpy(), slice_size
        )
        chunks = [
            to_struct_array(func(*(column[row_slice] for column in columns)))
            for row_slice in slices
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return with_struct_fields(rows, arrow_udf(apply_in_slices, schema)(*input_cols))


def attach(
    rows: DataFrame, key: Column, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table that is unique by ``on``, adding its other columns to the rows whose ``key`` matches.

    Join keys are wrapped in a struct. This makes the join null-safe and has both sides read directly from a
    shuffle, which AQE requires to split skewed partitions. Small tables are broadcast automatically based on size.
    """
    left_key = unique_column_name(rows, "_row_key")
    right_key = unique_column_name(rows, "_table_key")
    lookup_cols = [name for name in table.columns if name != on]
    left_df = rows.withColumn(left_key, key).drop(*lookup_cols)
    right_df = table.withColumnRenamed(on, right_key)
    join_condition = struct(col(left_key).alias("key")) == struct(
        col(right_key).alias("key")
    )
    return left_df.join(right_df, join_condition, how).drop(left_key, right_key)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``, for limits that Spark does not push below the shuffle.

    Rows are first ranked within salted keys, using a hash of ``spread_by`` modulo the number of shuffle partitions.
    """
    salt_col = unique_column_name(rows, "_heat")
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(salt_col, pmod(xxhash64(spread_by), lit(num_salts)))
    return first_rows(
        first_rows(salted_df, [*keys, salt_col], order_by, n, "rank").drop(salt_col),
        keys,
        order_by,
        n,
        "rank",
    )
