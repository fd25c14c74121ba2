"""Request-time transforms: features computed after retrieval from stored features and request inputs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from riskloom.schema import (
    ColumnTypes,
    SchemaError,
    arrow_schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)

# Spark types used to return native Python values to the JVM, where they are cast like a column transform's outputs.
_STORAGE_TYPES = {
    "boolean": (bool, np.bool_),
    "bigint": (int, np.integer),
    "double": (float, np.floating),
    "string": str,
}
_STRING_TYPES = (str, bytes)


@dataclass(frozen=True)
class Transform:
    """A transform whose ``function`` adds its output columns to a DataFrame. It runs entirely in the JVM.

    ``feature_inputs`` are ``view:feature`` references. They are retrieved for the transform even if the
    service does not return them. ``meanings`` holds descriptions of the request inputs and the outputs.
    """

    function: Callable
    request_inputs: ColumnTypes
    feature_inputs: Sequence[str]
    outputs: ColumnTypes
    meanings: Mapping[str, str] = field(default_factory=dict)

    @property
    def inputs(self) -> list[str]:
        return [
            *self.request_inputs,
            *(name.rpartition(":")[2] for name in self.feature_inputs),
        ]

    def with_context(self, df: DataFrame, context: Mapping) -> DataFrame:
        """Add the request inputs from ``context`` as literal columns."""
        require_columns(context, self.request_inputs, "the request context")
        return df.withColumns(
            {
                name: lit(context[name]).cast(dtype)
                for name, dtype in self.request_inputs.items()
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the output columns, casting each value to its declared type by Spark's rules, independently of other rows.

        A missing input or output column is an error; null values are allowed.
        """
        require_columns(df.columns, self.inputs, "the transform's input")
        typed_df = conform_to_schema(
            df, self.request_inputs, "the request", keep=df.columns
        )
        return conform_to_schema(
            self._compute(typed_df),
            self.outputs,
            "the transform's output",
            keep=df.columns,
        )

    def _compute(self, df: DataFrame) -> DataFrame:
        return self.function(df)

    def _in_python(
        self, df: DataFrame, evaluate: Callable[[pa.StructArray], Mapping]
    ) -> DataFrame:
        """Run ``evaluate`` in an Arrow UDF, sending only the declared inputs to the Python workers."""
        output_schema = arrow_schema(self.outputs)
        storage_types = {
            name: _get_storage_types(dtype, output_schema.field(name).type)
            for name, dtype in self.outputs.items()
        }
        udf_columns = {
            f"{name} {index}": dtype
            for name in storage_types
            for index, dtype in enumerate(storage_types[name])
        }
        fields = list(arrow_schema(udf_columns))
        arrow_types = {
            dtype: arrow_field.type
            for dtype, arrow_field in zip(udf_columns.values(), fields)
        }

        @arrow_udf(to_ddl(udf_columns))
        def transform(inputs: pa.Array) -> pa.Array:
            outputs = evaluate(inputs)
            arrays = [
                array
                for name in storage_types
                for array in _split_by_storage_type(
                    outputs[name], storage_types[name], arrow_types
                )
            ]
            return pa.StructArray.from_arrays(arrays, fields=fields)

        def cast_output(name: str, kind: str) -> Column:
            return coalesce(
                *(
                    col("_outputs")[f"{name} {i}"].cast(kind)
                    for i in range(len(storage_types[name]))
                )
            )

        result_df = df.withColumn("_outputs", transform(struct(*self.inputs)))
        return result_df.withColumns(
            {name: cast_output(name, dtype) for name, dtype in self.outputs.items()}
        )


def _get_storage_types(kind: str, arrow_type: pa.DataType) -> list[str]:
    """Return the declared type, followed by the other storage types that Spark can cast to it."""
    if pa.types.is_nested(arrow_type):
        return [kind]
    if pa.types.is_temporal(arrow_type) or pa.types.is_binary(arrow_type):
        return [kind, "string"]
    return list(dict.fromkeys([kind, *_STORAGE_TYPES]))


def _split_by_storage_type(
    values: list | pd.Series,
    storage_types: Sequence[str],
    arrow_types: Mapping[str, pa.DataType],
) -> list[pa.Array]:
    """Split values into one Arrow array per storage type, by Python type, falling back to the declared type."""
    from_pandas = isinstance(values, pd.Series)
    declared_type = storage_types[0]

    def resolve_storage_type(python_type: type) -> str:
        matches = (
            dtype
            for dtype, classes in _STORAGE_TYPES.items()
            if dtype in storage_types and issubclass(python_type, classes)
        )
        return next(matches, declared_type)

    if from_pandas and values.dtype.kind in "biuf":
        values_by_type = {resolve_storage_type(values.dtype.type): values}
    else:
        if from_pandas:
            values = [
                None if is_null else value
                for value, is_null in zip(values.tolist(), values.isna())
            ]
        value_types = set(map(type, values)) - {type(None)}
        # Serialize decimals as strings to preserve precision, along with values such as dates that are to become strings.
        types_to_convert = {
            t
            for t in value_types
            if t is Decimal
            or resolve_storage_type(t) == "string"
            and t not in _STRING_TYPES
        }
        if types_to_convert:
            converter = int if pa.types.is_integer(arrow_types[declared_type]) else str
            values, value_types = [
                converter(v) if type(v) in types_to_convert else v for v in values
            ], value_types - types_to_convert | {converter}
        type_mapping = {
            python_type: resolve_storage_type(python_type)
            for python_type in value_types
        }
        values_by_type = {
            dtype: (
                values
                if len(type_mapping) == 1
                else [v if type_mapping.get(type(v)) == dtype else None for v in values]
            )
            for dtype in type_mapping.values()
        }
    return [
        (
            pa.array(
                values_by_type[dtype], from_pandas=from_pandas, type=arrow_types[dtype]
            )
            if dtype in values_by_type
            else pa.nulls(len(values), arrow_types[dtype])
        )
        for dtype in storage_types
    ]


class RecordTransform(Transform):
    """A transform whose ``function`` maps one dict to another. Nulls are passed as ``None``."""

    def _compute(self, df: DataFrame) -> DataFrame:
        function = self.function
        output_names = list(self.outputs)

        def evaluate(inputs: pa.StructArray) -> Mapping:
            results = [function(record) for record in inputs.to_pylist()]
            try:
                return {
                    name: [result[name] for result in results] for name in output_names
                }
            except KeyError as exc:
                raise SchemaError(
                    f"the transform's output lacks {exc.args[0]}"
                ) from None

        # A Python call per record costs far more than shuffling the record, so rebalance the partitions first.
        return self._in_python(df.hint("rebalance"), evaluate)


def _get_nullable_dtype(kind: pa.DataType) -> pd.api.extensions.ExtensionDtype | None:
    """Return a nullable pandas dtype for Arrow types whose default dtype changes when a batch contains nulls."""
    if pa.types.is_integer(kind):
        return pd.api.types.pandas_dtype(f"Int{kind.bit_width}")
    if pa.types.is_boolean(kind):
        return pd.BooleanDtype()
    return pd.ArrowDtype(kind) if pa.types.is_nested(kind) else None


class PandasTransform(Transform):
    """A transform whose ``function`` maps a pandas DataFrame to one of the same length.

    Integers, booleans and nested values use nullable dtypes, with ``pd.NA`` for null, so dtypes are consistent
    across batches. A null float is NaN.

    A result that preserves the input index is aligned on it, so the function may reorder rows. Any
    other result is aligned by position.
    """

    def _compute(self, df: DataFrame) -> DataFrame:
        function = self.function
        output_names = list(self.outputs)

        def evaluate(inputs: pa.StructArray) -> Mapping:
            batch = pa.RecordBatch.from_struct_array(inputs).to_pandas(
                types_mapper=_get_nullable_dtype
            )
            result = function(batch)
            require_columns(result.columns, output_names, "the transform's output")
            if len(result) != len(inputs):
                raise SchemaError(
                    f"the transform returned {len(result)} rows for {len(inputs)}"
                )
            if result.index.sort_values().equals(pd.RangeIndex(len(inputs))):
                result = result.sort_index()
            return {name: result[name] for name in output_names}

        return self._in_python(df, evaluate)
