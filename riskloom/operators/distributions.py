"""Exact value distributions for many columns at once, and statistical distances between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from riskloom.functions.numbers import coalesce_zero
from riskloom.operators.lookup import union_by_name
from riskloom.operators.timeline import Slicing, with_running_sum
from riskloom.schema import create_summary_df
from riskloom.session import checkpoint_to_parquet

_VALUE_KEYS = ("feature_name", "number", "text")
_IS_NON_NULL = "number IS NOT NULL OR text IS NOT NULL"
_SIDES = ("baseline", "current")


def _values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features to long format, with numeric values in ``number`` (as doubles) and all others in ``text``."""

    def build_stack_args(name: str) -> str:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number_expr, text_expr = (
            (f"`{name}`", "NULL") if is_numeric else ("NULL", f"`{name}`")
        )
        return f"{name!r}, double({number_expr}), string({text_expr})"

    return df.selectExpr(
        f"stack({len(features)}, {', '.join(map(build_stack_args, features))}) AS ({', '.join(_VALUE_KEYS)})"
    )


def _aggregate_by_feature(
    features: Sequence[str], value_counts_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate value counts by feature, including features that have no rows."""
    names_df = create_summary_df(
        value_counts_df.sparkSession,
        [{_VALUE_KEYS[0]: name} for name in features],
        {_VALUE_KEYS[0]: "string"},
    )
    return (
        union_by_name([value_counts_df, names_df])
        .groupBy("feature_name")
        .agg(*agg_exprs)
    )


def _null_count_aggregates(
    count_col: str, non_null_alias: str, null_alias: str
) -> list[Column]:
    is_non_null = F.expr(_IS_NON_NULL)
    conditions = {non_null_alias: is_non_null, null_alias: ~is_non_null}
    return [
        coalesce_zero(F.sum(when(condition, col(count_col)))).alias(name)
        for name, condition in conditions.items()
    ]


def compute_completeness_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``filled_values``, ``null_values`` and ``distinct_values`` per ``feature_name`` in a single scan."""
    value_counts_df = _values(df, features).groupBy(*_VALUE_KEYS).count()
    distinct_count = count_if(F.expr(_IS_NON_NULL)).alias("distinct_values")
    return _aggregate_by_feature(
        features,
        value_counts_df,
        *_null_count_aggregates("count", "filled_values", "null_values"),
        distinct_count,
    )


def distances(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each side's non-null and null counts and the distribution ``distance``, per ``feature_name``.

    Numeric features use the Kolmogorov-Smirnov statistic (maximum CDF difference). All others use total variation
    distance (half the sum of absolute differences in relative frequency). The distance is null if either side has no
    non-null values. Values are pre-aggregated into counts, and high-cardinality features are sorted in range slices.
    """
    combined_df = union_by_name(
        _values(df, features).withColumn("side", lit(s))
        for s, df in zip(_SIDES, (baseline_df, current_df))
    )
    value_counts_df = combined_df.groupBy(*_VALUE_KEYS).agg(
        *(count_if(col("side") == side).alias(side) for side in _SIDES)
    )
    value_counts_df = checkpoint_to_parquet(value_counts_df, "tallies")
    agg_exprs = [
        expr
        for side in _SIDES
        for expr in _null_count_aggregates(side, f"{side}_values", f"{side}_nulls")
    ]
    totals_df = _aggregate_by_feature(features, value_counts_df, *agg_exprs)

    numeric_df = value_counts_df.where("number IS NOT NULL")
    slicing = Slicing.plan(numeric_df, ["feature_name"], ["number"])
    cumulative_df = with_running_sum(
        numeric_df, slicing, {f"{side}_so_far": side for side in _SIDES}
    )
    frequencies_df = union_by_name(
        [cumulative_df, value_counts_df.where("text IS NOT NULL")]
    )
    baseline_fraction, current_fraction = (
        try_divide(coalesce(f"{side}_so_far", side), f"{side}_values")
        for side in _SIDES
    )
    abs_diff = F.abs(baseline_fraction - current_fraction)
    total_variation = when(F.sum(abs_diff) > 2, 1.0).otherwise(F.sum(abs_diff) / 2)
    distances_df = (
        # Safe to broadcast: the totals have only one row per feature.
        frequencies_df.join(broadcast(totals_df), "feature_name")
        .groupBy("feature_name")
        .agg(
            when(count("number") > 0, F.max(abs_diff))
            .otherwise(total_variation)
            .alias("distance")
        )
    )
    return totals_df.join(distances_df, "feature_name", "left")
