"""Exact order statistics per group, without sorting the groups."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    signum,
    when,
)

from riskloom.operators.lookup import lookup

RankFunction = Callable[[Column], Column]
"""Maps a group's value count to the zero-based index of the value to select."""

# A double has 52 mantissa bits per octave (power of two). Bins resolve 10 of them and their cells another 21.
_BINS_PER_OCTAVE = 1 << 10
_CELLS_PER_OCTAVE = 1 << 31
_BELOW_LEAST_EXPONENT = -1075


def percentile_rank(percent: int) -> RankFunction:
    """Return a rank function for index ``floor(n * percent / 100)``; the 99th percentile of 1 to 100 is 100."""
    return lambda n: least(call_function("div", n * percent, lit(100)), n - 1)


def lower_middle_rank(n: Column) -> Column:
    """Return the index of the median, taking the lower middle value when ``n`` is even."""
    return call_function("div", n - 1, lit(2))


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return the exact value at each named rank, with one row per group that has non-null values.

    Values must be finite. Null values are ignored, but null is a valid grouping key.

    Equal values are first combined map-side. A histogram with bins 0.07% wide then locates the bin containing each
    rank, a finer histogram locates the cell within that bin, and only the distinct values in those cells are sorted.
    There are about four million bins, two million cells per bin and as many doubles per cell, so window
    partitions stay bounded however tightly the values cluster. The input is scanned once.
    """
    octave = log2(F.abs(value_col)) - _BELOW_LEAST_EXPONENT
    cell = coalesce(floor(signum(value_col) * octave * _CELLS_PER_OCTAVE), lit(0))
    # Map nulls to a zero that adds nothing to the count, so no filter makes the plans that reuse these counts diverge.
    value_counts = (
        df.groupBy(*group_cols, coalesce(value_col, lit(0)).alias(value_col))
        .agg(count(value_col).alias("_count"))
        .withColumn("_bin", floor(cell / (_CELLS_PER_OCTAVE // _BINS_PER_OCTAVE)))
    )
    target_indexes = {name: rank_fn(col("_size")) for name, rank_fn in ranks.items()}
    start_index = col("_start")
    end_index = expr("_start + _count - 1")
    contains_rank = {
        name: index.between(start_index, end_index)
        for name, index in target_indexes.items()
    }

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_count").over(running_window) - col("_count")

    def join_target_ranges(ranges: DataFrame) -> DataFrame:
        """Join value counts to the ranges in their bin that contain a rank. Always joining by bin reuses one shuffle."""
        target_ranges = ranges.where(reduce(operator.or_, contains_rank.values())).drop(
            "_count"
        )
        return lookup(
            value_counts,
            target_ranges,
            [*group_cols, "_bin"],
            "inner",
            match_nulls=True,
        )

    bin_window = Window.partitionBy(*group_cols).orderBy("_bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = (
        value_counts.groupBy(*group_cols, "_bin")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_start": count_preceding("_bin", *group_cols),
                "_size": F.sum("_count").over(group_window),
            }
        )
    )
    cells = (
        join_target_ranges(bins)
        .groupBy(*group_cols, "_bin", cell.alias("_cell"), "_start", "_size")
        .agg(
            F.sum("_count").alias("_count"),
            F.min(value_col).alias("_least"),
            F.max(value_col).alias("_greatest"),
        )
        .withColumn(
            "_start", start_index + count_preceding("_cell", *group_cols, "_bin")
        )
    )
    candidates = join_target_ranges(cells).where(
        col(value_col).between(col("_least"), col("_greatest"))
    )
    return (
        (candidates.repartition(*group_cols) if group_cols else candidates)
        .withColumn(
            "_start", start_index + count_preceding(value_col, *group_cols, "_cell")
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(when(condition, col(value_col))).alias(name)
                for name, condition in contains_rank.items()
            )
        )
    )
