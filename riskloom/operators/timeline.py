"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sorts all rows of a key in one task. Here, a key that is too large for one
task is range-partitioned into slices of roughly equal size. Each slice is its own window partition
and starts from the aggregate of the preceding slices. Split points follow the data distribution rather
than fixed time buckets, so a burst within an hour, or at a single timestamp, is also spread out. They only
affect load balancing: every row is processed, and the result is the same for any split points.
"""

import logging
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from riskloom.operators.lookup import lookup, union_by_name

log = logging.getLogger(__name__)

MIN_SLICE_ROWS_SETTING = "spark.riskloom.minSliceRows"
MIN_SLICE_ROWS = 25_000
LARGE_SLICE_ROWS = 500_000
MAX_SLICES = 200_000

# Point-in-time joins and trailing windows use the same sort columns so that they can share split points.
POSITION_COLUMNS = ("_at", "_step", "_spread")

# Slices are hash-partitioned, so each is kept well below a task's share. A key spanning only a few is not split.
_SLICES_PER_TASK = 8
_MIN_SPLIT_POINTS = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """Split points that divide the rows of hot keys into slices.

    ``cuts`` has a sorted list of split points for each hot key, or is ``None`` if there are no hot keys. It
    holds at most about ``MAX_SLICES`` split points regardless of input size, so it is safe to broadcast.
    ``slices`` is the number of slices that the whole input would fill.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None
    slices: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
        most: int = MAX_SLICES,
    ) -> "Slicing":
        """Choose split points from a bounded sample of positions, as a range partitioner does.

        Pass ``row_count`` if it is already known to skip counting. ``most`` caps the number of slices.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(
            max(_SLICES_PER_TASK * num_partitions, row_count // LARGE_SLICE_ROWS),
            row_count // min_slice_rows,
            most,
        )
        if num_slices <= _MIN_SPLIT_POINTS:
            return cls(keys, order_cols, None, max(num_slices, 1))

        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        stride = math.ceil(row_count * fraction / num_slices)
        split_points = (
            df.select(*keys, struct(*order_cols).alias("_position"))
            .sample(fraction=fraction, seed=0)
            .withColumn(
                "_place",
                row_number().over(Window.partitionBy(*keys).orderBy("_position")),
            )
            .where(col("_place") % stride == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_set("_position")).alias("_cuts"))
            .where(size("_cuts") >= _MIN_SPLIT_POINTS)
        )
        # Materialize the split points so that a retried task assigns its rows to the same slices.
        collected = split_points.toArrow()
        log.info(
            "%d values of %s are hot among %d rows",
            collected.num_rows,
            ", ".join(keys),
            row_count,
        )
        return cls(
            keys,
            order_cols,
            (
                spark.createDataFrame(collected, split_points.schema)
                if collected.num_rows
                else None
            ),
            num_slices,
        )

    @classmethod
    def plan_each(
        cls, timelines: Mapping[str, Sequence[DataFrame]]
    ) -> dict[str, "Slicing"]:
        """Plan one slicing per key column over its timelines, ordered by ``POSITION_COLUMNS``. Rows are counted in one job."""
        merged = {
            key: union_by_name(df.select(key, *POSITION_COLUMNS) for df in dfs)
            for key, dfs in timelines.items()
        }
        tagged_df = union_by_name(
            df.select(lit(key).alias("key")) for key, df in merged.items()
        )
        row_counts = dict(tagged_df.groupBy("key").count().collect())
        return {
            key: cls.plan(df, [key], POSITION_COLUMNS, row_counts.get(key, 0))
            for key, df in merged.items()
        }

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot keys, which are split into slices."""
        return lookup(
            df,
            broadcast(self.cuts.select(*self.keys)),
            self.keys,
            "left_semi",
            match_nulls=True,
        )

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows of keys that fit in one task."""
        return lookup(
            df,
            broadcast(self.cuts.select(*self.keys)),
            self.keys,
            "left_anti",
            match_nulls=True,
        )

    def numbered(self, df: DataFrame, slice_col: str = "_slice") -> DataFrame:
        """Add each row's slice index: the number of its key's split points at or before it, found by binary search."""
        df = lookup(df, broadcast(self.cuts), self.keys, match_nulls=True)
        df = df.withColumns({"_position": struct(*self.order), slice_col: lit(0)})
        for bit in reversed(range(self.slices.bit_length())):
            candidate = col(slice_col) + (1 << bit)
            should_advance = get("_cuts", candidate - 1) <= col("_position")
            df = df.withColumn(
                slice_col, when(should_advance, candidate).otherwise(col(slice_col))
            )
        return df.drop("_cuts", "_position")


def tiebreak_hash(df: DataFrame, outline: DataFrame) -> Column:
    """Return a hash that orders rows with equal timestamps, so that split points can fall between them.

    Only columns common to both DataFrames are hashed, so that split points planned on ``outline`` apply to ``df``.
    Floating-point columns are excluded, since a recomputed value may differ in its last digit.
    """
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if not re.search("float|double|map|variant", dtype)
    ]
    return F.hash(*(name for name in stable_cols if name in outline.columns))


def with_running_max(
    df: DataFrame,
    slicing: Slicing,
    columns: Mapping[str, str],
    inclusive: bool = True,
    contributors: DataFrame | None = None,
) -> DataFrame:
    """For each ``name: column`` pair, add the column's running maximum per key as ``name``.

    If only some rows have values, pass those as ``contributors`` to avoid scanning the rest twice.
    """
    return _with_running_aggregate(
        df,
        df if contributors is None else contributors,
        slicing,
        columns,
        inclusive,
        F.max,
        greatest,
    )


def with_running_sum(
    df: DataFrame, slicing: Slicing, columns: Mapping[str, str], inclusive: bool = True
) -> DataFrame:
    """For each ``name: column`` pair, add the column's running sum per key as ``name``."""
    return _with_running_aggregate(
        df, df, slicing, columns, inclusive, F.sum, _null_safe_add
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _with_running_aggregate(
    df: DataFrame,
    contributors: DataFrame,
    slicing: Slicing,
    columns: Mapping[str, str],
    inclusive: bool,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = slicing.keys

    def build_running_exprs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*slicing.order)
        window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return {name: agg_fn(column).over(window) for name, column in columns.items()}

    if slicing.cuts is None:
        return df.withColumns(build_running_exprs(*keys))

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_slices = slicing.cuts.select(
        *keys, explode(sequence(lit(0), size("_cuts"))).alias("_slice")
    )
    # One row per slice of a hot key, even without contributors, so this has the same size bound as the split points.
    prefix_aggregates = (
        union_by_name([slicing.numbered(slicing.hot(contributors)), all_slices])
        .groupBy(*keys, "_slice")
        .agg(*(agg_fn(column).alias(name) for name, column in columns.items()))
        .select(
            *keys,
            "_slice",
            *(
                agg_fn(name).over(preceding_window).alias(f"_carried{name}")
                for name in columns
            ),
        )
    )
    per_slice_df = slicing.numbered(df).withColumns(
        build_running_exprs(*keys, "_slice")
    )
    return (
        lookup(
            per_slice_df,
            broadcast(prefix_aggregates),
            [*keys, "_slice"],
            match_nulls=True,
        )
        .withColumns(
            {name: combine_fn(col(name), col(f"_carried{name}")) for name in columns}
        )
        .drop("_slice", *(f"_carried{name}" for name in columns))
    )
