"""2D dominance sums: sums over the rows that precede a row in two orderings, such as event time and arrival time."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions.numbers import coalesce_zero
from riskloom.operators.lookup import lookup
from riskloom.operators.timeline import MAX_SLICES, Slicing
from riskloom.session import checkpoint_to_parquet

_COARSENING_FACTOR = 8


def with_dominated_sum(
    rows: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
    second: Sequence[str],
    weight: str,
    name: str,
    most_slices: int = MAX_SLICES,
) -> DataFrame:
    """Add the sum of ``weight`` over rows with the same key that are strictly smaller in both orderings.

    Ordering columns must be non-null integers and weights must be non-negative. A window frame supports only
    one ordering and a self-join is quadratic per key, so each task uses an O(n log n) algorithm instead.

    Hot keys are range-partitioned along both orderings into a grid. A row's dominance sum then has three parts
    that each fit in a task: rows in the same grid column, rows in earlier columns of the same grid row, and
    the totals of cells that are earlier on both axes. The last part is itself a dominance sum over the cells,
    computed recursively on a coarser grid if there are too many cells for one task.
    """
    # Break ties in each ordering by the reverse of the other, so tied rows never count toward each other's sums.
    reversed_cols = {
        f"_reverse_{column}": bitwise_not(column) for column in (*first, *second)
    }
    with_reversed_df = rows.withColumns(reversed_cols)
    row_slicing = Slicing.plan(
        with_reversed_df,
        keys,
        [*first, *(f"_reverse_{column}" for column in second)],
        most=most_slices,
    )
    if row_slicing.cuts is None:
        return _dominated_sum_within_groups(
            rows, keys, first, second, weight, name, row_slicing.slices
        )

    hot_df = row_slicing.numbered(row_slicing.hot(with_reversed_df), "_line")
    column_slicing = Slicing.plan(
        hot_df,
        keys,
        [*second, *(f"_reverse_{column}" for column in first)],
        most=row_slicing.slices,
    )
    hot_df = (
        hot_df.withColumn("_column", lit(0))
        if column_slicing.cuts is None
        else column_slicing.numbered(hot_df, "_column")
    )
    hot_df = hot_df.drop(*reversed_cols)

    cells_df = checkpoint_to_parquet(
        hot_df.groupBy(*keys, "_line", "_column")
        .sum(weight)
        .toDF(*keys, "_x", "_y", weight),
        "cells",
    )
    cells_df = with_dominated_sum(
        cells_df,
        keys,
        ["_x"],
        ["_y"],
        weight,
        "_earlier",
        row_slicing.slices // _COARSENING_FACTOR,
    )
    cells_df = cells_df.select(*keys, "_x", "_y", "_earlier").toDF(
        *keys, "_line", "_column", "_in_cells"
    )
    hot_df = _dominated_sum_within_groups(
        hot_df,
        [*keys, "_column"],
        first,
        second,
        weight,
        "_in_column",
        row_slicing.slices,
    )
    hot_df = _dominated_sum_within_groups(
        hot_df,
        [*keys, "_line"],
        first,
        ["_column"],
        weight,
        "_in_line",
        row_slicing.slices,
    )
    hot_df = lookup(
        hot_df, cells_df, [*keys, "_line", "_column"], match_nulls=True
    ).select(
        *rows.columns,
        (col("_in_column") + col("_in_line") + coalesce_zero("_in_cells")).alias(name),
    )
    return _dominated_sum_within_groups(
        row_slicing.ordinary(rows),
        keys,
        first,
        second,
        weight,
        name,
        row_slicing.slices,
    ).unionByName(hot_df)


def _dominated_sum_within_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    first: Sequence[str],
    second: Sequence[str],
    weight: str,
    name: str,
    num_slices: int,
) -> DataFrame:
    """Compute dominance sums within groups of bounded size, batching many groups into each vectorized call."""

    def add_sums(table: pa.Table) -> pa.Table:
        # Groups are sorted descending but ranked ascending, so no group contributes to another's sums.
        sort_keys = [(c, "descending") for c in group_cols] + [
            (c, "ascending") for c in first
        ]
        table = table.sort_by(
            sort_keys + [(c, "descending") for c in second], null_placement="at_start"
        )
        sums = _sum_preceding_lower_ranks(
            _dense_ranks(table, [*group_cols, *second]), table[weight].to_numpy()
        )
        return table.append_column(name, pa.array(sums))

    schema = StructType([*rows.schema.fields, StructField(name, LongType())])
    hash_bucket = pmod(xxhash64(*group_cols), lit(4 * num_slices))
    return rows.groupBy(hash_bucket).applyInArrow(add_sums, schema)


def _dense_ranks(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    ranks = np.zeros(table.num_rows, dtype=np.int64)
    for column in columns:
        column_ranks = (
            pc.rank(table[column].combine_chunks(), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        ranks = np.unique(
            ranks * (table.num_rows + 1) + column_ranks, return_inverse=True
        )[1]
    return ranks


def _sum_preceding_lower_ranks(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position, return the total weight of earlier positions with a lower rank.

    Two ranks are compared at their most significant differing bit. Stably partitioning the positions one bit
    at a time keeps those that share all higher bits contiguous and in their original order.
    """
    sums = np.zeros(len(ranks), dtype=np.int64)
    order = np.arange(len(ranks))
    for bit in reversed(range(int(ranks.max()).bit_length())):
        leading_bits = ranks[order] >> bit
        is_bit_set = (leading_bits & 1).astype(bool)
        zero_bit_weights = np.where(is_bit_set, 0, weights[order])
        prefix_sums = np.cumsum(zero_bit_weights, dtype=np.int64) - zero_bit_weights
        is_run_start = np.diff(leading_bits >> 1, prepend=-1) != 0
        sums[order] += is_bit_set * (
            prefix_sums - np.maximum.accumulate(prefix_sums * is_run_start)
        )
        order = np.concatenate([order[~is_bit_set], order[is_bit_set]])
    return sums
