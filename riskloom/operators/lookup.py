"""Many-to-one joins against lookup tables that have one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, struct


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, adding the table's non-key columns.

    Adaptive query execution splits a skewed partition only if both sides of a join come directly
    from a shuffle. A table that was just aggregated to one row per key is already partitioned by that
    key, so Spark would skip its shuffle and leave the hot key in one task. Joining on a struct of
    the keys keeps skew handling available. A small table is still broadcast based on its size.
    """
    join_key = struct(*keys)
    keyed_table = (
        (table if match_nulls else table.dropna(subset=list(keys)))
        .withColumn("_key", join_key)
        .drop(*keys)
    )
    return rows.join(keyed_table, join_key == col("_key"), how).drop("_key")


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data, so that its next join broadcasts neither side.

    Spark initially estimates a table's size from its compressed files. Narrow rows take many times that as a hash
    table, which a broadcast builds on the driver. A sort-merge join runs on the executors, can spill, and can split a hot key.
    """
    return table.hint("merge")


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``other_df``, treating nulls as equal. Avoids shuffling ``rows`` if it is small."""
    return lookup(
        rows, other_df.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``other_df``; the complement of ``null_safe_semi_join``."""
    return lookup(
        rows, other_df.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def filter_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in a much larger table, which is first filtered to the batch's keys."""
    return lookup(
        batch_df,
        null_safe_semi_join(existing_df.select(*keys), batch_df, keys),
        keys,
        "left_anti",
        match_nulls=True,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables that have one row per key into one wide table, keeping all keys as a full outer join would.

    Joining to the merged table shuffles the large side once instead of once per table.
    """
    if len(tables) == 1:
        return tables[0]
    unioned_df = union_by_name(tables)
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)
