"""Lookup joins against a table bucketed by the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from riskloom.operators.timeline import Slicing


def colocated_lookup(
    df: DataFrame, bucketed_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a bucketed table that has one row per key, without shuffling that table.

    ``df`` also avoids a shuffle if it has the same bucketing. A bucketed join cannot split a hot key, so rows with
    hot keys use a broadcast join instead. ``Slicing`` bounds the number of hot keys, and so the broadcast size.
    """
    slicing = Slicing.plan(
        df.select(*join_keys, monotonically_increasing_id().alias("_number")),
        join_keys,
        ["_number"],
    )
    if slicing.cuts is None:
        return df.join(bucketed_df, list(join_keys), "left")
    hot_df = slicing.hot(df).join(
        broadcast(slicing.hot(bucketed_df)), list(join_keys), "left"
    )
    return (
        slicing.ordinary(df)
        .join(bucketed_df, list(join_keys), "left")
        .unionByName(hot_df)
    )
