"""Deduplication and upserts for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, row_number

from riskloom.operators.lookup import null_safe_semi_join, null_safe_anti_join

RECENCY_COLUMNS = ("event_timestamp", "created_at", "row_id")


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` limit both before and after the shuffle, so each map task sends at
    most ``limit`` rows per key, even for a hot key.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit)


def newest(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest row per key by ``recency_cols``, ranking nulls lowest. Values are never merged across rows."""
    return first_rows(
        df, keys, [desc_nulls_last(name) for name in recency_cols], 1, "_place"
    ).drop("_place")


def settled(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row for each changed key. The snapshot has one row per key, which only a newer change replaces."""
    existing_df = null_safe_semi_join(snapshot, changes, keys).withColumn(
        "_is_stored", lit(True)
    )
    latest_df = newest(
        existing_df.unionByName(changes, allowMissingColumns=True),
        keys,
        [*recency_cols, "_is_stored"],
    )
    return latest_df.select(*snapshot.columns)


def upsert_snapshot(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Upsert changes into a snapshot. Unchanged rows pass through, without a shuffle if the change set is small."""
    return null_safe_anti_join(snapshot, changes, keys).unionByName(
        settled(snapshot, changes, keys, recency_cols)
    )


def earliest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_cols``, with nulls last."""
    return first_rows(
        df, keys, [asc_nulls_last(name) for name in order_cols], 1, "_place"
    ).drop("_place")
