"""Point-in-time window features over the transaction stream, for any window length.

The stream is pre-aggregated once into a tile per customer and slide interval. Windows are assembled from tiles at query
time, so a transaction updates one state row instead of one per window, and a new window length needs no replay.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.definitions import DefinitionError
from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import DAY, HOUR, floor_time, interval
from riskloom.operators.lookup import lookup, null_safe_semi_join, union_by_name
from riskloom.sources.tables import MESSAGES, TRANSACTIONS
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.messages import ALLOWED_LATENESS
from riskloom.streaming.windows import (
    SUM_COLUMNS,
    TILE_KEY_COLUMNS,
    SlidingWindows,
    sum_by_key,
    deduplicate_transactions,
)

_WINDOW_END = "_window_end"
_LOOKUP_KEYS = ("customer_id", _WINDOW_END)


@dataclass(frozen=True)
class WindowFeature:
    """The ``count`` of a customer's transactions in a window, or the ``sum`` or ``avg`` of their amounts."""

    name: str
    function: Literal["count", "sum", "avg"]
    length: timedelta

    def __post_init__(self):
        if self.function not in ("count", "sum", "avg"):
            raise DefinitionError(
                f"{self.name}: unknown function {self.function!r}; choose count, sum or avg"
            )

    def of_totals(
        self, transaction_count: Column, amount_count: Column, amount_sum: Column
    ) -> Column:
        """Compute the feature from a window's transaction count, non-null amount count and amount sum."""
        expressions = {
            "count": coalesce_zero(transaction_count),
            "sum": when(amount_count > 0, amount_sum.try_cast("decimal(25,2)")),
            "avg": try_divide(amount_sum.cast("double"), amount_count),
        }
        return expressions[self.function].alias(self.name)


SPENDING_FEATURES = (
    WindowFeature("transaction_count_1h", "count", HOUR),
    WindowFeature("amount_sum_24h", "sum", DAY),
    WindowFeature("amount_avg_24h", "avg", DAY),
)


class TransactionTiles(StreamJob):
    """Maintains each customer's totals per ``slide`` in the state store and writes the tiles updated by each batch.

    A tile's slide interval ends at ``last_end``. Late transactions go to separate tiles keyed by ``first_end``, the end
    of the first window still open when they were received. Batches may arrive in any order, so state is never evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        slide: timedelta = HOUR,
        lateness: timedelta = ALLOWED_LATENESS,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.tiling = SlidingWindows(slide, slide, lateness)
        self.output = self.keyed_table(
            "tiles",
            {**TILE_KEY_COLUMNS, **SUM_COLUMNS},
            [*TILE_KEY_COLUMNS],
            present="transaction_count > 0",
        )

    def output_mode(self) -> str:
        return "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sum_by_key(
            self.tiling.with_contribution(deduplicate_transactions(stream_df)),
            *TILE_KEY_COLUMNS,
        )

    def as_of(
        self,
        entity_df: DataFrame,
        timestamp_column: str,
        features: Sequence[WindowFeature] = SPENDING_FEATURES,
    ) -> DataFrame:
        """Join features to each row by ``customer_id``, using the last window closed as of ``timestamp_column``.

        Data received after that time is excluded, so training rows match what would have been served online.
        An empty window has a count of 0, and a window without amounts has a null sum and mean. Rows with a null
        customer or timestamp get null features. Duplicate input rows are preserved.
        """
        self._check(entity_df, features)
        keyed_df = entity_df.withColumn(
            _WINDOW_END,
            floor_time(
                col(timestamp_column) - interval(self.tiling.lateness),
                self.tiling.slide,
            ),
        )
        window_lengths = sorted({feature.length for feature in features})
        feature_columns = [
            feature.of_totals(
                *map(col, _sum_column_names(window_lengths.index(feature.length)))
            )
            for feature in features
        ]
        features_df = self._totals(
            keyed_df.select(*_LOOKUP_KEYS).dropna(), window_lengths
        ).select(*_LOOKUP_KEYS, *feature_columns)
        return lookup(keyed_df, features_df, _LOOKUP_KEYS).drop(_WINDOW_END)

    def _check(self, entity_df: DataFrame, features: Sequence[WindowFeature]) -> None:
        if not features:
            raise DefinitionError("name at least one feature")
        column_names = [
            name.lower()
            for name in (*entity_df.columns, *(feature.name for feature in features))
        ]
        for feature in features:
            if column_names.count(feature.name.lower()) > 1:
                raise DefinitionError(f"{feature.name} would name more than one column")
            if feature.length < self.tiling.slide or feature.length % self.tiling.slide:
                raise DefinitionError(
                    f"{feature.name}: the length must be a positive multiple of {self.tiling.slide}"
                )

    def _totals(
        self, requests_df: DataFrame, window_lengths: Sequence[timedelta]
    ) -> DataFrame:
        """Compute totals for each window length at the requested window ends.

        Totals are running sums of the deltas from tiles entering and leaving the window. Requests and deltas are
        pre-aggregated per slide, so even a hot customer key has at most one row per slide to sort.
        """
        tiles_df = null_safe_semi_join(self.output.read(), requests_df, ["customer_id"])
        boundaries = []
        for length_index, length in enumerate(window_lengths):
            entry_time = col("first_end")
            exit_time = col("last_end") + interval(length)
            for window_end, sign in ((entry_time, 1), (exit_time, -1)):
                boundary = struct(
                    window_end.alias(_WINDOW_END),
                    lit(length_index).alias("place"),
                    lit(sign).alias("sign"),
                )
                boundaries.append(when(entry_time < exit_time, boundary))
        delta_aggs = {
            total_column: F.sum(
                when(col("place") == length_index, col("sign") * col(name))
            ).alias(total_column)
            for length_index in range(len(window_lengths))
            for name, total_column in zip(SUM_COLUMNS, _sum_column_names(length_index))
        }
        deltas_df = tiles_df.select(
            "customer_id", *SUM_COLUMNS, inline(array_compact(array(*boundaries)))
        )
        cumulative_window = (
            Window.partitionBy("customer_id")
            .orderBy(_WINDOW_END)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            union_by_name([deltas_df, requests_df.withColumn("is_asked", lit(True))])
            .groupBy(*_LOOKUP_KEYS)
            .agg(bool_or("is_asked").alias("is_asked"), *delta_aggs.values())
            .withColumns(
                {
                    total_column: F.sum(total_column).over(cumulative_window)
                    for total_column in delta_aggs
                }
            )
            .where("is_asked")
        )


def _sum_column_names(length_index: int) -> list[str]:
    return [f"{name}_{length_index}" for name in SUM_COLUMNS]


def stream_window_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join the stream's point-in-time hourly count and 24-hour sum and mean to each historical transaction."""
    job = TransactionTiles(spark, folder=output)
    job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes))
    history_df = TRANSACTIONS.without_copies(
        TRANSACTIONS.read(spark, data_dir), "customer_id", "event_timestamp"
    )
    return job.as_of(history_df, "event_timestamp")


JOBS = (stream_window_features,)
