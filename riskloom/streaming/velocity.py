"""Transaction velocity counts as of each transaction's arrival time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, explode, lit, sequence, struct, when

from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import DAY, MICROSECOND, timestamp_lit, to_micros
from riskloom.operators.dominance import with_dominated_sum
from riskloom.operators.lookup import null_safe_semi_join, union_by_name
from riskloom.operators.timeline import Slicing, with_running_max
from riskloom.operators.trailing import with_trailing_aggregates
from riskloom.plans.transactions import VELOCITY_AGGREGATES
from riskloom.sources.tables import MESSAGES
from riskloom.streaming.first_messages import (
    RETRACTION_COLUMN,
    deduplicate_messages,
    drop_retracted,
)
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.messages import ARRIVAL_ORDER, TRANSACTION_TOPIC
from riskloom.streaming.transactions import TransactionJob

_CUSTOMER_KEY = ["customer_id"]
_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "event_timestamp",
    *ARRIVAL_ORDER,
)
_ROW_IDENTITY = ("transaction_id", "counted_in")


class VelocityMonitor(TransactionJob):
    """Appends each transaction with counts of the customer's recent transactions that arrived before it.

    A late event leaves existing rows unchanged but counts toward subsequent ones. The output table also serves as
    the customers' activity history, from which each batch reads only the adjacent days. If a batch is out of
    arrival order, the rows read that arrived at or after its earliest arrival are retracted and recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        transaction_columns = {
            name: TRANSACTION_TOPIC.columns[name] for name in _TRANSACTION_COLUMNS
        }
        count_columns = dict.fromkeys(
            [*(agg.name for agg in VELOCITY_AGGREGATES), "counted_in"], "bigint"
        )
        self.output = self.landing(
            "velocity_features", transaction_columns | count_columns
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = TRANSACTION_TOPIC.valid(TRANSACTION_TOPIC.parse(stream_df)).select(
            *_TRANSACTION_COLUMNS
        )
        return deduplicate_messages(
            valid_df, "transaction_id", [*_CUSTOMER_KEY, "event_timestamp"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count earlier transactions in each event-time window, then subtract the few that had not yet arrived."""
        changelog_df = self.staged(batch_df)
        if (first_arrival := changelog_df.agg(F.min("received_at")).first()[0]) is None:
            return
        is_affected = col("received_at") >= timestamp_lit(first_arrival)
        inserts_df = changelog_df.where(~col(RETRACTION_COLUMN))
        stored_df = self._activity_near(changelog_df)
        activity_df = self.staged(
            union_by_name(
                [inserts_df, stored_df.join(inserts_df, "transaction_id", "left_anti")]
            ),
            "activity",
        )

        event_time_counts_df = with_trailing_aggregates(
            activity_df.select(*_TRANSACTION_COLUMNS),
            _CUSTOMER_KEY,
            "event_timestamp",
            VELOCITY_AGGREGATES,
            False,
        )
        counts_df = (
            event_time_counts_df.where(is_affected)
            .join(
                self._not_yet_arrived(activity_df, is_affected),
                "transaction_id",
                "left",
            )
            .withColumns(
                {
                    agg.name: col(agg.name) - coalesce_zero(f"unknown_{agg.name}")
                    for agg in VELOCITY_AGGREGATES
                }
            )
        )
        counts_df = counts_df.withColumns(
            {"counted_in": lit(batch_id), RETRACTION_COLUMN: lit(False)}
        )
        self.output.append(
            union_by_name(
                [
                    counts_df,
                    stored_df.where(is_affected).withColumn(
                        RETRACTION_COLUMN, lit(True)
                    ),
                ]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return drop_retracted(self.output.read(), _ROW_IDENTITY).drop("counted_in")

    def _activity_near(self, transactions_df: DataFrame) -> DataFrame:
        """Read the same customers' stored transactions for the days within the longest window, in either direction."""
        event_date = col("event_timestamp").cast("date")
        max_window_days = -(-max(agg.window for agg in VELOCITY_AGGREGATES) // DAY)
        adjacent_dates = explode(
            sequence(event_date - max_window_days, event_date + max_window_days)
        ).alias("event_timestamp")
        stored_df = drop_retracted(
            self.output.during(transactions_df.select(adjacent_dates)), _ROW_IDENTITY
        )
        return null_safe_semi_join(stored_df, transactions_df, _CUSTOMER_KEY).select(
            *_TRANSACTION_COLUMNS, "counted_in"
        )

    def _not_yet_arrived(
        self, activity_df: DataFrame, is_affected: Column
    ) -> DataFrame:
        """For each affected transaction that arrived early, count those in each of its windows that arrived after it.

        Only early arrivals and the late events they preceded need counting by both event time and arrival order.
        Each early arrival emits a probe at its event time and one at each window start, ``back`` microseconds earlier.
        """
        arrivals_df = activity_df.withColumn("arrival", struct(*ARRIVAL_ORDER))
        row_count = activity_df.count()

        def find_out_of_order(order_column: str, value_column: str) -> DataFrame:
            slicing = Slicing.plan(
                arrivals_df, _CUSTOMER_KEY, [order_column, value_column], row_count
            )
            return (
                with_running_max(arrivals_df, slicing, {"peak": value_column})
                .where(col("peak") > col(value_column))
                .drop("peak")
            )

        lookback_micros = {
            f"unknown_{agg.name}": agg.window // MICROSECOND - 1
            for agg in VELOCITY_AGGREGATES
        }
        early_df = find_out_of_order("event_timestamp", "arrival")
        late_df = find_out_of_order("arrival", "event_timestamp")
        probes_df = early_df.where(is_affected).withColumn(
            "back", explode(lit([0, *lookback_micros.values()]))
        )
        points_df = union_by_name([probes_df, late_df]).select(
            "transaction_id",
            *_CUSTOMER_KEY,
            "back",
            bitwise_not(to_micros(col("received_at"))).alias("sooner"),
            bitwise_not("message_id").alias("sooner_id"),
            (to_micros(col("event_timestamp")) - coalesce_zero("back")).alias("at"),
            col("back").isNull().cast("int").alias("weight"),
        )

        def count_late_before(offset: int) -> Column:
            return F.sum(when(col("back") == offset, col("unknown")))

        return (
            self.staged(points_df, "marks")
            .transform(
                with_dominated_sum,
                _CUSTOMER_KEY,
                ["sooner", "sooner_id"],
                ["at"],
                "weight",
                "unknown",
            )
            .where("back IS NOT NULL")
            .groupBy("transaction_id")
            .agg(
                *(
                    (count_late_before(0) - count_late_before(offset)).alias(name)
                    for name, offset in lookback_micros.items()
                )
            )
        )


def stream_velocity_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each streamed transaction with the customer's trailing 1-hour and 24-hour counts as of its arrival."""
    return (
        VelocityMonitor(spark, output)
        .catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes))
        .drop(*ARRIVAL_ORDER)
    )


JOBS = (stream_velocity_features,)
