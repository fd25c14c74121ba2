"""Fraud features derived from each customer's transaction history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.times import DAY, HOUR, MINUTE, whole_units
from riskloom.operators.timeline import Slicing, with_running_max
from riskloom.operators.trailing import TrailingAggregate, with_trailing_aggregates
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.tables import TRANSACTION_FEATURES, TRANSACTIONS

SPENDING_AGGREGATES = (
    TrailingAggregate("amount_sum_24h", "sum", DAY, "amount"),
    TrailingAggregate("amount_avg_24h", "avg", DAY, "amount"),
    TrailingAggregate("txn_count_1h", "count", HOUR),
)
VELOCITY_AGGREGATES = (
    TrailingAggregate("txn_count_last_hour", "count", HOUR),
    TrailingAggregate("txn_count_last_24h", "count", DAY),
)


def with_recency(transactions: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add a first-transaction flag and the whole minutes elapsed since the customer's previous transaction.

    ``raw_df`` holds the same transactions before deduplication. It is cheaper to scan and has the same
    maximum timestamps.
    """
    slicing = Slicing.plan(
        raw_df, ["customer_id"], ["event_timestamp", "transaction_id"]
    )
    with_previous = with_running_max(
        transactions,
        slicing,
        {"previous": "event_timestamp"},
        inclusive=False,
        contributors=raw_df,
    )
    return with_previous.withColumns(
        {
            "is_first_transaction": col("previous").isNull(),
            "minutes_since_last_txn": whole_units(
                col("event_timestamp") - col("previous"), MINUTE
            ),
        }
    ).drop("previous")


def with_sequence_features(transactions: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add velocity and recency features to deduplicated transactions. See ``with_recency`` for ``raw_df``."""
    with_velocity = with_trailing_aggregates(
        transactions,
        ["customer_id"],
        "event_timestamp",
        VELOCITY_AGGREGATES,
        include_now=False,
        outline=raw_df,
    )
    return with_recency(with_velocity, raw_df)


def trailing_aggregates(
    spark: SparkSession,
    data_dir: str,
    aggregates: Sequence[TrailingAggregate] = SPENDING_AGGREGATES,
) -> DataFrame:
    """Compute per-customer trailing window aggregates for each transaction, including the current one.

    Defaults to the 24-hour sum and mean of the amount and the 1-hour transaction count.
    """
    raw_df = TRANSACTIONS.read(spark, data_dir)
    input_columns = [aggregate.column for aggregate in aggregates if aggregate.column]
    transactions = TRANSACTIONS.without_copies(
        raw_df, "customer_id", "event_timestamp", *input_columns
    )
    return with_trailing_aggregates(
        transactions, ["customer_id"], "event_timestamp", aggregates, outline=raw_df
    ).drop(*input_columns)


def transaction_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's first transaction and compute the minutes between consecutive transactions."""
    raw_df = TRANSACTIONS.read(spark, data_dir)
    return with_recency(
        TRANSACTIONS.without_copies(raw_df, "customer_id", "event_timestamp"), raw_df
    )


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's strictly earlier transactions in the hour and the 24 hours before each transaction."""
    raw_df = TRANSACTIONS.read(spark, data_dir)
    transactions = TRANSACTIONS.without_copies(raw_df, "customer_id", "event_timestamp")
    return with_trailing_aggregates(
        transactions,
        ["customer_id"],
        "event_timestamp",
        VELOCITY_AGGREGATES,
        include_now=False,
        outline=raw_df,
    )


def transaction_features_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the transaction feature table: deduplicated transactions with recency and velocity features."""
    output = resolve_output_dir(spark, "transactions", output)
    raw_df = TRANSACTIONS.read(spark, data_dir)
    features = with_sequence_features(TRANSACTIONS.without_copies(raw_df), raw_df)
    return write_dataset(features, output, TRANSACTION_FEATURES.name)


JOBS = (
    trailing_aggregates,
    transaction_recency,
    transaction_velocity,
    transaction_features_build,
)
