"""Deduplicated ingestion of the transaction topic, and the enrichment and backfill jobs built on it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.tiers import with_credit_tier, with_risk_tiers
from riskloom.operators.lookup import lookup, merge_by_key, filter_new_keys
from riskloom.schema import ColumnTypes
from riskloom.sources.appends import EVENT_DAY, AppendOnlyTable
from riskloom.sources.snapshots import Snapshot
from riskloom.sources.tables import CREDIT, MESSAGES, RISK, TRANSACTIONS
from riskloom.streaming.first_messages import (
    RETRACTION_COLUMN,
    deduplicate_messages,
    drop_retracted,
)
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.messages import (
    ARRIVAL_ORDER,
    TRANSACTION_TOPIC,
    select_rejected,
)

# Streaming batch IDs start at 1, so 0 is reserved for a table's initial historical load.
HISTORY_BATCH = 0


class TransactionJob(StreamJob):
    """Base job that deduplicates transactions, keeping the first valid message for each however late it arrives.

    The state store tracks the arrival and event time of every ID, so redelivered messages never reach ``process``.
    If a batch contains an earlier message than the one already written, it is appended along with a retraction of
    the old row. Results are therefore independent of batch order.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = TRANSACTION_TOPIC.valid(TRANSACTION_TOPIC.parse(stream_df))
        return deduplicate_messages(valid_df, "transaction_id", ["event_timestamp"])

    def landing(self, name: str, columns: ColumnTypes) -> AppendOnlyTable:
        """Return a transaction landing table partitioned by event day, with retractions in a separate partition."""
        schema = {
            **columns,
            **{column: TRANSACTION_TOPIC.columns[column] for column in ARRIVAL_ORDER},
            RETRACTION_COLUMN: "boolean",
        }
        return self.table(name, schema, EVENT_DAY, divided_by=[RETRACTION_COLUMN])

    def result(self) -> DataFrame:
        return drop_retracted(self.output.read())


class TransactionIngest(TransactionJob):
    """Ingests typed transactions and routes invalid messages to a dead-letter output."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.landing("transactions", TRANSACTION_TOPIC.columns)

    def side_outputs(self, stream_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"rejects": select_rejected(TRANSACTION_TOPIC.parse(stream_df))}


class RiskEnrichment(TransactionJob):
    """Enriches each transaction with the customer's current scores and tiers."""

    COLUMNS = {
        "transaction_id": "string",
        "customer_id": "string",
        "amount": "double",
        "event_timestamp": "timestamp_ntz",
        "credit_score": "int",
        "overall_risk_score": "decimal(5,1)",
        "fraud_risk_score": "decimal(5,1)",
        "credit_score_tier": "string",
        "risk_segment": "string",
        "underwriting_tier": "string",
    }

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.scores = Snapshot(spark, f"{self.folder}/customer_scores")
        self.output = self.landing("enriched_transactions", self.COLUMNS)

    def refresh_scores(self, credit_df: DataFrame, risk_df: DataFrame) -> None:
        """Snapshot each customer's current scores for reuse across batches. Safe to call again while the job runs."""
        credit_df = credit_df.select("customer_id", "credit_score")
        risk_df = risk_df.select(
            "customer_id", "overall_risk_score", "fraud_risk_score"
        )
        self.scores.replace(merge_by_key([credit_df, risk_df], ["customer_id"]))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = lookup(self.staged(batch_df), self.scores.read(), ["customer_id"])
        self.output.append(with_risk_tiers(with_credit_tier(scored_df)), batch_id)


class TransactionBackfill(TransactionJob):
    """Maintains one gap-free table of the batch history plus the streamed transactions missing from it.

    History is written and its files are listed only once. Each batch prunes it to the partitions of its event days.
    """

    COLUMNS = {
        "transaction_id": "string",
        "event_timestamp": "timestamp_ntz",
        "customer_id": "string",
        "amount": "double",
        "transaction_type": "string",
        "merchant_category": "string",
        "channel": "string",
    }

    def __init__(
        self, spark: SparkSession, history_df: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.output = self.landing(
            "combined_transactions", {**self.COLUMNS, "origin": "string"}
        )
        literal_columns = {
            "origin": lit("history"),
            RETRACTION_COLUMN: lit(False),
            **dict.fromkeys(ARRIVAL_ORDER, lit(None)),
        }
        self.output.append(
            TRANSACTIONS.without_copies(history_df, *self.COLUMNS).withColumns(
                literal_columns
            ),
            HISTORY_BATCH,
        )
        self.history = self.output.batches(HISTORY_BATCH, HISTORY_BATCH)

    def lacking(self, batch_df: DataFrame) -> DataFrame:
        """Return the streamed rows with no match in history on transaction ID and event time."""
        history_df = self.history.where(EVENT_DAY.touched_by(batch_df))
        return filter_new_keys(
            batch_df, history_df, ["transaction_id", "event_timestamp"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = self.lacking(self.staged(batch_df))
        self.output.append(
            new_rows_df.withColumns({"origin": lit("stream"), "channel": lit(None)}),
            batch_id,
        )


def stream_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest the first valid message of each streamed transaction, with typed columns and UTC timestamps."""
    return TransactionIngest(spark, output).catch_up(
        read_file_stream(spark, MESSAGES, data_dir, batch_bytes)
    )


def stream_risk_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Enrich each streamed transaction with the customer's latest credit and risk scores and their tiers."""
    job = RiskEnrichment(spark, output)
    job.refresh_scores(CREDIT.current(spark, data_dir), RISK.current(spark, data_dir))
    return job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes)).drop(
        *ARRIVAL_ORDER
    )


def stream_transaction_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Merge historical and streamed transactions, deduplicated by ID and event time. History takes precedence."""
    job = TransactionBackfill(spark, TRANSACTIONS.read(spark, data_dir), output)
    return job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes)).drop(
        *ARRIVAL_ORDER
    )


JOBS = (stream_transaction_ingest, stream_risk_enrichment, stream_transaction_backfill)
