"""Parsing and validation of JSON messages from the transaction and claim topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from riskloom.functions.evaluation import with_pushdown_barrier
from riskloom.functions.json_fields import as_number, as_string, with_json_object
from riskloom.functions.numbers import is_true
from riskloom.functions.times import parse_event_time
from riskloom.schema import ColumnTypes
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import MESSAGES
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import run_available_now

ARRIVAL_ORDER = ("received_at", "message_id")
ALLOWED_LATENESS = timedelta(minutes=5)

REJECT_COLUMNS = ("message_id", "topic", "received_at", "payload", "reason")


@dataclass(frozen=True)
class Topic:
    """A topic's payload schema. ``renamed`` maps payload fields to table columns where the names differ."""

    name: str
    key: str
    fields: ColumnTypes
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> ColumnTypes:
        """The schema of a valid, parsed message."""
        payload_columns = {
            self.renamed.get(name, name): dtype for name, dtype in self.fields.items()
        }
        return {
            **payload_columns,
            "event_timestamp": "timestamp_ntz",
            "message_id": "bigint",
            "received_at": "timestamp_ntz",
        }

    def parse(self, messages_df: DataFrame) -> DataFrame:
        """Filter messages to this topic and parse them."""
        return parse_messages(messages_df.where(col("topic") == self.name), self)

    def valid(self, parsed_df: DataFrame) -> DataFrame:
        """Return the parsed messages that passed validation."""
        return parsed_df.where("reason IS NULL").select(*self.columns)


TRANSACTION_TOPIC = Topic(
    "transactions",
    "transaction_id",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "amount": "double",
        "transaction_type": "string",
        "merchant_category": "string",
        "event_timestamp": "string",
    },
)
CLAIM_TOPIC = Topic(
    "claims",
    "claim_id",
    {
        "claim_id": "string",
        "customer_id": "string",
        "claim_amount": "double",
        "claim_type": "string",
        "status": "string",
        "event_timestamp": "string",
    },
    renamed={"claim_amount": "claim_amount_requested", "status": "claim_status"},
)
TOPICS = (TRANSACTION_TOPIC, CLAIM_TOPIC)


def parse_messages(messages_df: DataFrame, *topics: Topic) -> DataFrame:
    """Add the topics' payload fields as columns (null on a type mismatch) and a rejection ``reason``.

    The reason is null for a valid message: a single JSON object with the topic's key, a customer ID and a
    parseable event time.
    """
    field_specs = {
        name: (dtype, topic.renamed.get(name, name))
        for topic in topics
        for name, dtype in topic.fields.items()
    }
    converters = {"string": as_string, "double": as_number}

    def is_non_empty(value: Column) -> Column:
        return is_true(value != "")

    topic_key = coalesce(
        *(when(col("topic") == topic.name, col(topic.key)) for topic in topics)
    )
    reject_reason = (
        when(~col("topic").isin([topic.name for topic in topics]), "unknown_topic")
        .when(col("body").isNull(), "malformed")
        .when(
            ~is_non_empty(topic_key) | ~is_non_empty(col("customer_id")), "missing_key"
        )
        .when(col("event_timestamp").isNull(), "bad_time")
    )
    return (
        with_json_object(
            _ensure_min_partitions(messages_df), "body", col("payload"), field_specs
        )
        .withColumns(
            {
                column: converters[dtype](col("body")[name])
                for name, (dtype, column) in field_specs.items()
            }
        )
        .withColumn(
            "event_timestamp",
            with_pushdown_barrier(parse_event_time(col("event_timestamp"))),
        )
        .withColumn("reason", reject_reason)
        .drop("body")
    )


def _ensure_min_partitions(messages_df: DataFrame) -> DataFrame:
    """Rebalance a batch with too few partitions to saturate the cluster, since parsing costs more than a shuffle."""
    if (
        messages_df.isStreaming
        or messages_df.rdd.getNumPartitions()
        > messages_df.sparkSession.sparkContext.defaultParallelism
    ):
        return messages_df
    return messages_df.hint("rebalance")


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed messages that failed validation, with their raw payload."""
    return parsed_df.where("reason IS NOT NULL").select(*REJECT_COLUMNS)


def stream_message_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each invalid message unchanged with its first rejection reason, so it can be fixed and replayed."""
    parsed_df = parse_messages(
        read_file_stream(spark, MESSAGES, data_dir, batch_bytes), *TOPICS
    )
    return run_available_now(
        resolve_output_dir(spark, "stream", output), rejects=select_rejected(parsed_df)
    )[0]


JOBS = (stream_message_rejects,)
