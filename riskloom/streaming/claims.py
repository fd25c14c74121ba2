"""Consume the claim topic to maintain each claim's current state and a timeline merged with historical data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from riskloom.operators.lookup import filter_new_keys, union_by_name
from riskloom.operators.versions import newest
from riskloom.schema import conform_to_schema
from riskloom.sources.appends import EVENT_MONTH
from riskloom.sources.tables import CLAIMS, MESSAGES
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.messages import ARRIVAL_ORDER, CLAIM_TOPIC, select_rejected
from riskloom.streaming.transactions import HISTORY_BATCH

_EVENT_KEY_COLUMNS = {"claim_id": "string", "event_timestamp": "timestamp_ntz"}
_DETAIL_COLUMNS = {
    "customer_id": "string",
    "claim_amount_requested": "double",
    "claim_type": "string",
    "claim_status": "string",
}


class ClaimIngest(StreamJob):
    """Ingests claim events, quarantines invalid messages, and keeps each claim's latest event as its state."""

    COLUMNS = {
        "claim_id": "string",
        **_DETAIL_COLUMNS,
        "event_timestamp": "timestamp_ntz",
        "event_count": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.output = self.keyed_table("claim_states", self.COLUMNS, ["claim_id"])

    def output_mode(self) -> str:
        return "update"

    def side_outputs(self, stream: DataFrame) -> Mapping[str, DataFrame]:
        parsed_df = CLAIM_TOPIC.parse(stream)
        return {
            "rejects": select_rejected(parsed_df),
            "claim_events": CLAIM_TOPIC.valid(parsed_df),
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select each claim's latest event from all valid messages, and count its distinct event times."""
        events_df = CLAIM_TOPIC.valid(CLAIM_TOPIC.parse(stream))
        candidates_df = events_df.select(
            "claim_id",
            struct("event_timestamp", *ARRIVAL_ORDER, *_DETAIL_COLUMNS).alias("event"),
        )
        distinct_times_df = events_df.select(*_EVENT_KEY_COLUMNS).dropDuplicates()
        return (
            union_by_name([candidates_df, distinct_times_df])
            .groupBy("claim_id")
            .agg(
                F.max("event").alias("latest"),
                count("event_timestamp").alias("event_count"),
            )
            .select("claim_id", "latest.*", "event_count")
        )


class ClaimBackfill(StreamJob):
    """Merges historical and streamed events into one row per claim and event time.

    History takes precedence over the stream; within each, the last row written or received is kept. History is
    written once, and each batch appends only the events missing from the matching monthly history partitions.
    """

    COLUMNS = {
        **_EVENT_KEY_COLUMNS,
        **_DETAIL_COLUMNS,
        "provider_id": "string",
        "origin": "string",
    }
    _STORED = {**COLUMNS, "created_at": "timestamp_ntz", "row_id": "bigint"}

    def __init__(
        self, spark: SparkSession, history_df: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.output = self.table("claim_timeline", self._STORED, EVENT_MONTH)
        self.output.append(
            newest(history_df, [*_EVENT_KEY_COLUMNS]).withColumn(
                "origin", lit("history")
            ),
            HISTORY_BATCH,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = (
            CLAIM_TOPIC.valid(CLAIM_TOPIC.parse(stream))
            .withColumnsRenamed({"received_at": "created_at", "message_id": "row_id"})
            .withColumns({"origin": lit("stream"), "provider_id": lit(None)})
        )
        return conform_to_schema(events_df, self._STORED, "the claim topic")

    def lacking(self, batch_df: DataFrame) -> DataFrame:
        """Return the streamed events that are not in the historical data."""
        history_df = self.output.batches(HISTORY_BATCH, HISTORY_BATCH)
        return filter_new_keys(
            batch_df,
            history_df.where(self.output.period.touched_by(batch_df)),
            [*_EVENT_KEY_COLUMNS],
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.output.append(
            self.lacking(self.staged(newest(batch_df, [*_EVENT_KEY_COLUMNS]))), batch_no
        )

    def result(self) -> DataFrame:
        """Return the stored history plus the streamed events, deduplicated across batches to their latest version."""
        df = self.output.scan()
        is_history = col("batch_no") == HISTORY_BATCH
        return (
            df.where(is_history)
            .unionByName(newest(df.where(~is_history), [*_EVENT_KEY_COLUMNS]))
            .select(*self.COLUMNS)
        )


def stream_claim_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each streamed claim's latest state and its number of distinct event times."""
    return ClaimIngest(spark, output).catch_up(
        read_file_stream(spark, MESSAGES, data_dir, batch_bytes)
    )


def stream_claim_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return historical and streamed claim events as one timeline, using the claims table's column names."""
    job = ClaimBackfill(spark, CLAIMS.read(spark, data_dir), output)
    return job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes))


JOBS = (stream_claim_ingest, stream_claim_backfill)
