"""Streaming sources for the jobs: Parquet files and Kafka topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit, unix_micros

from riskloom.functions.times import from_micros
from riskloom.schema import conform_to_schema
from riskloom.sources.deliveries import MAX_BATCH_BYTES, read_parquet_stream
from riskloom.sources.tables import MESSAGES, Table

# Maximum number of Kafka records to read per micro-batch.
MAX_BATCH_RECORDS = 50_000_000


def read_file_stream(
    spark: SparkSession, table: Table, data_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a table's extract as a stream, in micro-batches of whole files."""
    return conform_to_schema(
        read_parquet_stream(spark, table.path(data_dir), batch_bytes),
        table.columns,
        table.name,
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Mapping[str, str],
    **options: str,
) -> DataFrame:
    """Read messages from Kafka. ``topics`` maps the broker's topic names to ``transactions`` and ``claims``.

    Large partitions are split across several tasks. Spark's Kafka connector must be on the classpath.
    """
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS),
        "maxRecordsPerPartition": "500000",
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**{**default_options, **options})
        .load(),
        topics,
    )


def from_kafka_records(records_df: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``message_id`` encodes the offset, partition and topic, so it is unique and increases with the offset.
    """
    topic_index = array_position(lit([*topics]), col("topic"))
    messages_df = records_df.select(
        (
            (col("offset") * 2**16 + col("partition")) * len(topics) + topic_index
        ).alias("message_id"),
        element_at(lit([*topics.values()]), topic_index.cast("int")).alias("topic"),
        col("partition").alias("partition_no"),
        col("value").alias("payload"),
        from_micros(unix_micros("timestamp")).alias("received_at"),
    )
    return conform_to_schema(messages_df, MESSAGES.columns, "the Kafka source")
