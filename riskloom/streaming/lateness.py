"""Detect late events that arrive behind their topic's watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from riskloom.functions.times import SECOND, timestamp_lit, interval, whole_units
from riskloom.operators.lookup import lookup, union_by_name
from riskloom.operators.timeline import Slicing, with_running_max
from riskloom.sources.appends import TimePartition
from riskloom.sources.tables import MESSAGES
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob
from riskloom.streaming.messages import (
    ALLOWED_LATENESS,
    ARRIVAL_ORDER,
    TOPICS,
    parse_messages,
)

_EVENT_COLUMNS = {
    "message_id": "bigint",
    "topic": "string",
    "event_timestamp": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
_LATE_EVENT_COLUMNS = {
    **_EVENT_COLUMNS,
    "watermark_time": "timestamp_ntz",
    "seconds_late": "bigint",
}
_MAX_EVENT_TIME_COLUMNS = {
    "arrival_day": "date",
    "topic": "string",
    "event_timestamp": "timestamp_ntz",
}
_ARRIVAL_DAY = TimePartition("arrival_day", "received_at")


def _greatest(events_df: DataFrame, *keys: str) -> DataFrame:
    return events_df.groupBy(*keys).agg(
        F.max("event_timestamp").alias("event_timestamp")
    )


class LateEventMonitor(StreamJob):
    """Records messages whose event time is more than ``lateness`` behind an earlier arrival on the same topic.

    The watermark advances with every message, not only between batches, so the output covers every event that a
    watermarked job could drop. Each batch seeds the watermark from each topic's daily maximum event times and the
    stored messages from the batch's first arrival day. If a batch is out of order, stored messages that arrived
    after its earliest message are re-evaluated, which can only raise their watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        lateness: timedelta = ALLOWED_LATENESS,
        folder: str | None = None,
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.peaks = self.table("daily_peaks", _MAX_EVENT_TIME_COLUMNS)
        self.arrivals = self.table(
            "arrivals", _EVENT_COLUMNS, _ARRIVAL_DAY, sorted_by=["received_at"]
        )
        self.output = self.keyed_table(
            "late_events",
            _LATE_EVENT_COLUMNS,
            ["message_id"],
            recency=["watermark_time"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_messages(stream, *TOPICS)
            .where("reason IS NULL")
            .select(*_EVENT_COLUMNS)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = self.staged(batch_df)
        if (first_arrival := batch_df.agg(F.min("received_at")).first()[0]) is None:
            return
        is_earlier_arrival = col("received_at") < timestamp_lit(first_arrival)
        is_prior_batch = col("batch_no") < batch_no
        is_earlier_day = col("arrival_day") < timestamp_lit(first_arrival).cast("date")
        daily_max_df = self.peaks.scan().where(is_prior_batch & is_earlier_day)
        recent_df = (
            self.arrivals.scan()
            .where(is_prior_batch & ~is_earlier_day)
            .select(*_EVENT_COLUMNS)
        )
        prior_max_df = _greatest(
            union_by_name([daily_max_df, recent_df.where(is_earlier_arrival)]), "topic"
        ).toDF("topic", "carried")
        reprocess_df = recent_df.where(~is_earlier_arrival)

        events_df = batch_df.unionByName(reprocess_df)
        late_df = (
            with_running_max(
                events_df,
                Slicing.plan(events_df, ["topic"], ARRIVAL_ORDER),
                {"peak": "event_timestamp"},
                inclusive=False,
            )
            .transform(lookup, prior_max_df, ["topic"])
            .withColumn(
                "watermark_time", greatest("peak", "carried") - interval(self.lateness)
            )
            .where("event_timestamp < watermark_time")
            .withColumn(
                "seconds_late",
                whole_units(col("watermark_time") - col("event_timestamp"), SECOND),
            )
        )
        dated_df = batch_df.withColumn("arrival_day", _ARRIVAL_DAY.of_rows())
        self.peaks.append(_greatest(dated_df, "arrival_day", "topic"), batch_no)
        self.arrivals.append(batch_df, batch_no)
        self.output.append(late_df, batch_no)


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return every valid message that arrived behind its topic's watermark, with its lateness in seconds."""
    messages_df = read_file_stream(spark, MESSAGES, data_dir, batch_bytes)
    return (
        LateEventMonitor(spark, lateness, output)
        .catch_up(messages_df)
        .drop("received_at")
    )


JOBS = (stream_late_events,)
