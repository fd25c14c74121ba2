"""Monitor the request log for hourly latency and concurrency breaches per service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.numbers import is_true
from riskloom.functions.times import HOUR, floor_time
from riskloom.operators.lookup import null_safe_semi_join
from riskloom.plans.latency import (
    p99_target,
    percentile_ranks,
    compute_latency_stats,
    with_latency_sample,
)
from riskloom.sources.appends import TimePartition
from riskloom.sources.tables import REQUEST_LOGS, SERVICES
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob

# Services degrade above this level of concurrency.
CONCURRENCY_LIMIT = 15

_HOUR_KEY_COLUMNS = {"feature_service": "string", "window_start": "timestamp_ntz"}
_REQUEST_COLUMNS = {
    **_HOUR_KEY_COLUMNS,
    "success": "boolean",
    "sample": "double",
    "concurrency": "int",
}
_STATUS_COLUMNS = {
    **_HOUR_KEY_COLUMNS,
    "requests": "bigint",
    "failures": "bigint",
    "p99_ms": "double",
    "latency_alert": "boolean",
    "concurrency_alert": "boolean",
}


class LatencyAlerts(StreamJob):
    """Maintains one monitoring row per service and hour. A request updates its hour however late it arrives.

    Exact percentiles cannot be updated from an aggregate, so individual requests are stored and each
    batch recomputes only the hourly windows it affects.
    """

    def __init__(
        self, spark: SparkSession, services: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.targets = services.select("feature_service", "target_p99_ms")
        self.requests = self.table(
            "requests", _REQUEST_COLUMNS, TimePartition("request_day", "window_start")
        )
        self.output = self.keyed_table(
            "service_hours", _STATUS_COLUMNS, [*_HOUR_KEY_COLUMNS]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed_df = with_latency_sample(stream).withColumn(
            "window_start", floor_time(col("request_timestamp"), HOUR)
        )
        return (
            windowed_df.dropna(subset=[*_HOUR_KEY_COLUMNS])
            .select("log_id", *_REQUEST_COLUMNS)
            .dropDuplicates(["log_id"])
            .drop("log_id")
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = self.staged(batch_df)
        previous_df = (
            self.requests.during(batch_df)
            .where(col("batch_no") < batch_no)
            .select(*_REQUEST_COLUMNS)
        )
        affected_requests_df = batch_df.unionByName(
            null_safe_semi_join(previous_df, batch_df, [*_HOUR_KEY_COLUMNS])
        )
        concurrency_alert = is_true(F.max("concurrency") > CONCURRENCY_LIMIT).alias(
            "concurrency_alert"
        )
        latency_alert = is_true(col("p99_ms") > p99_target())
        hourly_stats_df = (
            compute_latency_stats(
                affected_requests_df,
                [*_HOUR_KEY_COLUMNS],
                percentile_ranks(99),
                [concurrency_alert],
            )
            .join(self.targets, "feature_service", "left")
            .withColumns(
                {
                    "failures": col("requests") - col("successes"),
                    "latency_alert": latency_alert,
                }
            )
        )
        self.requests.append(batch_df, batch_no)
        self.output.append(hourly_stats_df, batch_no)


def stream_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return request counts, failure counts, p99 latency and alert flags per service and hour."""
    job = LatencyAlerts(spark, SERVICES.read(spark, data_dir), output)
    return job.catch_up(read_file_stream(spark, REQUEST_LOGS, data_dir, batch_bytes))


JOBS = (stream_latency_alerts,)
