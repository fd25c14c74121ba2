"""Hourly capacity planning for feature serving, computed from the request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    ceil,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from riskloom.functions.numbers import is_finite, coalesce_zero
from riskloom.functions.times import HOUR, MICROSECOND, SECOND, floor_time, to_micros
from riskloom.operators.timeline import Slicing, with_running_sum
from riskloom.session import checkpoint_to_parquet, resolve_output_dir
from riskloom.sources.snapshots import Snapshot
from riskloom.sources.tables import REQUEST_LOGS

# Keys fetched per online store read, and the requests per second above which serving degrades.
KEYS_PER_READ = 40
RATE_LIMIT = 15

# This duration already ends beyond the supported date range, so capping longer ones does not change the result.
_MAX_DURATION_MS = 1e15


def compute_hourly_rates(requests: DataFrame, rate_limit: int) -> DataFrame:
    """Return request and store read totals, their per-second peaks and over-limit counts for each hour with requests."""
    per_second = requests.groupBy(
        floor_time(col("request_timestamp"), SECOND).alias("second")
    ).agg(count("*").alias("calls"), F.sum("reads").alias("reads"))
    return per_second.groupBy(
        floor_time(col("second"), HOUR).alias("window_start")
    ).agg(
        F.sum("calls").alias("requests"),
        F.sum("reads").alias("store_reads"),
        F.max("calls").alias("peak_requests_per_second"),
        F.max("reads").alias("peak_reads_per_second"),
        F.sum(greatest(col("calls") - rate_limit, lit(0))).alias("requests_over_limit"),
    )


def compute_peak_concurrency(requests: DataFrame) -> DataFrame:
    """Return the peak concurrency for each ``hour`` (in epoch microseconds) in which a request starts or ends.

    Uses a sweep line to avoid a self-join: each request emits +1 at its start and -1 at its end, and the running sum,
    computed in slices of the global timeline, is the number in flight. Each request also emits a zero delta at the
    start of its hour, so that requests still running from earlier hours are counted.
    """
    latency = col("latency_ms")
    start = to_micros(col("request_timestamp"))
    hour_micros = lit(HOUR // MICROSECOND)
    duration = coalesce_zero(
        when(
            is_finite(latency) & (latency > 0),
            ceil(least(latency, lit(_MAX_DURATION_MS))) * 1000,
        )
    )
    events = [(start - pmod(start, hour_micros), 0), (start, 1), (start + duration, -1)]
    deltas = (
        requests.select(
            inline(
                array(
                    *(
                        struct(ts.alias("at"), lit(delta).alias("change"))
                        for ts, delta in events
                    )
                )
            )
        )
        .groupBy(lit(0).alias("timeline"), "at")
        .agg(F.sum("change").alias("change"))
    )
    deltas = checkpoint_to_parquet(deltas, "changes")
    in_flight = with_running_sum(
        deltas, Slicing.plan(deltas, ["timeline"], ["at"]), {"running": "change"}
    )
    by_hour = in_flight.groupBy((col("at") - pmod("at", hour_micros)).alias("hour"))
    return by_hour.agg(F.max("running").alias("peak_in_flight"))


def serving_capacity_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys_per_read: int = KEYS_PER_READ,
    rate_limit: int = RATE_LIMIT,
) -> DataFrame:
    """Compute hourly request and store read volumes, peak rates, requests over the rate limit and peak concurrency.

    A request needs one read per ``keys_per_read`` distinct keys. Its duration is its latency rounded up to whole
    milliseconds, regardless of outcome. The plan is written to ``capacity_plan``.
    """
    key_count = coalesce_zero(array_size(array_distinct(array_compact("entity_keys"))))
    logs = REQUEST_LOGS.read(spark, data_dir).dropna(subset="request_timestamp")
    logs = logs.withColumn("reads", ceil(key_count / keys_per_read))
    requests = REQUEST_LOGS.without_copies(
        logs, "request_timestamp", "latency_ms", "reads"
    )
    requests = checkpoint_to_parquet(requests.drop(REQUEST_LOGS.identity), "calls")
    rates = compute_hourly_rates(requests, rate_limit).withColumn(
        "hour", to_micros(col("window_start"))
    )
    snapshot = Snapshot(
        spark, f"{resolve_output_dir(spark, 'capacity', output)}/capacity_plan"
    )
    return snapshot.replace(
        rates.join(compute_peak_concurrency(requests), "hour").drop("hour")
    )


JOBS = (serving_capacity_plan,)
