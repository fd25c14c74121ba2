"""Latency and success statistics from the request log.

Log rows delivered more than once are deduplicated. Latency statistics use only the *samples*: the finite
latencies of successful requests.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    percentile_approx,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from riskloom.functions.bands import Bands
from riskloom.functions.numbers import is_finite, coalesce_zero
from riskloom.operators.lookup import lookup
from riskloom.operators.percentiles import (
    RankFunction,
    lower_middle_rank,
    order_statistics,
    percentile_rank,
)
from riskloom.session import resolve_output_dir
from riskloom.sources.reports import write_report
from riskloom.sources.tables import REQUEST_LOGS, SERVICES

# Grade thresholds, in milliseconds, for p95 end-to-end request latency and mean transform latency.
REQUEST_GRADES = Bands((("<", 100, "excellent"), ("<", 200, "good")), "slow")
TRANSFORM_GRADES = Bands((("<", 10, "excellent"), ("<", 20, "good")), "slow")

# SLA thresholds: success rate for a valid load test, tolerance on the expected mean, and transform latency limits.
MIN_VALID_SUCCESS_PERCENT = 95
MEAN_TOLERANCE = 1.2
TRANSFORM_TARGET_P95_MS = 15
TRANSFORM_MAX_STDEV_MS = 2

# The retrieval-only service and its nominal feature count. Latency beyond retrieval is attributed to transforms.
BASELINE_SERVICE = "customer_baseline"
BASELINE_FEATURE_COUNT = 40

# Fallback p99 target for services that do not define one.
DEFAULT_TARGET_P99_MS = 300


def with_latency_sample(logs_df: DataFrame) -> DataFrame:
    """Add a ``sample`` column: the latency if it is finite and the request succeeded, otherwise null."""
    return logs_df.withColumn(
        "sample", when(col("success") & is_finite(col("latency_ms")), col("latency_ms"))
    )


def read_request_logs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated request logs with the service, success flag, ``sample`` and the given columns."""
    logs_df = REQUEST_LOGS.read(spark, data_dir)
    return with_latency_sample(
        REQUEST_LOGS.without_copies(
            logs_df, "feature_service", "success", "latency_ms", *columns
        )
    )


def percentile_ranks(*percentiles: int) -> dict[str, RankFunction]:
    """Return a rank function for each percentile, keyed by column name (``p50_ms``, ``p99_ms``, etc.)."""
    return {
        f"p{percentile}_ms": percentile_rank(percentile) for percentile in percentiles
    }


def compute_latency_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    ranks: Mapping[str, RankFunction] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute counts, summary statistics, the exact order statistics in ``ranks`` and any ``extra_aggs`` per group."""
    stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("requests"),
        count_if("success").alias("successes"),
        (100 * count_if("success") / count("*")).alias("success_rate"),
        count("sample").alias("samples"),
        avg("sample").alias("mean_ms"),
        F.min("sample").alias("min_ms"),
        F.max("sample").alias("max_ms"),
        when(count("sample") == 1, 0.0)
        .otherwise(stddev_samp("sample"))
        .alias("stdev_ms"),
        *extra_aggs,
    )
    if not ranks:
        return stats_df
    return lookup(
        stats_df,
        order_statistics(df, group_cols, "sample", ranks),
        group_cols,
        match_nulls=True,
    )


def per_mean_ms(numerator: Column | int) -> Column:
    """Divide ``numerator`` by ``mean_ms``, returning 0 if the mean is null or not positive."""
    return when(col("mean_ms") > 0, numerator / col("mean_ms")).otherwise(0.0)


def p99_target() -> Column:
    """Return the service's p99 target, falling back to the default."""
    return coalesce("target_p99_ms", lit(DEFAULT_TARGET_P99_MS))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency sample count, mean, median, min, max and standard deviation per service."""
    median_ranks = {"lower": lower_middle_rank, "upper": percentile_rank(50)}
    return compute_latency_stats(
        read_request_logs(spark, data_dir).dropna(subset="sample"),
        ["feature_service"],
        median_ranks,
    ).selectExpr(
        "feature_service",
        "samples",
        "mean_ms",
        "(lower + upper) / 2 AS median_ms",
        "min_ms",
        "max_ms",
        "stdev_ms",
    )


def load_test_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and exact latency percentiles by service, batch size and concurrency."""
    group_cols = ["feature_service", "batch_size", "concurrency"]
    ranks = percentile_ranks(50, 90, 95, 99)
    is_valid = 100 * col("successes") > MIN_VALID_SUCCESS_PERCENT * col("requests")
    return (
        compute_latency_stats(
            read_request_logs(spark, data_dir, *group_cols), group_cols, ranks
        )
        .select(
            *group_cols, "requests", "success_rate", is_valid.alias("is_valid"), *ranks
        )
        .fillna(0.0, [*ranks])
    )


def latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency statistics and a grade per service, plus a total row over the pooled samples of all services."""
    samples_df = read_request_logs(spark, data_dir).dropna(subset="sample")
    scoped_samples_df = samples_df.selectExpr(
        "stack(2, 'service', feature_service, 'total', NULL) AS (scope, feature_service)",
        "success",
        "sample",
    )
    group_cols = ["scope", "feature_service"]
    ranks = percentile_ranks(95, 99)
    grade = REQUEST_GRADES.of(col("p95_ms")).alias("grade")
    return compute_latency_stats(scoped_samples_df, group_cols, ranks).select(
        *group_cols, "samples", "mean_ms", *ranks, grade
    )


def latency_pivot(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (1, 5, 10, 25, 50, 100, 500),
    concurrencies: Sequence[int] = (1, 5, 10, 25, 50, 100),
) -> DataFrame:
    """Return one row per service, with p99 latency pivoted by batch size and mean latency pivoted by concurrency."""
    requests_df = read_request_logs(spark, data_dir, "batch_size", "concurrency")

    def pivot_by(
        df: DataFrame,
        pivot_col: str,
        values: Sequence[int],
        agg_expr: Column,
        prefix: str,
    ) -> DataFrame:
        pivoted_df = (
            df.groupBy("feature_service").pivot(pivot_col, list(values)).agg(agg_expr)
        )
        return pivoted_df.toDF(
            "feature_service", *(f"{prefix}_{value}" for value in values)
        )

    p99_df = order_statistics(
        requests_df, ["feature_service", "batch_size"], "sample", percentile_ranks(99)
    )
    by_batch_df = pivot_by(
        p99_df, "batch_size", batch_sizes, F.max("p99_ms"), "p99_batch"
    )
    by_concurrency_df = pivot_by(
        requests_df, "concurrency", concurrencies, avg("sample"), "mean_concurrency"
    )
    joined_df = lookup(
        by_concurrency_df, by_batch_df, ["feature_service"], match_nulls=True
    )
    return joined_df.select(*by_batch_df.columns, *by_concurrency_df.columns[1:])


def throughput_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, per-entity latency and speedup over batch size 1 for each defined service and batch size."""
    samples_df = read_request_logs(spark, data_dir, "batch_size").where(
        "sample IS NOT NULL AND batch_size > 0"
    )
    unbatched_ms = F.max(when(col("batch_size") == 1, col("mean_ms"))).over(
        Window.partitionBy("feature_service")
    )
    ms_per_entity = col("mean_ms") / col("batch_size")
    return (
        compute_latency_stats(samples_df, ["feature_service", "batch_size"])
        .join(SERVICES.read(spark, data_dir), "feature_service")
        .select(
            "feature_service",
            "batch_size",
            "mean_ms",
            ms_per_entity.alias("ms_per_entity"),
            per_mean_ms(1000).alias("requests_per_second"),
            per_mean_ms(1000.0 * col("batch_size")).alias("entities_per_second"),
            per_mean_ms(col("feature_count")).alias("features_per_ms"),
            try_divide(unbatched_ms, ms_per_entity).alias("batch_gain"),
        )
    )


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each defined service's end-to-end latency against its targets and its transform latency against the limits.

    Transform latency is the request latency minus the feature retrieval time, divided by the batch size. Retrieval
    time is estimated from the baseline service under the same load. A check is null if it has no target or no samples.
    """
    load_cols = ["batch_size", "concurrency"]
    sample = col("sample")
    requests_df = read_request_logs(spark, data_dir, *load_cols)
    services_df = SERVICES.read(spark, data_dir)
    baseline_sample = when(col("feature_service") == BASELINE_SERVICE, sample)
    baselines_df = requests_df.groupBy(*load_cols).agg(
        avg(baseline_sample).alias("baseline")
    )
    is_comparable = expr(
        "transform_count > 0 AND batch_size > 0 AND concurrency IS NOT NULL"
    )
    retrieval_ms = col("baseline") / BASELINE_FEATURE_COUNT * col("feature_count")
    latencies_df = (
        lookup(
            lookup(requests_df, baselines_df, load_cols, match_nulls=True),
            services_df,
            ["feature_service"],
        )
        .withColumn(
            "transforming",
            when(is_comparable, (sample - retrieval_ms) / col("batch_size")),
        )
        .selectExpr(
            "feature_service",
            "success",
            "stack(2, false, sample, true, transforming) AS (is_part, sample)",
        )
    )
    stats_struct = struct("samples", "mean_ms", "stdev_ms", "p95_ms", "p99_ms")
    stats_df = (
        compute_latency_stats(
            latencies_df, ["feature_service", "is_part"], percentile_ranks(95, 99)
        )
        .groupBy("feature_service")
        .agg(
            F.max(when(~col("is_part"), stats_struct)).alias("whole"),
            F.max(when(col("is_part"), stats_struct)).alias("part"),
        )
    )
    request_stats = col("whole")
    transform_stats = col("part")
    return lookup(services_df, stats_df, ["feature_service"], match_nulls=True).select(
        "feature_service",
        coalesce_zero(request_stats["samples"]).alias("samples"),
        "whole.mean_ms",
        "whole.p99_ms",
        (request_stats["p99_ms"] <= col("target_p99_ms")).alias("p99_ok"),
        (request_stats["mean_ms"] <= MEAN_TOLERANCE * col("expected_mean_ms")).alias(
            "mean_ok"
        ),
        (transform_stats["p95_ms"] < TRANSFORM_TARGET_P95_MS).alias("transform_fast"),
        (transform_stats["stdev_ms"] < TRANSFORM_MAX_STDEV_MS).alias(
            "transform_steady"
        ),
        TRANSFORM_GRADES.of(transform_stats["mean_ms"]).alias("transform_grade"),
        *(
            transform_stats[name].alias(f"transform_{name}")
            for name in ("mean_ms", "p95_ms", "stdev_ms")
        ),
    )


def concurrency_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest concurrency at which each defined service breaches its SLA, and the highest safe level below it.

    A level breaches the SLA if its p99 exceeds the target or its success rate is too low. Both levels are null
    for a service with no requests, and the safe level is null for a service that always fails.
    """
    concurrency = col("concurrency")
    requests_df = read_request_logs(spark, data_dir, "concurrency").dropna(
        subset=["feature_service", "concurrency"]
    )
    stats_df = compute_latency_stats(
        requests_df, ["feature_service", "concurrency"], percentile_ranks(99)
    )
    breaches_sla = (col("p99_ms") > p99_target()) | (
        col("success_rate") <= MIN_VALID_SUCCESS_PERCENT
    )
    is_safe = col("breaks_at").isNull() | (concurrency < col("breaks_at"))
    return (
        lookup(
            SERVICES.read(spark, data_dir),
            stats_df,
            ["feature_service"],
            match_nulls=True,
        )
        .withColumn(
            "breaks_at",
            F.min(when(breaches_sla, concurrency)).over(
                Window.partitionBy("feature_service")
            ),
        )
        .groupBy("feature_service", p99_target().alias("target_p99_ms"), "breaks_at")
        .agg(
            F.max(when(is_safe, concurrency)).alias("safe_concurrency"),
            max_by("p99_ms", when(is_safe, concurrency)).alias("safe_p99_ms"),
        )
    )


def latency_benchmark_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write success rate, latency and throughput as JSON, one record per service with results nested by batch size.

    Returns the saved report, flattened to one row per service and batch size.
    """
    group_cols = ["feature_service", "batch_size"]
    ranks = percentile_ranks(50, 95, 99)
    result_struct = struct(
        "batch_size",
        col("requests").alias("total_requests"),
        col("successes").alias("successful_requests"),
        (col("requests") - col("successes")).alias("failed_requests"),
        "success_rate",
        *(
            col(name).alias(name.replace("_ms", "_latency_ms"))
            for name in ("mean_ms", *ranks)
        ),
        per_mean_ms(1000).alias("throughput_rps"),
    )
    report_df = (
        compute_latency_stats(
            read_request_logs(spark, data_dir, "batch_size"), group_cols, ranks
        )
        .fillna(0.0, ["mean_ms", *ranks])
        .groupBy("feature_service")
        .agg(sort_array(collect_list(result_struct)).alias("results"))
    )
    saved_df = write_report(
        report_df, resolve_output_dir(spark, "reports", output), "latency_benchmark"
    )
    return saved_df.select("feature_service", inline("results"))


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily percentiles per service from mergeable sketches, with relative rank error at most ``rank_error``."""
    approx_percentiles = percentile_approx(
        "sample", [0.5, 0.95, 0.99], round(2 / rank_error)
    )
    return (
        read_request_logs(spark, data_dir, "request_timestamp")
        .dropna(subset="sample")
        .groupBy(
            "feature_service",
            col("request_timestamp").cast("date").alias("request_date"),
        )
        .agg(
            count("*").alias("samples"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


JOBS = (
    latency_summary,
    load_test_matrix,
    latency_rollup,
    latency_pivot,
    throughput_efficiency,
    sla_compliance,
    concurrency_limits,
    latency_benchmark_report,
    approx_latency_percentiles,
)
