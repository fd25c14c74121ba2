"""Jobs that compare feature services to measure the latency impact of features, transforms and rewrites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
)

from riskloom.functions.numbers import round_binary
from riskloom.plans.latency import (
    BASELINE_FEATURE_COUNT,
    BASELINE_SERVICE,
    TRANSFORM_GRADES,
    read_request_logs,
    compute_latency_stats,
)
from riskloom.session import resolve_output_dir
from riskloom.sources.reports import write_report
from riskloom.sources.tables import SERVICES

# An A/B comparison is valid only if both services exceed the minimum success rate. It meets expectations
# if the measured gain is at least GAIN_THRESHOLD times the expected gain.
MIN_COMPARABLE_SUCCESS_PERCENT = 80
GAIN_THRESHOLD = 0.7

# The transform-only service has no retrieval-only counterpart, so its retrieval latency is prorated
# from the baseline service: 3 of a nominal 40 features.
ISOLATED_SERVICE = "premium_only"
ISOLATED_FEATURE_COUNT = 3


def compute_service_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the definition and mean latency (``mean_ms``) of each service that has latency samples."""
    latency_stats = compute_latency_stats(
        read_request_logs(spark, data_dir).dropna(subset="sample"), ["feature_service"]
    )
    return latency_stats.select("feature_service", "mean_ms").join(
        SERVICES.read(spark, data_dir), "feature_service"
    )


def baseline_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's mean latency overhead relative to the fastest service without a transform."""
    services = compute_service_latencies(spark, data_dir)
    baseline = services.where("transform_count = 0").agg(
        F.min(struct("mean_ms", "feature_service"))
    )
    overhead = col("mean_ms") - col("baseline.mean_ms")
    return services.withColumn("baseline", baseline.scalar()).select(
        "feature_service",
        "mean_ms",
        col("baseline.feature_service").alias("baseline_service"),
        overhead.alias("overhead_ms"),
        try_divide(100 * overhead, "baseline.mean_ms").alias("overhead_pct"),
        when(col("transform_count") > 0, overhead / col("transform_count")).alias(
            "overhead_per_transform_ms"
        ),
    )


def transform_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transform overhead relative to the retrieval-only service with the same stored feature count."""
    is_latency_test = col("use_case") == "latency_testing"
    services = compute_service_latencies(spark, data_dir)

    def select_join_side(condition: Column, isolated_pair_service: str) -> DataFrame:
        """Key latency test services matching ``condition`` by feature count, and the named service by "isolated"."""
        feature_count_key = when(
            is_latency_test & condition, col("feature_count").cast("string")
        )
        join_keys = array_compact(
            array(
                feature_count_key,
                when(col("feature_service") == isolated_pair_service, "isolated"),
            )
        )
        return services.select(
            explode(join_keys).alias("pairing"), "feature_service", "mean_ms"
        )

    retrieval_services = select_join_side(
        col("transform_count") == 0, BASELINE_SERVICE
    ).toDF("pairing", "twin_service", "twin_ms")
    prorated_ms = col("twin_ms") / BASELINE_FEATURE_COUNT * ISOLATED_FEATURE_COUNT
    retrieval_ms = when(col("pairing") == "isolated", prorated_ms).otherwise(
        col("twin_ms")
    )
    return (
        select_join_side(col("transform_count") > 0, ISOLATED_SERVICE)
        .join(retrieval_services, "pairing")
        .select(
            "feature_service",
            "twin_service",
            "mean_ms",
            retrieval_ms.alias("retrieval_ms"),
        )
        .withColumn("overhead_ms", col("mean_ms") - col("retrieval_ms"))
        .withColumn("grade", TRANSFORM_GRADES.of(col("overhead_ms")))
    )


def ab_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each rewritten service's latency gain over the service it replaces and write a JSON report."""
    eligible_services = (
        compute_latency_stats(read_request_logs(spark, data_dir), ["feature_service"])
        .where(
            100 * col("successes") > MIN_COMPARABLE_SUCCESS_PERCENT * col("requests")
        )
        .select("feature_service", "mean_ms")
    )
    gain = col("old_ms") - col("new_ms")
    expected_gain = col("expected_gain_ms")
    comparisons = (
        SERVICES.read(spark, data_dir)
        .where("replaces_service IS NOT NULL")
        .join(
            eligible_services.toDF("feature_service", "new_ms"),
            "feature_service",
            "left",
        )
        .join(
            eligible_services.toDF("replaces_service", "old_ms"),
            "replaces_service",
            "left",
        )
        .select(
            "feature_service",
            "replaces_service",
            gain.isNotNull().alias("is_valid"),
            round_binary(gain).alias("improvement_ms"),
            round_binary(try_divide(100 * gain, "old_ms"), 1).alias("improvement_pct"),
            round_binary(gain - expected_gain).alias("vs_expected_ms"),
            (gain >= GAIN_THRESHOLD * expected_gain).alias("meets_expectation"),
        )
    )
    summary = comparisons.agg(
        expr(
            "struct(sum(improvement_ms) AS total_improvement_ms, avg(improvement_pct) AS avg_improvement_pct)"
        )
    )
    report = comparisons.withColumn("overall", summary.scalar()).select(
        *comparisons.columns, "overall.*"
    )
    return write_report(
        report, resolve_output_dir(spark, "reports", output), "ab_comparison"
    )


def scaling_fit(
    spark: SparkSession,
    data_dir: str,
    projections: Sequence[int] = (3, 12, 40, 100, 200),
) -> DataFrame:
    """Regress mean latency on feature count for services without a transform and predict it at other counts."""
    point = struct("feature_count", "mean_ms")
    latency_delta, feature_delta = (
        F.max(point)[name] - F.min(point)[name] for name in ("mean_ms", "feature_count")
    )
    regression = (
        compute_service_latencies(spark, data_dir)
        .where("transform_count = 0")
        .agg(
            count("*").alias("points"),
            when(feature_delta > 0, regr_slope("mean_ms", "feature_count")).alias(
                "slope"
            ),
            when(feature_delta > 0, regr_intercept("mean_ms", "feature_count")).alias(
                "intercept"
            ),
            try_divide(latency_delta, feature_delta).alias("end_point_slope"),
        )
    )
    projected = regression.select(
        explode(lit(list(projections))).alias("projected_features"), "*"
    )
    return projected.withColumn(
        "projected_ms", col("intercept") + col("slope") * col("projected_features")
    )


JOBS = (baseline_overhead, transform_overhead, ab_comparison, scaling_fit)
