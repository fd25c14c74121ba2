"""Provider features derived from claims: claim volume, billing and referral network metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

from riskloom.functions.numbers import unrounded_mean
from riskloom.functions.times import timestamp_lit, month_start, within
from riskloom.operators.graphs import page_rank
from riskloom.operators.lookup import lookup, shuffled
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.session import checkpoint_to_parquet, resolve_output_dir, write_dataset
from riskloom.sources.tables import CLAIMS, PROVIDER_FEATURES, PROVIDERS

# HyperLogLog sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _group_by_provider_and_month(claims: DataFrame) -> GroupedData:
    month = month_start(col("event_timestamp")).alias("month_start")
    return claims.where("provider_id IS NOT NULL").groupBy("provider_id", month)


def compute_monthly_activity(claims: DataFrame) -> DataFrame:
    """Compute claim count, distinct patient count and mean claim amount per provider and calendar month."""
    return _group_by_provider_and_month(claims).agg(
        count("*").alias("claims_volume_monthly"),
        count_distinct("customer_id").alias("unique_patients_monthly"),
        unrounded_mean("claim_amount_requested").alias("avg_claim_amount"),
    )


def estimate_distinct_patients(
    monthly_sketches: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate distinct patients per month and over the trailing ``months`` using only the monthly sketches."""
    month_index = year("month_start") * 12 + F.month("month_start")
    # Window partitions stay small: each provider has one row per month, regardless of claim volume.
    trailing_window = (
        Window.partitionBy("provider_id")
        .orderBy(month_index)
        .rangeBetween(1 - months, 0)
    )
    return monthly_sketches.select(
        "provider_id",
        "month_start",
        "claims_volume_monthly",
        hll_sketch_estimate("patients").alias("unique_patients_monthly"),
        hll_sketch_estimate(hll_union_agg("patients").over(trailing_window)).alias(
            f"unique_patients_{months}m"
        ),
    )


def compare_billing_to_baseline(claims: DataFrame) -> DataFrame:
    """Compare each provider's billed total with the total expected from the mean amount per claim type.

    Only claims with a positive requested amount are included.
    """
    billing = (
        claims.where("provider_id IS NOT NULL AND claim_amount_requested > 0")
        .groupBy("provider_id", "claim_type")
        .agg(
            count("*").alias("claims"), F.sum("claim_amount_requested").alias("billed")
        )
    )
    baselines = billing.groupBy("claim_type").agg(
        (F.sum("billed").cast("double") / F.sum("claims")).alias("norm")
    )
    return (
        lookup(billing, baselines, ["claim_type"], match_nulls=True)
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("billed").cast("decimal(25,2)").alias("billed_amount"),
            F.sum(col("claims") * col("norm")).alias("expected_amount"),
        )
        .withColumn(
            "billing_anomaly_score", col("billed_amount") / col("expected_amount")
        )
    )


class ReferralNetwork:
    """Directed graph of referrals between the given providers, with edges weighted by claim count."""

    def __init__(self, claims: DataFrame, providers: DataFrame):
        self.nodes = providers.selectExpr("provider_id AS node").distinct()
        self.edges = (
            claims.where("referring_provider_id <> provider_id")
            .groupBy(
                col("referring_provider_id").alias("source"),
                col("provider_id").alias("target"),
            )
            .agg(count("*").alias("weight"))
            .transform(lookup, shuffled(self.nodes.toDF("source")), ["source"], "inner")
            .transform(lookup, shuffled(self.nodes.toDF("target")), ["target"], "inner")
        )

    def counts(self) -> DataFrame:
        """Count each provider's inbound and outbound referrals and distinct partners in either direction."""
        endpoints = self.edges.selectExpr(
            "stack(2, target, source, weight, 0L, source, target, 0L, weight) AS (provider_id, partner, received, sent)"
        )
        counts = endpoints.groupBy("provider_id").agg(
            F.sum("received").alias("referral_count_to"),
            F.sum("sent").alias("referral_count_from"),
            count_distinct("partner").alias("referral_partners"),
        )
        return (
            self.nodes.toDF("provider_id")
            .join(shuffled(counts), "provider_id", "left")
            .fillna(0)
        )

    def centrality(self) -> DataFrame:
        """Compute each provider's PageRank, both raw and normalized by the maximum rank."""
        return page_rank(self.nodes, self.edges).toDF(
            "provider_id", "page_rank", "network_centrality_score"
        )


def provider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's monthly claim count, distinct patient count and mean claim amount."""
    return compute_monthly_activity(CLAIMS.current(spark, data_dir))


def approx_provider_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per provider and estimate monthly and trailing 12-month distinct patients."""
    monthly_sketches = _group_by_provider_and_month(
        CLAIMS.current(spark, data_dir)
    ).agg(
        count("*").alias("claims_volume_monthly"),
        # Hash the IDs because the sketch would ignore an empty string.
        hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION).alias("patients"),
    )
    stored_sketches = write_dataset(
        monthly_sketches,
        resolve_output_dir(spark, "providers", output),
        "patient_sketches",
    )
    return estimate_distinct_patients(stored_sketches)


def provider_billing_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's ratio of billed to expected amount, based on all-provider means per claim type."""
    providers = PROVIDERS.current(spark, data_dir).select(
        "provider_id", "network_status", "suspended_flag"
    )
    return compare_billing_to_baseline(CLAIMS.current(spark, data_dir)).join(
        providers, "provider_id", "left"
    )


def provider_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound referrals, outbound referrals and distinct partners for each provider in the directory."""
    return ReferralNetwork(
        CLAIMS.current(spark, data_dir), PROVIDERS.read(spark, data_dir)
    ).counts()


def provider_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute referral network PageRank centrality, scaled from 0 to 1, for each provider in the directory."""
    return ReferralNetwork(
        CLAIMS.current(spark, data_dir), PROVIDERS.read(spark, data_dir)
    ).centrality()


def provider_features_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Write the provider feature table from the provider directory and the claims filed up to ``as_of``.

    Claim volume, patient count and mean claim amount cover the last complete calendar month. Every row is
    timestamped ``as_of`` so that point-in-time joins cannot leak these values into earlier events.
    """
    claim_columns = "provider_id referring_provider_id customer_id claim_type claim_amount_requested event_timestamp".split()
    filed_claims = CLAIMS.current(spark, data_dir).where(
        within(col("event_timestamp"), end=as_of)
    )
    claims = checkpoint_to_parquet(filed_claims.select(*claim_columns), "claims")
    providers = PROVIDERS.current(spark, data_dir, as_of)
    network = ReferralNetwork(claims, providers)
    last_month = add_months(month_start(timestamp_lit(as_of)), -1)
    feature_dfs = (
        compute_monthly_activity(claims)
        .where(col("month_start") == last_month)
        .drop("month_start"),
        compare_billing_to_baseline(claims).select(
            "provider_id", "billing_anomaly_score"
        ),
        network.counts(),
        network.centrality().drop("page_rank"),
    )
    result = providers.drop("row_id").withColumns(
        {"event_timestamp": timestamp_lit(as_of), "created_at": timestamp_lit(as_of)}
    )
    for feature_df in feature_dfs:
        result = result.join(shuffled(feature_df), "provider_id", "left")
    result = result.fillna(0, ["claims_volume_monthly", "unique_patients_monthly"])
    return write_dataset(
        result, resolve_output_dir(spark, "providers", output), PROVIDER_FEATURES.name
    )


JOBS = (
    provider_activity,
    approx_provider_patients,
    provider_billing_anomaly,
    provider_referrals,
    provider_centrality,
    provider_features_build,
)
