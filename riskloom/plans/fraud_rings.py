"""Fraud ring detection over the graph of customers and providers linked by suspicious claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from riskloom.functions.numbers import coalesce_zero
from riskloom.operators.graphs import connected_components
from riskloom.operators.lookup import lookup
from riskloom.plans.claim_features import FRAUD_SCORE_THRESHOLD
from riskloom.session import checkpoint_to_parquet
from riskloom.sources.tables import CLAIMS


def suspicious_claim_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and providers connected by suspicious claims into rings, returning one row per customer.

    A claim is suspicious if its fraud score meets the threshold or it was referred to investigators.
    A ring's ID is its minimum customer ID. Each customer vertex is first contracted into one of its
    providers, so the connected components algorithm runs on the much smaller provider graph.
    """
    is_suspicious = (col("fraud_score") >= FRAUD_SCORE_THRESHOLD) | col("siu_referral")
    edges_df = checkpoint_to_parquet(
        CLAIMS.current(spark, data_dir)
        .where(is_suspicious & col("provider_id").isNotNull())
        .groupBy("customer_id", "provider_id")
        .agg(
            count("*").alias("claims"), F.sum("claim_amount_requested").alias("amount")
        ),
        "suspicious_links",
    )
    min_provider_df = edges_df.groupBy("customer_id").agg(
        F.min("provider_id").alias("provider_id")
    )
    provider_edges_df = lookup(
        edges_df,
        min_provider_df.toDF("customer_id", "target"),
        ["customer_id"],
        "inner",
    )
    components_df = connected_components(
        provider_edges_df.selectExpr("provider_id AS source", "target").distinct()
    )

    def with_ring(df: DataFrame) -> DataFrame:
        joined_df = lookup(
            df, components_df.toDF("provider_id", "ring"), ["provider_id"]
        )
        return joined_df.withColumn("ring", coalesce("ring", "provider_id"))

    ring_stats_df = (
        with_ring(edges_df)
        .groupBy("ring")
        .agg(
            F.min("customer_id").alias("ring_id"),
            count_distinct("customer_id").alias("ring_customers"),
            count_distinct("provider_id").alias("ring_providers"),
            F.sum("claims").alias("ring_claims"),
            coalesce_zero(F.sum("amount")).cast("decimal(25,2)").alias("ring_amount"),
        )
    )
    return lookup(with_ring(min_provider_df), ring_stats_df, ["ring"]).drop(
        "provider_id", "ring"
    )


JOBS = (suspicious_claim_rings,)
