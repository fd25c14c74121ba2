"""Customer risk scoring, underwriting decisions, and the end-to-end underwriting pipeline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from riskloom.functions import rating, underwriting
from riskloom.functions.tiers import risk_from_credit, with_credit_tier, with_risk_tiers
from riskloom.functions.times import DAY, naive_utc
from riskloom.plans.catalog import (
    BUSINESS_DATE,
    CUSTOMER_VIEW,
    PREMIUM_TRANSFORM,
    RATING_FEATURES,
    customer_feature_refs,
    build_insurance_catalog,
)
from riskloom.plans.quoting import serve_quotes
from riskloom.session import resolve_output_dir, run_concurrently
from riskloom.sources.stages import Stages
from riskloom.sources.tables import CREDIT, PROFILES, QUOTES, RISK
from riskloom.store import FeatureStore


def credit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's risk score and tiers from their latest credit score, or the default if it is missing."""
    customers_df = PROFILES.read(spark, data_dir).select("customer_id").distinct()
    return (
        customers_df.join(CREDIT.current(spark, data_dir), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("credit_score", lit(rating.INPUT_DEFAULTS["credit_score"])).alias(
                "credit_score"
            ),
            col("credit_score").isNull().alias("defaulted"),
        )
        .transform(with_credit_tier)
        .withColumn("risk_score", risk_from_credit(col("credit_score")))
        .transform(with_risk_tiers, "risk_score")
    )


def underwriting_decision(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Return each quote's decision (accept, refer or decline), risk score, reasons and premium (null if declined)."""
    offered_premium = when(
        col("decision") != "decline", col(rating.ANNUAL_PREMIUM_COLUMN)
    ).alias("offered_annual_premium")
    decisions_df = serve_quotes(spark, data_dir, "underwriting_decision", snapshots)
    return decisions_df.select(
        "request_id", "customer_id", *underwriting.OUTPUTS, offered_premium
    )


def underwriting_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    end: datetime = BUSINESS_DATE,
    lookback: timedelta = 30 * DAY,
) -> DataFrame:
    """Ingest the customer extracts, materialize the customer view, price every request, and aggregate by tier.

    Each stage commits under a run ID derived from ``end``. Rerunning with the same ``output`` and
    ``end`` skips the completed stages.
    """
    output = resolve_output_dir(spark, "underwriting", output)
    stages = Stages(spark, output, f"until-{naive_utc(end):%Y%m%dT%H%M%S.%f}")
    run_concurrently(
        spark,
        lambda table: stages.load(table, table.read(spark, data_dir)),
        (PROFILES, CREDIT, RISK),
    )

    store = FeatureStore(
        spark, build_insurance_catalog(stages.history), f"{output}/snapshots"
    )
    store.materialize_all(end - lookback, end, [CUSTOMER_VIEW])

    def price_quotes() -> DataFrame:
        feature_refs = customer_feature_refs([*RATING_FEATURES, "underwriting_tier"])
        requests_df = store.within(end - lookback, end).latest(
            QUOTES.read(spark, data_dir), feature_refs, found="found"
        )
        tier = when(
            col("found"), coalesce("underwriting_tier", lit("unscored"))
        ).otherwise("unknown")
        return PREMIUM_TRANSFORM.apply(requests_df).select(
            "request_id", "customer_id", tier.alias("tier"), *rating.OUTPUT_TYPES
        )

    annual_premium = col(rating.ANNUAL_PREMIUM_COLUMN).cast("decimal(15,2)")
    return (
        stages.table(f"priced_quotes/{stages.run}", price_quotes)
        .groupBy("tier")
        .agg(
            count("*").alias("quotes"),
            count_distinct("customer_id").alias("customers"),
            F.sum(annual_premium).alias("total_annual_premium"),
            F.min(annual_premium).alias("min_annual_premium"),
            F.max(annual_premium).alias("max_annual_premium"),
        )
    )


JOBS = (credit_risk_scores, underwriting_decision, underwriting_end_to_end)
