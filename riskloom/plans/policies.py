"""Policy premiums, renewal adjustments and loss ratios."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    substring,
    trim,
    try_divide,
    upper,
)

from riskloom.functions import rating
from riskloom.functions.bands import Bands
from riskloom.functions.numbers import clamp, coalesce_zero, rounded_quotient
from riskloom.functions.tiers import UNDERWRITING_TIERS, valid_credit_score
from riskloom.functions.times import YEAR, in_trailing_window, parse_date
from riskloom.operators.lookup import lookup
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.sources.tables import CLAIMS, CREDIT, POLICIES, RISK

# Premium multipliers by recent claim count: a no-claims bonus for zero claims, otherwise a surcharge.
CLAIMS_FACTORS = Bands((("==", 0, 0.95), ("==", 1, 1.05), ("==", 2, 1.2)), 1.4)


def with_policy_terms(policies_df: DataFrame) -> DataFrame:
    """Add the product code, start date and premiums. Each premium is rounded once from the exact annual amount."""
    annual_premium = col("coverage_amount") * col("premium_rate")
    return policies_df.withColumns(
        {
            "premium_monthly": rounded_quotient(annual_premium, lit(12)).cast(
                "decimal(18,2)"
            ),
            "premium_annual": bround(annual_premium, 2).cast("decimal(18,2)"),
            "product_code": concat(
                upper(substring("policy_type", 1, 3)),
                col("product_number").cast("string"),
            ),
            "start_date": parse_date(col("policy_start_date")),
        }
    )


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's monthly and annual premium, product code and start date. Invalid inputs yield nulls."""
    terms_df = with_policy_terms(POLICIES.current(spark, data_dir))
    return terms_df.select(
        "policy_id", "premium_monthly", "premium_annual", "product_code", "start_date"
    )


def policy_premium_adjustments(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute each policy's renewal premium, adjusted for discounts, credit score and trailing three-year claim count.

    Policies, claims and credit are read at the ``as_of`` point in time. Denied claims are excluded, ignoring case and
    surrounding spaces in the status. No adjustment is made for a null discount or a null or out-of-range credit score.
    """
    is_denied = lower(trim("claim_status")).eqNullSafe("denied")
    claim_counts_df = (
        CLAIMS.current(spark, data_dir, as_of)
        .where(in_trailing_window(col("event_timestamp"), 3 * YEAR, as_of) & ~is_denied)
        .groupBy("policy_id")
        .count()
    )
    credit_score = valid_credit_score(col("credit_score")).alias("credit_score")
    credit_scores_df = CREDIT.current(spark, data_dir, as_of).select(
        "customer_id", credit_score
    )
    factors = {
        "discount_factor": 1 - clamp(coalesce_zero("total_discount_pct"), 0, 100) / 100,
        "credit_factor": rating.CREDIT_FACTORS.of(
            rating.input_or_default(col("credit_score"), "credit_score")
        ),
        "claims_factor": CLAIMS_FACTORS.of(coalesce_zero("count")),
    }
    renewal_premium = math.prod(map(col, factors), start=col("premium_annual"))
    return (
        with_policy_terms(POLICIES.current(spark, data_dir, as_of))
        .join(claim_counts_df, "policy_id", "left")
        .transform(lookup, credit_scores_df, ["customer_id"])
        .withColumns(
            {name: factor.cast("decimal(5,4)") for name, factor in factors.items()}
        )
        .select("policy_id", "customer_id", "premium_annual", *factors)
        .withColumn("renewal_premium", bround(renewal_premium, 2).cast("decimal(18,2)"))
    )


def loss_ratio_by_tier(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute the ratio of trailing-year paid claims to annual premium, by policy type and underwriting tier.

    Claims are aggregated per policy before the join to avoid fan-out, so each premium is counted once.
    """
    losses_df = (
        CLAIMS.current(spark, data_dir)
        .where(in_trailing_window(col("event_timestamp"), YEAR, as_of))
        .groupBy("policy_id")
        .agg(count("*").alias("claims"), F.sum("claim_amount_paid").alias("paid"))
    )
    risk_scores_df = RISK.current(spark, data_dir).select(
        "customer_id", "overall_risk_score"
    )
    tier = coalesce(UNDERWRITING_TIERS.of(col("overall_risk_score")), lit("unscored"))
    return (
        with_policy_terms(POLICIES.current(spark, data_dir))
        .join(losses_df, "policy_id", "left")
        .transform(lookup, risk_scores_df, ["customer_id"])
        .groupBy("policy_type", tier.alias("underwriting_tier"))
        .agg(
            count("*").alias("policies"),
            coalesce_zero(F.sum("premium_annual")).alias("annual_premium"),
            coalesce_zero(F.sum("claims")).alias("claims"),
            coalesce_zero(F.sum("paid")).cast("decimal(25,2)").alias("paid_amount"),
        )
        .withColumn(
            "loss_ratio",
            try_divide(col("paid_amount").cast("double"), "annual_premium"),
        )
    )


JOBS = (policy_terms, policy_premium_adjustments, loss_ratio_by_tier)
