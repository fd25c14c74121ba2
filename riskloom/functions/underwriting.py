"""Request-time underwriting risk scoring and decision rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, when

from riskloom.functions.evaluation import with_pushdown_barrier
from riskloom.functions.numbers import clamp
from riskloom.functions.scorecards import Rule, points, reasons
from riskloom.functions.tiers import (
    UNDERWRITING_TIERS,
    risk_from_credit,
    valid_credit_score,
)

BUREAU_WEIGHT = 0.7

# Point adjustments applied to the weighted average of the bureau score and credit risk.
ADJUSTMENT_RULES = (
    Rule("dui", 15, "dui_flag"),
    Rule("repeated_accidents", 10, "at_fault_accidents_3y >= 2"),
    Rule("repeated_violations", 6, "driving_violations_3y >= 3"),
    Rule("frequent_claims", 8, "num_claims_3y >= 3"),
    Rule("bankruptcy", 8, "bankruptcy_flag"),
    Rule("coverage_lapse", 4, "prior_coverage_lapse"),
    Rule(
        "young_motorist",
        5,
        "age BETWEEN 16 AND 24 AND lower(trim(policy_type)) = 'auto'",
    ),
    Rule(
        "widely_shared_vehicle",
        3,
        "additional_drivers >= 3 AND lower(trim(policy_type)) = 'auto'",
    ),
    Rule("high_coverage", 4, "nanvl(requested_coverage, 0) > 800000"),
    Rule("high_deductible", -3, "nanvl(requested_deductible, 0) >= 2000"),
    Rule("long_tenure", -3, "customer_tenure_months >= 60"),
)

# Conditions that prevent a quote from being accepted without underwriter review, regardless of its score.
REFERRAL_RULES = (
    Rule("no_risk_data", 0, "underwriting_risk_score IS NULL"),
    Rule("no_profile_data", 0, "age IS NULL AND customer_tenure_months IS NULL"),
    Rule("implausible_age", 0, "age NOT BETWEEN 16 AND 110"),
    Rule(
        "unusual_coverage",
        0,
        "NOT coalesce(requested_coverage, 0) BETWEEN 1 AND 2000000",
    ),
    Rule("negative_deductible", 0, "requested_deductible < 0"),
    Rule("fraud_risk", 0, "fraud_risk_score >= 30"),
)

FEATURE_INPUTS = (
    "age",
    "customer_tenure_months",
    "credit_score",
    "bankruptcy_flag",
    "prior_coverage_lapse",
    "overall_risk_score",
    "fraud_risk_score",
    "num_claims_3y",
    "driving_violations_3y",
    "at_fault_accidents_3y",
    "dui_flag",
)
OUTPUTS = {
    "underwriting_risk_score": "double",
    "quote_tier": "string",
    "decision": "string",
    "reasons": "array<string>",
}


def decide(rows: DataFrame) -> DataFrame:
    """Add the 0-100 risk score, quote tier, underwriting decision and reason codes.

    Quotes in the ``decline`` tier are declined. Other quotes are referred to an underwriter if they are in the
    ``substandard`` tier or match a referral rule. A customer with neither a bureau score nor a valid credit
    score gets a null score and is referred rather than rated on default values.
    """
    bureau_score = col("overall_risk_score").cast("decimal(5,1)").cast("double")
    credit_risk = risk_from_credit(valid_credit_score(col("credit_score"))).cast(
        "double"
    )
    base_score = coalesce(
        BUREAU_WEIGHT * bureau_score + (1 - BUREAU_WEIGHT) * credit_risk,
        bureau_score,
        credit_risk,
    )
    tier = col("quote_tier")
    referral_reasons = reasons(REFERRAL_RULES)
    decision = when(tier == "decline", "decline").when(
        (tier == "substandard") | (size(referral_reasons) > 0), "refer"
    )
    return (
        rows.withColumn(
            "underwriting_risk_score",
            with_pushdown_barrier(base_score + points(ADJUSTMENT_RULES)),
        )
        .withColumn(
            "underwriting_risk_score",
            F.round(clamp(col("underwriting_risk_score"), 0.0, 100.0), 2),
        )
        .withColumn("quote_tier", UNDERWRITING_TIERS.of(col("underwriting_risk_score")))
        .withColumns(
            {
                "decision": decision.otherwise("accept"),
                "reasons": reasons((*REFERRAL_RULES, *ADJUSTMENT_RULES)),
            }
        )
    )
