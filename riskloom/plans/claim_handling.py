"""Claim enrichment for adjusters: history features, settlement amounts, fraud signals and triage priority."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, least, lit, lower, size, trim, when

from riskloom.functions.bands import Bands
from riskloom.functions.numbers import clamp, coalesce_zero
from riskloom.functions.scorecards import Rule, points, reasons
from riskloom.functions.times import DAY, YEAR
from riskloom.operators.lookup import lookup
from riskloom.operators.point_in_time import (
    HistorySpec,
    point_in_time_join,
    point_in_time_timeline,
)
from riskloom.operators.timeline import Slicing
from riskloom.operators.trailing import (
    TrailingAggregate,
    build_trailing_timeline,
    with_trailing_aggregates,
)
from riskloom.operators.versions import newest
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.plans.claim_features import (
    FRAUD_SCORE_THRESHOLD,
    all_aggregates,
    claims_aggregations_build,
    aggregate_claims_per_customer,
)
from riskloom.session import checkpoint_to_parquet
from riskloom.sources.tables import CLAIMS, LABS, PROFILES, PROVIDERS, RISK

ASSESSMENT_COLUMNS = (
    "claim_id",
    "customer_id",
    "claim_type",
    "claim_amount_requested",
    "claim_status",
    "fraud_score",
)
HISTORY_FEATURES = (
    "total_claims_lifetime",
    "claims_count_1y",
    "claims_count_3y",
    "total_claims_amount_1y",
    "avg_claim_amount",
    "fraud_claims_count",
    "suspicious_claim_ratio",
    "avg_settlement_days",
)

# Roughly 10% of customers and providers have a fraud risk score at or above this threshold.
ELEVATED_FRAUD_THRESHOLD = 20

FRAUD_SIGNALS = (
    Rule("high_fraud_score", 30, f"fraud_score >= {FRAUD_SCORE_THRESHOLD}"),
    Rule(
        "raised_fraud_score",
        15,
        f"fraud_score >= 25 AND fraud_score < {FRAUD_SCORE_THRESHOLD}",
    ),
    Rule("several_suspicious_details", 20, "suspicious_indicators_count >= 2"),
    Rule("one_suspicious_detail", 10, "suspicious_indicators_count = 1"),
    Rule(
        "amount_in_whole_thousands",
        5,
        "claim_amount_requested > 0 AND claim_amount_requested % 1000 = 0",
    ),
    Rule("attorney_without_injury", 5, "attorney_represented AND NOT injury_flag"),
    Rule("soon_after_another_claim", 5, "prior_claims_30d >= 1"),
    Rule("frequent_claimant", 10, "prior_claims_1y >= 3"),
    Rule(
        "far_above_own_history",
        5,
        "prior_mean_amount > 0 AND claim_amount_requested > 5 * prior_mean_amount",
    ),
    Rule("risky_customer", 10, f"customer_fraud_risk >= {ELEVATED_FRAUD_THRESHOLD}"),
    Rule("risky_provider", 15, f"provider_fraud_risk >= {ELEVATED_FRAUD_THRESHOLD}"),
    Rule("investigated_provider", 5, "siu_investigation_count >= 2"),
    Rule("suspended_provider", 15, "suspended_flag"),
)
FRAUD_LEVELS = Bands(((">=", 45, "high"), (">=", 25, "medium")), "low")

OPEN_STATUSES = ("pending", "under review")
TRIAGE_RULES = {
    "severity_points": (
        Rule("fatality", 50, "fatality_flag"),
        Rule("injury", 15, "injury_flag"),
        Rule("very_large_amount", 25, "claim_amount_requested >= 50000"),
        Rule(
            "large_amount",
            12,
            "claim_amount_requested >= 10000 AND claim_amount_requested < 50000",
        ),
        Rule("legal_action", 10, "litigation_flag OR attorney_represented"),
        Rule("many_parties", 5, "num_parties_involved >= 3"),
    ),
    "fraud_points": (
        Rule("high_fraud_score", 15, f"fraud_score >= {FRAUD_SCORE_THRESHOLD}"),
        Rule("several_suspicious_details", 8, "suspicious_indicators_count >= 2"),
        Rule(
            "doubtful_provider",
            7,
            f"suspended_flag OR provider_fraud_risk >= {ELEVATED_FRAUD_THRESHOLD}",
        ),
    ),
    "health_points": (
        Rule("poor_health", 10, "is_bodily AND overall_health_score < 55"),
        Rule("abnormal_lab_results", 5, "is_bodily AND num_abnormal_results >= 3"),
    ),
    "workload_points": (Rule("overloaded_adjuster", 10, "adjuster_workload >= 35"),),
}
PRIORITIES = Bands(
    ((">=", 50, "urgent"), (">=", 30, "high"), (">=", 10, "normal")), "low"
)


def _join_claim_history(claims: DataFrame, aggregates: DataFrame) -> DataFrame:
    features = aggregates.select("customer_id", *HISTORY_FEATURES)
    return lookup(claims.select(*ASSESSMENT_COLUMNS), features, ["customer_id"])


def claims_batch_assessment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Write the per-customer claim aggregates and join them to each claim."""
    return _join_claim_history(
        CLAIMS.current(spark, data_dir),
        claims_aggregations_build(spark, data_dir, output, as_of),
    )


def first_claims_batch(
    spark: SparkSession, data_dir: str, count: int = 5, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Assess the ``count`` claims with the lowest IDs as a smoke test of a data load.

    Features cover the full history of those claims' customers. Only claims that belonged to them in any version
    are shuffled. The small intermediate results are checkpointed first so that Spark has accurate size estimates.
    """
    raw_claims = CLAIMS.read(spark, data_dir)

    def get_latest_claims(claim_ids: DataFrame) -> DataFrame:
        return newest(
            lookup(raw_claims, claim_ids, ["claim_id"], "left_semi"), ["claim_id"]
        )

    def filter_to_selected_customers(df: DataFrame) -> DataFrame:
        return lookup(
            df, selected_claims.select("customer_id"), ["customer_id"], "left_semi"
        )

    lowest_ids = (
        raw_claims.select("claim_id").distinct().orderBy("claim_id").limit(count)
    )
    selected_claims = checkpoint_to_parquet(
        get_latest_claims(lowest_ids).select(*ASSESSMENT_COLUMNS), "chosen_claims"
    )
    related_claim_ids = checkpoint_to_parquet(
        filter_to_selected_customers(raw_claims).select("claim_id").distinct(),
        "claim_ids",
    )
    customers = filter_to_selected_customers(PROFILES.read(spark, data_dir))
    return _join_claim_history(
        selected_claims,
        aggregate_claims_per_customer(
            customers,
            get_latest_claims(related_claim_ids),
            all_aggregates(as_of),
            as_of,
        ),
    )


def claim_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested, approved and payable amounts for each claim with adjuster-proposed ratios.

    The requested amount is clamped to [100, 500000] and the approval ratio to [0, 1]. Each amount is rounded
    once from the exact product, using half-even rounding.
    """
    requested = clamp(col("claim_amount_requested"), 100, 500000)
    approved = requested * clamp(col("approval_ratio"), 0, 1)
    amounts = {
        "requested": requested,
        "approved": approved,
        "paid": approved * col("paid_ratio"),
    }
    rounded_amounts = [
        bround(amounts[name], 2).cast("decimal(15,2)").alias(f"settlement_{name}")
        for name in amounts
    ]
    return (
        CLAIMS.current(spark, data_dir)
        .where("approval_ratio IS NOT NULL")
        .select("claim_id", *rounded_amounts)
    )


def claims_fraud_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's fraud signals, indicator score (0-100) and fraud level.

    The customer's prior claims and bureau score and the provider's record are taken as of the filing time.
    The SIU referral flag is not an input, so it can be used as a label to evaluate the score.
    """
    return fraud_signals(
        *(table.read(spark, data_dir) for table in (CLAIMS, RISK, PROVIDERS))
    )


def fraud_signals(
    claims: DataFrame, risk: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute the ``claims_fraud_indicators`` output from the claim, risk assessment and provider histories."""
    time_column = "event_timestamp"
    base_columns = ["claim_id", "customer_id", "provider_id", time_column]
    detail_columns = "claim_amount_requested fraud_score suspicious_indicators_count attorney_represented injury_flag".split()
    prior_aggregates = [
        TrailingAggregate("prior_claims_30d", "count", 30 * DAY),
        TrailingAggregate("prior_claims_1y", "count", YEAR),
        TrailingAggregate("prior_mean_amount", "avg", None, "claim_amount_requested"),
    ]
    history_specs = {
        "customer_id": HistorySpec(
            risk,
            ["fraud_risk_score"],
            renamed={"fraud_risk_score": "customer_fraud_risk"},
        ),
        "provider_id": HistorySpec(
            providers,
            ["fraud_risk_score", "siu_investigation_count", "suspended_flag"],
            renamed={"fraud_risk_score": "provider_fraud_risk"},
        ),
    }
    claim_keys = claims.select(*base_columns)
    timelines = {
        key: [point_in_time_timeline(claim_keys, key, time_column, spec)]
        for key, spec in history_specs.items()
    }
    timelines["customer_id"].append(
        build_trailing_timeline(
            claim_keys, "customer_id", time_column, prior_aggregates, include_now=False
        )
    )
    slicings = Slicing.plan_each(timelines)

    df = newest(claims, ["claim_id"]).select(*base_columns, *detail_columns)
    df = with_trailing_aggregates(
        df,
        ["customer_id"],
        time_column,
        prior_aggregates,
        False,
        claim_keys,
        slicings["customer_id"],
    )
    for key, spec in history_specs.items():
        df = point_in_time_join(
            df, [key], time_column, [spec], claim_keys, slicings[key]
        )
    return (
        df.select(
            *base_columns,
            "prior_claims_30d",
            "prior_claims_1y",
            "customer_fraud_risk",
            "provider_fraud_risk",
            reasons(FRAUD_SIGNALS).alias("signals"),
            least(points(FRAUD_SIGNALS), lit(100)).alias("indicator_score"),
        )
        .withColumn("fraud_level", FRAUD_LEVELS.of(col("indicator_score")))
        .withColumn("signal_count", size("signals"))
    )


def claim_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each open claim a priority score (0-100), a handling queue and reason codes.

    Lab results apply only to medical and injury claims. A claim with an overloaded adjuster scores higher
    because it is likely to be delayed, and is proposed for reassignment if its priority is high or urgent.
    """
    return triage_claims(
        *(table.current(spark, data_dir) for table in (CLAIMS, LABS, PROVIDERS))
    )


def triage_claims(
    claims: DataFrame, labs: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute the ``claim_triage`` output from the latest claim, lab result and provider records."""
    claims = claims.where(lower(trim("claim_status")).isin(*OPEN_STATUSES))
    labs = labs.select("customer_id", "overall_health_score", "num_abnormal_results")
    providers = providers.selectExpr(
        "provider_id", "suspended_flag", "fraud_risk_score AS provider_fraud_risk"
    )
    is_high_priority = col("priority_level").isin("urgent", "high")
    is_small_claim = coalesce_zero("claim_amount_requested").between(0.01, 2500)
    queue = (
        when(col("fraud_points") >= 15, "investigation")
        .when(
            is_high_priority
            & ((col("workload_points") > 0) | col("adjuster_id").isNull()),
            "reassign",
        )
        .when(is_high_priority, "senior_adjuster")
        .when(
            is_small_claim & (col("severity_points") + col("fraud_points") == 0),
            "fast_track",
        )
        .otherwise("standard")
    )
    return (
        claims.withColumn(
            "is_bodily", col("injury_flag") | (lower(trim("claim_type")) == "medical")
        )
        .transform(lookup, labs, ["customer_id"])
        .transform(lookup, providers, ["provider_id"])
        .withColumns({name: points(rules) for name, rules in TRIAGE_RULES.items()})
        .withColumn("priority", least(sum(map(col, TRIAGE_RULES)), lit(100)))
        .withColumn("priority_level", PRIORITIES.of(col("priority")))
        .select(
            "claim_id",
            "customer_id",
            "adjuster_id",
            *TRIAGE_RULES,
            "priority",
            "priority_level",
            queue.alias("queue"),
            reasons([rule for rules in TRIAGE_RULES.values() for rule in rules]).alias(
                "reasons"
            ),
        )
    )


JOBS = (
    claims_batch_assessment,
    first_claims_batch,
    claim_settlement,
    claims_fraud_indicators,
    claim_triage,
)
