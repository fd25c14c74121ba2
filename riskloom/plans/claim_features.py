"""Per-customer claim features, computed after deduplicating each claim to its latest version."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    least,
    lit,
    try_divide,
    unix_micros,
    when,
)

from riskloom.functions.numbers import coalesce_zero, rounded_quotient, unrounded_mean
from riskloom.functions.times import (
    YEAR,
    from_micros,
    in_trailing_window,
    timestamp_lit,
    within,
)
from riskloom.operators.lookup import shuffled
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.schema import conform_to_schema
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.stages import LoadError
from riskloom.sources.tables import CLAIM_AGGREGATES, CLAIMS, PROFILES
from riskloom.sources.warehouse import Warehouse

FRAUD_SCORE_THRESHOLD = 40

# Maps claim type to line of business. Unlisted types count as auto claims.
LINES_OF_BUSINESS = {
    "Property": "property",
    "Liability": "liability",
    "Medical": "medical",
}

# Defaults: settlement days when none of a customer's claims is settled, and days since last claim when there is none.
ASSUMED_SETTLEMENT_DAYS = 30
NO_CLAIM_SENTINEL_DAYS = 9999

Aggregates = Mapping[str, Column]


def lifetime_aggregates() -> Aggregates:
    """Return aggregate expressions for totals and rates over all of a customer's claims."""
    requested_amount = col("claim_amount_requested")
    claim_count = count("*")
    avg_settlement_days = rounded_quotient(
        F.sum("days_to_settlement"), count("days_to_settlement")
    )
    return {
        "total_claims_lifetime": claim_count,
        "total_claims_amount_lifetime": F.sum(requested_amount),
        "avg_claim_amount": rounded_quotient(
            F.sum(requested_amount), count(requested_amount)
        ),
        "max_claim_amount": F.max(requested_amount),
        "claim_frequency_score": rounded_quotient(least(claim_count, lit(3)), lit(3)),
        "siu_referral_count": count_if("siu_referral"),
        "avg_settlement_days": coalesce(
            avg_settlement_days, lit(ASSUMED_SETTLEMENT_DAYS)
        ),
        "litigation_rate": rounded_quotient(
            count_if("litigation_flag"), count("litigation_flag")
        ),
    }


def recent_aggregates(as_of: datetime) -> Aggregates:
    """Return aggregate expressions for counts and amounts over trailing windows, using 365-day years."""
    in_window = {
        years: in_trailing_window(col("event_timestamp"), years * YEAR, as_of)
        for years in (1, 3, 5)
    }
    counts = {
        f"claims_count_{years}y": count_if(in_window[years]) for years in (1, 3, 5)
    }
    requested_amount = col("claim_amount_requested")
    return counts | {
        f"total_claims_amount_{years}y": F.sum(when(in_window[years], requested_amount))
        for years in (1, 3)
    }


def mix_aggregates(
    lines_of_business: Mapping[str, str] = LINES_OF_BUSINESS,
    fraud_threshold: float = FRAUD_SCORE_THRESHOLD,
) -> Aggregates:
    """Return aggregate expressions for ratios and counts by claim status, fraud indicators and line of business."""

    def fraction_where(condition: Column) -> Column:
        return rounded_quotient(count_if(condition), count("*"))

    approval_ratio = when(
        col("claim_amount_requested") > 0,
        try_divide("claim_amount_approved", "claim_amount_requested"),
    )
    # Each ratio has 18 decimal places. Rounding the mean to 16 removes the error from repeating decimals (e.g. thirds),
    # so that exact ties are still ties for the final half-even rounding.
    mean_ratio = F.round(try_divide(F.sum(approval_ratio), count(approval_ratio)), 16)
    business_line = coalesce(
        *(
            when(col("claim_type") == claim_type, name)
            for claim_type, name in lines_of_business.items()
        ),
        lit("auto"),
    )
    return {
        "pct_claims_approved": fraction_where(col("claim_status") == "Approved"),
        "pct_claims_denied": fraction_where(col("claim_status") == "Denied"),
        "avg_approval_ratio": bround(mean_ratio, 2),
        "fraud_claims_count": count_if(col("fraud_score") >= fraud_threshold),
        "suspicious_claim_ratio": fraction_where(
            col("suspicious_indicators_count") > 0
        ),
        **{
            f"{name}_claims_count": count_if(business_line == name)
            for name in ("auto", "property", "liability", "medical")
        },
    }


def interval_aggregates(as_of: datetime) -> Aggregates:
    """Return aggregate expressions for the calendar days between claims and since the last claim.

    The gaps sum to the span between the first and last claim, so their mean needs no sort.
    """
    filing_date = col("event_timestamp").cast("date")
    return {
        "avg_days_between_claims": rounded_quotient(
            datediff(F.max(filing_date), F.min(filing_date)), count("*") - 1
        ),
        "days_since_last_claim": datediff(
            timestamp_lit(as_of).cast("date"), F.max(filing_date)
        ),
    }


def all_aggregates(as_of: datetime) -> Aggregates:
    """Return aggregate expressions for all 24 features of the claims aggregate table."""
    return {
        **lifetime_aggregates(),
        **recent_aggregates(as_of),
        **mix_aggregates(),
        **interval_aggregates(as_of),
    }


def aggregate_claims_per_customer(
    customers: DataFrame, claims: DataFrame, aggregates: Aggregates, as_of: datetime
) -> DataFrame:
    """Aggregate claims filed by ``as_of`` per customer in a single pass, including customers with no claims."""
    aggregated = (
        claims.where(within(col("event_timestamp"), end=as_of))
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    null_defaults = {"days_since_last_claim": NO_CLAIM_SENTINEL_DAYS}
    feature_exprs = [
        f"CAST(coalesce({name}, {null_defaults.get(name, 0)}) AS {CLAIM_AGGREGATES.columns[name]}) AS {name}"
        for name in aggregates
    ]
    customer_ids = customers.select("customer_id").distinct()
    return customer_ids.join(shuffled(aggregated), "customer_id", "left").selectExpr(
        "customer_id", *feature_exprs
    )


def _load_and_aggregate_claims(
    spark: SparkSession, data_dir: str, aggregates: Aggregates, as_of: datetime
) -> DataFrame:
    return aggregate_claims_per_customer(
        PROFILES.read(spark, data_dir),
        CLAIMS.current(spark, data_dir),
        aggregates,
        as_of,
    )


def claims_features(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute each customer's lifetime claim count, amounts, referrals, settlement time and litigation rate."""
    return _load_and_aggregate_claims(spark, data_dir, lifetime_aggregates(), as_of)


def claims_trailing(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute each customer's trailing claim counts (1, 3 and 5 years) and amounts (1 and 3 years)."""
    return _load_and_aggregate_claims(spark, data_dir, recent_aggregates(as_of), as_of)


def claims_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute each customer's claim breakdown by status, fraud indicators and line of business."""
    return _load_and_aggregate_claims(spark, data_dir, mix_aggregates(), as_of)


def claim_intervals(
    spark: SparkSession, data_dir: str, as_of: datetime = BUSINESS_DATE
) -> DataFrame:
    """Compute each customer's mean days between claims and days since the last claim."""
    return _load_and_aggregate_claims(
        spark, data_dir, interval_aggregates(as_of), as_of
    )


def claims_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded all-time claim totals and means for each customer with at least one claim."""
    return (
        CLAIMS.current(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_claims"),
            coalesce_zero(F.sum("claim_amount_requested")).alias("total_amount"),
            unrounded_mean("claim_amount_requested").alias("avg_amount"),
            F.max("claim_amount_requested").alias("max_amount"),
            coalesce_zero(F.sum("claim_amount_approved")).alias("approved_amount"),
            count_if("siu_referral").alias("siu_count"),
            unrounded_mean("fraud_score").alias("avg_fraud_score"),
            avg("days_to_settlement").alias("avg_settlement"),
            avg(col("litigation_flag").cast("int")).alias("litigation_rate"),
        )
    )


def claims_aggregations_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = BUSINESS_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Write the 27-column claims aggregate table, check that it has one row per customer, and return it.

    Overwrites any previous build, in the warehouse ``namespace`` if one is given and otherwise in ``output``.
    """
    features = _load_and_aggregate_claims(
        spark, data_dir, all_aggregates(as_of), as_of
    ).withColumns(
        {
            "event_timestamp": timestamp_lit(as_of),
            "created_at": from_micros(unix_micros(current_timestamp())),
        }
    )
    conformed = conform_to_schema(
        features, CLAIM_AGGREGATES.columns, CLAIM_AGGREGATES.name
    )
    if namespace:
        warehouse = Warehouse(spark, namespace)
        warehouse.recreate(CLAIM_AGGREGATES)
        warehouse.fill(CLAIM_AGGREGATES, conformed)
        table = warehouse.source(CLAIM_AGGREGATES).read(spark)
    else:
        table = write_dataset(
            conformed,
            resolve_output_dir(spark, "claims", output),
            CLAIM_AGGREGATES.name,
        )
    if duplicate := table.groupBy("customer_id").count().where("count > 1").first():
        raise LoadError(
            f"{CLAIM_AGGREGATES.name} has more than one row for {duplicate.customer_id}"
        )
    return table


JOBS = (
    claims_features,
    claims_trailing,
    claims_mix,
    claim_intervals,
    claims_rollup,
    claims_aggregations_build,
)
