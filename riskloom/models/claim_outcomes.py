"""Claim outcome models: referral to the special investigations unit (SIU) and expected payout."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from riskloom.functions.numbers import clamp
from riskloom.functions.times import timestamp_lit
from riskloom.models.quality import evaluate_classifier
from riskloom.models.training import (
    ModelInputs,
    fit_classifier,
    fit_median_regressor,
    with_prediction,
    with_probability,
)
from riskloom.operators.point_in_time import HistorySpec, point_in_time_join
from riskloom.operators.versions import newest
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.reports import write_report
from riskloom.sources.tables import CLAIMS, PROVIDERS

DEFAULT_SPLIT_TIME = datetime(2024, 7, 1)

# Claim columns available at filing time.
_FILING_TIME_COLUMNS = (
    "claim_type",
    "claim_subtype",
    "claim_amount_requested",
    "injury_flag",
    "attorney_represented",
    "num_parties_involved",
    "fraud_score",
    "suspicious_indicators_count",
)
_CLAIM_NUMERIC_FEATURES = (
    "fraud_score",
    "suspicious_indicators_count",
    "attorney_represented",
    "injury_flag",
    "num_parties_involved",
    "log1p(abs(claim_amount_requested))",
)
_PROVIDER_FEATURES = (
    "fraud_risk_score",
    "siu_investigation_count",
    "quality_score",
    "suspended_flag",
)

REFERRAL_INPUTS = ModelInputs(
    numbers=(*_CLAIM_NUMERIC_FEATURES, *_PROVIDER_FEATURES), categories=("claim_type",)
)
RESERVE_INPUTS = ModelInputs(
    numbers=_CLAIM_NUMERIC_FEATURES,
    categories=("claim_type", "claim_subtype"),
    slots=1024,
)


def claims_at_filing(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Join each claim's latest details and outcomes to its provider's features as of filing time.

    Both inputs are history tables.
    """
    outcome_cols = ("siu_referral", "claim_amount_paid")
    latest_df = newest(claims, ["claim_id"]).select(
        "claim_id",
        "provider_id",
        "event_timestamp",
        *outcome_cols,
        *_FILING_TIME_COLUMNS,
    )
    provider_history = HistorySpec(providers, _PROVIDER_FEATURES)
    return point_in_time_join(
        latest_df,
        ["provider_id"],
        "event_timestamp",
        [provider_history],
        outline=claims,
    )


def _filed_before(split: datetime) -> Column:
    return col("event_timestamp") < timestamp_lit(split)


def _settled_before(claims: DataFrame, split: datetime) -> DataFrame:
    return claims.where(_filed_before(split)).where(
        "claim_amount_requested > 0 AND claim_amount_paid IS NOT NULL"
    )


def fit_referrals(claims: DataFrame, split: datetime, path: str) -> None:
    """Train and save the referral classifier on claims filed before ``split``."""
    fit_classifier(
        claims.where(_filed_before(split)),
        "siu_referral",
        REFERRAL_INPUTS,
        shrinkage=10,
        path=path,
    )


def with_referral_probability(claims: DataFrame, path: str) -> DataFrame:
    """Add ``referral_probability`` using the model saved at ``path``."""
    return with_probability(claims, path, "referral_probability")


def fit_reserves(claims: DataFrame, split: datetime, path: str) -> None:
    """Train and save a model of the payout ratio (paid / requested) on settled claims filed before ``split``."""
    payout_ratio = clamp(col("claim_amount_paid") / col("claim_amount_requested"), 0, 2)
    fit_median_regressor(
        _settled_before(claims, split), payout_ratio, RESERVE_INPUTS, path
    )


def with_reserve(claims: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_reserve`` using the model saved at ``path``; null unless the requested amount is positive."""
    requested = col("claim_amount_requested")
    reserve = when(requested > 0, requested * greatest("predicted_reserve", lit(0.0)))
    return with_prediction(claims, path, "predicted_reserve").withColumn(
        "predicted_reserve", reserve
    )


def siu_referral_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Train on claims filed before ``split`` and predict the referral probability of each later claim.

    Features are the claim's details and its provider's attributes as of filing time.
    """
    output = resolve_output_dir(spark, "siu-referral", output)
    claims = claims_at_filing(
        CLAIMS.read(spark, data_dir), PROVIDERS.read(spark, data_dir)
    )
    claims = write_dataset(claims, output, "examples")

    fit_referrals(claims, split, f"{output}/model")
    predictions_df = with_referral_probability(
        claims.where(~_filed_before(split)), f"{output}/model"
    )
    scores_df = write_dataset(
        predictions_df.select("claim_id", "siu_referral", "referral_probability"),
        output,
        "scores",
    )
    write_report(
        evaluate_classifier(scores_df, "siu_referral", "referral_probability"),
        output,
        "quality",
    )
    return scores_df


def claim_reserve_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Train on settled claims filed before ``split`` and predict a reserve for each later claim.

    The model predicts the median payout ratio, so the few outright denials do not bias the typical
    claim downward. ``baseline_reserve`` applies the overall payout ratio to every claim.
    """
    output = resolve_output_dir(spark, "claim-reserve", output)
    requested = col("claim_amount_requested")
    paid = col("claim_amount_paid")
    claims = CLAIMS.current(spark, data_dir).where(requested > 0)
    claims = claims.select("claim_id", "event_timestamp", paid, *_FILING_TIME_COLUMNS)
    claims = write_dataset(claims, output, "examples")

    overall_payout_ratio = (
        _settled_before(claims, split)
        .agg(F.sum(paid).cast("double") / F.sum(requested))
        .first()[0]
    )
    baseline = (requested * lit(overall_payout_ratio).cast("double")).alias(
        "baseline_reserve"
    )
    fit_reserves(claims, split, f"{output}/model")
    reserves_df = with_reserve(claims.where(~_filed_before(split)), f"{output}/model")
    reserves_df = write_dataset(
        reserves_df.select("claim_id", paid, baseline, "predicted_reserve"),
        output,
        "scores",
    )
    mae_exprs = [
        avg(F.abs(col(f"{prefix}_reserve") - paid)).alias(f"{prefix}_mae")
        for prefix in ("baseline", "predicted")
    ]
    write_report(
        reserves_df.agg(count(paid).alias("settled_rows"), *mae_exprs),
        output,
        "quality",
    )
    return reserves_df


JOBS = (siu_referral_model, claim_reserve_model)
