"""Predict transaction fraud with a classifier trained on earlier labeled transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.times import timestamp_lit
from riskloom.models.quality import evaluate_classifier
from riskloom.models.training import ModelInputs, fit_classifier, with_probability
from riskloom.operators.trailing import with_trailing_aggregates
from riskloom.plans.transactions import VELOCITY_AGGREGATES
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.reports import write_report
from riskloom.sources.tables import TRANSACTIONS

MODEL_INPUTS = ModelInputs(
    numbers=(
        "log1p(abs(amount))",
        "merchant_risk_score",
        "device_fingerprint_match",
        "log1p(abs(distance_from_home))",
        "risk_score",
        "high_risk_merchant_flag",
        "unusual_amount_flag",
        "unusual_time_flag",
        "unusual_location_flag",
        "hour(event_timestamp) < 6",
        "least(txn_count_last_hour, 5)",
        "least(txn_count_last_24h, 20)",
    ),
    categories=("ip_country", "channel", "merchant_category", "transaction_type"),
)


def transaction_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = datetime(2025, 6, 22),
) -> DataFrame:
    """Train on transactions before ``split`` and predict the fraud probability of each later transaction.

    Velocity features use only the counts of earlier transactions, never their labels.
    """
    output = resolve_output_dir(spark, "transaction-fraud", output)
    raw_df = TRANSACTIONS.read(spark, data_dir)
    raw_df = raw_df.drop(
        "merchant_id", "currency", "merchant_country", "device_type", "created_at"
    )
    deduplicated_df = TRANSACTIONS.without_copies(raw_df)
    examples_df = with_trailing_aggregates(
        deduplicated_df,
        ["customer_id"],
        "event_timestamp",
        VELOCITY_AGGREGATES,
        include_now=False,
        outline=raw_df,
    )
    examples_df = write_dataset(examples_df, output, "examples")
    is_training = col("event_timestamp") < timestamp_lit(split)

    fit_classifier(
        examples_df.where(is_training),
        "is_fraud",
        MODEL_INPUTS,
        shrinkage=10,
        path=f"{output}/model",
    )
    predictions_df = with_probability(
        examples_df.where(~is_training), f"{output}/model", "fraud_probability"
    )
    scores_df = write_dataset(
        predictions_df.select("transaction_id", "is_fraud", "fraud_probability"),
        output,
        "scores",
    )
    write_report(
        evaluate_classifier(scores_df, "is_fraud", "fraud_probability"),
        output,
        "quality",
    )
    return scores_df


JOBS = (transaction_fraud_model,)
