"""Predict which customers will file a claim within a year, training on point-in-time features from a year earlier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskloom.functions.times import YEAR, in_trailing_window, within
from riskloom.models.quality import evaluate_classifier
from riskloom.models.training import ModelInputs, fit_classifier, with_probability
from riskloom.operators.versions import RECENCY_COLUMNS, newest
from riskloom.session import resolve_output_dir, run_concurrently, write_dataset
from riskloom.sources.reports import write_report
from riskloom.sources.tables import CLAIMS, CREDIT, PROFILES, RISK, Table

# Gender, marital status and address are intentionally excluded.
MODEL_INPUTS = ModelInputs(
    numbers=(
        "claims_risk_score",
        "overall_risk_score",
        "insurance_score",
        "if(credit_score BETWEEN 300 AND 850, credit_score, NULL)",
        "payment_history_score",
        "debt_to_income_ratio",
        "num_delinquencies",
        "if(num_claims_3y > 5, 5, num_claims_3y)",
        "driving_violations_3y",
        "at_fault_accidents_3y",
        "late_payments_1y",
        "dui_flag",
        "if(region_risk_zone BETWEEN 1 AND 5, region_risk_zone, NULL)",
        "age BETWEEN 16 AND 24",
        "age BETWEEN 76 AND 110",
        "num_policies",
        "log1p(least(recent_claims, 10))",
    )
)


def build_labeled_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> DataFrame:
    """Return customers and their features as of ``cutoff``, labeled by whether they claimed in the following year."""
    event_time = col("event_timestamp")

    def read_as_of_cutoff(table: Table) -> DataFrame:
        return newest(
            table.read(spark, data_dir).where(within(event_time, end=cutoff)),
            [table.key],
        )

    recent_claims_df = read_as_of_cutoff(CLAIMS).where(
        in_trailing_window(event_time, 3 * YEAR, cutoff)
    )
    next_year_claims_df = CLAIMS.current(spark, data_dir).where(
        in_trailing_window(event_time, YEAR, cutoff + YEAR)
    )
    per_customer_dfs = (
        read_as_of_cutoff(CREDIT).drop(*RECENCY_COLUMNS),
        read_as_of_cutoff(RISK).drop(*RECENCY_COLUMNS),
        recent_claims_df.groupBy("customer_id").agg(count("*").alias("recent_claims")),
        next_year_claims_df.groupBy("customer_id").agg(lit(True).alias("had_claim")),
    )
    customers_df = read_as_of_cutoff(PROFILES).drop(*RECENCY_COLUMNS)
    for df in per_customer_dfs:
        customers_df = customers_df.join(df, "customer_id", "left")
    return customers_df.fillna({"recent_claims": 0, "had_claim": False})


def claim_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learn_at: datetime = datetime(2023, 7, 1),
    score_at: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Train on customers as of ``learn_at`` and predict the claim probability of each customer as of ``score_at``."""
    if learn_at + YEAR > score_at:
        raise ValueError(
            "the year that is learned from must be over when the book is scored"
        )
    output = resolve_output_dir(spark, "claim-propensity", output)
    cutoffs = {"training_set": learn_at, "scoring_set": score_at}
    training_df, scoring_df = run_concurrently(
        spark,
        lambda name: write_dataset(
            build_labeled_customers(spark, data_dir, cutoffs[name]), output, name
        ),
        cutoffs,
    )
    fit_classifier(
        training_df, "had_claim", MODEL_INPUTS, shrinkage=40, path=f"{output}/model"
    )
    predictions_df = with_probability(
        scoring_df, f"{output}/model", "claim_probability"
    )
    scores_df = write_dataset(
        predictions_df.select("customer_id", "had_claim", "claim_probability"),
        output,
        "scores",
    )
    write_report(
        evaluate_classifier(scores_df, "had_claim", "claim_probability"),
        output,
        "quality",
    )
    return scores_df


JOBS = (claim_propensity_model,)
