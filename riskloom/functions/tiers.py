"""Credit tiers, risk segments and underwriting tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint, when

from riskloom.functions.bands import Bands
from riskloom.functions.numbers import clamp

# Letter tiers for credit scores, followed by two classifications of the 0-100 risk score.
CREDIT_TIERS = Bands(
    ((">=", 800, "A"), (">=", 740, "B"), (">=", 670, "C"), (">=", 580, "D")), "F"
)
RISK_SEGMENTS = Bands((("<", 40, "low"), ("<", 70, "medium")), "high")
UNDERWRITING_TIERS = Bands(
    (("<", 30, "preferred"), ("<", 50, "standard"), ("<", 70, "substandard")), "decline"
)


def valid_credit_score(score: Column) -> Column:
    """Return the score if it is between 300 and 850. Out-of-range values are placeholders and become null."""
    return when(score.between(300, 850), score)


def risk_from_credit(credit_score: Column, adjustment: Column | float = 0.0) -> Column:
    """Map credit scores of 300 to 850 linearly onto risk scores of 100 to 0, rounded to one decimal place."""
    risk_score = clamp(
        100 - (credit_score.cast("double") - 300) / 5.5 + adjustment, 0.0, 100.0
    )
    return (rint(risk_score * 10) / 10).cast("decimal(5,1)")


def with_credit_tier(rows: DataFrame) -> DataFrame:
    """Add the ``credit_score_tier`` column."""
    return rows.withColumn("credit_score_tier", CREDIT_TIERS.of(col("credit_score")))


def with_risk_tiers(rows: DataFrame, score: str = "overall_risk_score") -> DataFrame:
    """Add the ``risk_segment`` and ``underwriting_tier`` columns."""
    risk_score = col(score)
    return rows.withColumns(
        {
            "risk_segment": RISK_SEGMENTS.of(risk_score),
            "underwriting_tier": UNDERWRITING_TIERS.of(risk_score),
        }
    )
