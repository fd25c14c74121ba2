"""Evaluation metrics that compare model predictions with known labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from riskloom.schema import create_summary_df

_OUTPUT_TYPES = {
    "labelled_rows": "bigint",
    "outcome_rate": "double",
    "mean_probability": "double",
    "roc_auc": "double",
}


def evaluate_classifier(
    predictions_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return a one-row summary of the labeled rows: count, positive rate, mean probability and ROC AUC.

    AUC is null unless both classes are present. Probabilities are rounded to five decimal places so that
    equal scores are combined map-side and at most 100,001 distinct values are sorted.
    """
    labeled_df = predictions_df.dropna(subset=label_col).selectExpr(
        f"double({label_col}) AS label", f"round({probability_col}, 5) AS score"
    )
    count, positive_rate, mean_score = labeled_df.selectExpr(
        "count(*)", "avg(label)", "avg(score)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(labeled_df) if count and 0 < positive_rate < 1 else None
    return create_summary_df(
        predictions_df.sparkSession,
        [dict(zip(_OUTPUT_TYPES, (count, positive_rate, mean_score, auc)))],
        _OUTPUT_TYPES,
    )
