"""Fit, save and apply ML pipelines that combine feature preprocessing with a model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from riskloom.schema import create_summary_df
from riskloom.session import checkpoint_to_parquet


@dataclass(frozen=True)
class ModelInputs:
    """A model's input features, as SQL expressions. No other columns affect its predictions.

    Each numeric feature has its own coefficient, and nulls are imputed with the training mean. Categorical features
    are trimmed, lowercased and hashed into ``slots`` buckets, so no vocabulary is needed and unseen values are safe.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    slots: int = 4096


class _MedianRegression(Estimator):
    """Least absolute deviations regression, fitted by a few passes of iteratively reweighted least squares (IRLS)."""

    PASSES = 4
    SMALLEST_ERROR = 0.02

    def __init__(self, penalty: float):
        super().__init__()
        self.least_squares = LinearRegression(
            solver="normal", weightCol="weight", regParam=penalty
        )

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        training_df = checkpoint_to_parquet(
            dataset.select("features", "label"), "examples"
        )
        abs_residual = greatest(
            F.abs(col("label") - col("prediction")), lit(self.SMALLEST_ERROR)
        )
        model = self.least_squares.fit(training_df.withColumn("weight", lit(1.0)))
        for _ in range(self.PASSES - 1):
            model = self.least_squares.fit(
                model.transform(training_df)
                .withColumn("weight", 1 / abs_residual)
                .drop("prediction")
            )
        return model


def fit_classifier(
    df: DataFrame, label_col: str, inputs: ModelInputs, shrinkage: float, path: str
) -> None:
    """Fit and save an L2-regularized logistic regression on rows where the boolean ``label_col`` is not null.

    ``shrinkage`` is the strength of the prior, so regularization weakens as the training set grows.
    """

    def build_estimator(num_rows: int) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=shrinkage / num_rows, tol=1e-5
        )

    _fit_and_save_pipeline(
        df, col(label_col), [0.0, 1.0], inputs, build_estimator, path
    )


def fit_median_regressor(
    df: DataFrame, target_ratio: Column, inputs: ModelInputs, path: str
) -> None:
    """Fit and save a median regression of ``target_ratio`` on rows where it is not null."""
    _fit_and_save_pipeline(
        df,
        target_ratio,
        [1.0],
        inputs,
        lambda num_rows: _MedianRegression(penalty=0.1 / num_rows),
        path,
    )


def _fit_and_save_pipeline(
    df: DataFrame,
    label: Column,
    prior_labels: list[float],
    inputs: ModelInputs,
    estimator_factory: Callable[[int], Estimator],
    path: str,
) -> None:
    """Fit the preprocessing stages and the estimator, and save them as one pipeline.

    Each prior label is added as a pseudo-observation with null features. This keeps the fit well defined
    when a class is missing or the training set is empty.
    """
    prior_df = create_summary_df(
        df.sparkSession,
        [{"label": value} for value in prior_labels],
        {"label": "double"},
    )
    labeled_df = df.withColumn("label", label.cast("double")).dropna(subset="label")
    training_df = labeled_df.unionByName(prior_df, allowMissingColumns=True)

    numeric_exprs = [f"CAST({expr} AS double)" for expr in inputs.numbers]
    num_rows, *means = training_df.selectExpr(
        "count(*)", *(f"avg({expr})" for expr in numeric_exprs)
    ).first()
    imputed_exprs = [
        f"coalesce({expr}, {mean or 0.0!r}D)"
        for expr, mean in zip(numeric_exprs, means)
    ]
    stages = [
        *_build_preprocessing_stages(imputed_exprs, inputs),
        estimator_factory(num_rows),
    ]
    Pipeline(stages=stages).fit(training_df).write().overwrite().save(path)


def _build_preprocessing_stages(
    numeric_exprs: Sequence[str], inputs: ModelInputs
) -> list[Transformer]:
    """Build the stages that assemble ``features``: numeric features in order, then hashed categorical features."""
    numeric_cols = {f"number_{index}": expr for index, expr in enumerate(numeric_exprs)}
    categorical_cols = {
        f"category_{index}": f"lower(trim({expr}))"
        for index, expr in enumerate(inputs.categories)
    }
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in (numeric_cols | categorical_cols).items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    assembler_cols = [*numeric_cols]
    if categorical_cols:
        stages.append(
            FeatureHasher(
                numFeatures=inputs.slots,
                inputCols=[*categorical_cols],
                outputCol="category_slots",
            )
        )
        assembler_cols.append("category_slots")
    return [
        *stages,
        VectorAssembler(
            inputCols=assembler_cols, outputCol="features", handleInvalid="keep"
        ),
    ]


def with_prediction(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the prediction of the regression model saved at ``path``."""
    return (
        PipelineModel.load(path)
        .transform(df)
        .select(*df.columns, col("prediction").alias(output_col))
    )


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from the classifier saved at ``path``.

    It is rounded to six decimal places because further digits depend on task completion order during training.
    """
    predictions_df = PipelineModel.load(path).transform(df)
    return predictions_df.select(
        *df.columns, F.round(vector_to_array("probability")[1], 6).alias(output_col)
    )
