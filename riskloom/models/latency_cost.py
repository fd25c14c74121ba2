"""Estimate the marginal request latency per feature, transform, entity and concurrent caller."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, var_pop

from riskloom.plans.latency import read_request_logs
from riskloom.schema import create_summary_df
from riskloom.sources.tables import SERVICES

TERMS = ("intercept", "feature_count", "transform_count", "batch_size", "concurrency")
_OUTPUT_TYPES = {
    "term": "string",
    "coefficient": "double",
    "samples": "bigint",
    "r_squared": "double",
}


def _solve_normal_equations(
    xtx: list[list[Fraction]], xty: list[Fraction]
) -> list[Fraction] | None:
    """Solve the normal equations by exact Gauss-Jordan elimination. Return ``None`` if the system is singular."""
    augmented = [[*row, value] for row, value in zip(xtx, xty)]
    for i in range(len(augmented)):
        if augmented[i][i] == 0:
            return None
        pivot_row = [value / augmented[i][i] for value in augmented[i]]
        augmented = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in augmented
        ]
        augmented[i] = pivot_row
    return [row[-1] for row in augmented]


def latency_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of latency on feature count, transform count, batch size and concurrency.

    One pass over the request log computes the sums for the five normal equations. The predictors are integers and
    their sums are exact, so a singular system is detected without a tolerance and yields null coefficients.
    """
    samples_df = (
        read_request_logs(spark, data_dir, "batch_size", "concurrency")
        .dropna(subset=["sample", "batch_size", "concurrency"])
        .join(SERVICES.read(spark, data_dir), "feature_service")
        .withColumn("intercept", lit(1))
    )
    group_stats_df = samples_df.groupBy(*TERMS).agg(
        count("*").alias("n"),
        F.sum("sample").alias("total"),
        (count("*") * var_pop("sample")).alias("scatter"),
        F.min("sample").alias("least"),
        F.max("sample").alias("greatest"),
    )
    sums = group_stats_df.selectExpr(
        "coalesce(sum(n), 0) AS n",
        "sum(scatter + total * total / n) AS squares",
        "min(least) < max(greatest) AS varies",
        *(f"sum({term} * total) AS {term}" for term in TERMS),
        *(
            f"sum(CAST(n AS decimal(38,0)) * {a} * {b}) AS {a}_{b}"
            for a, b in combinations_with_replacement(TERMS, 2)
        ),
    ).first()

    xtx = [
        [Fraction(sums["_".join(sorted((a, b), key=TERMS.index))] or 0) for b in TERMS]
        for a in TERMS
    ]
    xty = [Fraction(sums[term] or 0) for term in TERMS]
    records = [{"term": term, "samples": sums.n} for term in TERMS]
    if coefficients := _solve_normal_equations(xtx, xty):
        mean_correction = xty[0] ** 2 / sums.n
        ss_explained = (
            sum(coefficient * value for coefficient, value in zip(coefficients, xty))
            - mean_correction
        )
        ss_total = Fraction(sums.squares) - mean_correction
        r_squared = float(ss_explained / ss_total) if sums.varies and ss_total else None
        for record, coefficient in zip(records, coefficients):
            record.update(coefficient=float(coefficient), r_squared=r_squared)
    return create_summary_df(spark, records, _OUTPUT_TYPES)


JOBS = (latency_cost_model,)
