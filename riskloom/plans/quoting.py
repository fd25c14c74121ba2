"""Jobs that price quote requests and the full book of business with the premium calculator."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.definitions import FeatureService
from riskloom.functions import rating
from riskloom.operators.point_in_time import HistorySpec, point_in_time_join
from riskloom.operators.transforms import PandasTransform, RecordTransform, Transform
from riskloom.plans.catalog import (
    CUSTOMER_VIEW,
    PREMIUM_TRANSFORM,
    RATING_FEATURES,
    REQUEST_INPUTS,
    open_store,
)
from riskloom.sources.tables import CREDIT, PROFILES, QUOTES

# Inputs for a typical auto quote, used to compare premiums across all customers.
DEFAULT_REQUEST_CONTEXT = {
    "requested_coverage": 250000,
    "requested_deductible": 1000,
    "policy_type": "auto",
    "term_months": 12,
    "additional_drivers": 1,
    "vehicle_age": 5,
}


def serve_quotes(
    spark: SparkSession,
    data_dir: str,
    service: str | FeatureService,
    snapshots: str | None = None,
) -> DataFrame:
    """Return the request ID, customer ID and the given service's features for every quote request."""
    requests = QUOTES.read(spark, data_dir).select(
        "request_id", "customer_id", *REQUEST_INPUTS
    )
    return (
        open_store(spark, data_dir, snapshots)
        .serve(service, requests)
        .drop(*REQUEST_INPUTS)
    )


def quick_quote(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Return five current customer features and the premium for every request."""
    return serve_quotes(spark, data_dir, "quick_quote", snapshots)


def standard_quote(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Return ten key risk features and the premium for every request."""
    return serve_quotes(spark, data_dir, "standard_quote", snapshots)


def comprehensive_quote(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Return all 41 customer features and the premium for every request."""
    return serve_quotes(spark, data_dir, "comprehensive_quote", snapshots)


def transform_quotes(
    spark: SparkSession, data_dir: str, transform: Transform
) -> DataFrame:
    """Apply a transform to every request. Its stored input features are fetched but not returned."""
    return serve_quotes(
        spark, data_dir, FeatureService("transform_only", (), [transform])
    ).drop("customer_id")


def premium_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five rating factors and the base, monthly and annual premiums for every request."""
    return transform_quotes(spark, data_dir, PREMIUM_TRANSFORM)


def python_row_transform(
    spark: SparkSession, data_dir: str, transform: RecordTransform | None = None
) -> DataFrame:
    """Apply a row-wise Python transform to every request, defaulting to the premium calculator."""
    default_transform = RecordTransform(
        rating.price_record,
        REQUEST_INPUTS,
        PREMIUM_TRANSFORM.feature_inputs,
        rating.OUTPUT_TYPES,
    )
    return transform_quotes(spark, data_dir, transform or default_transform)


def vectorized_transform(
    spark: SparkSession, data_dir: str, transform: PandasTransform | None = None
) -> DataFrame:
    """Apply a vectorized pandas transform to all requests, defaulting to the premium calculator."""
    default_transform = PandasTransform(
        rating.price_frame,
        REQUEST_INPUTS,
        PREMIUM_TRANSFORM.feature_inputs,
        rating.OUTPUT_TYPES,
    )
    return transform_quotes(spark, data_dir, transform or default_transform)


def book_repricing(
    spark: SparkSession,
    data_dir: str,
    context: Mapping = DEFAULT_REQUEST_CONTEXT,
    snapshots: str | None = None,
) -> DataFrame:
    """Price every customer using the same request inputs."""
    customers = (
        open_store(spark, data_dir, snapshots)
        .current(CUSTOMER_VIEW)
        .select("customer_id", *RATING_FEATURES)
    )
    return PREMIUM_TRANSFORM.apply(
        PREMIUM_TRANSFORM.with_context(customers, context)
    ).drop(*REQUEST_INPUTS)


def historical_quote_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each quote with both point-in-time and current features to measure premium drift."""

    def with_annual_premium(df: DataFrame, output_column: str) -> DataFrame:
        priced = PREMIUM_TRANSFORM.apply(df).withColumn(
            output_column, col(rating.ANNUAL_PREMIUM_COLUMN).cast("decimal(10,2)")
        )
        return priced.drop(*RATING_FEATURES, *rating.OUTPUT_TYPES)

    histories = [
        HistorySpec(PROFILES.read(spark, data_dir), ["age", "region_risk_zone"]),
        HistorySpec(CREDIT.read(spark, data_dir), ["credit_score"]),
    ]
    return (
        QUOTES.read(spark, data_dir)
        .select("request_id", "customer_id", "request_timestamp", *REQUEST_INPUTS)
        .transform(point_in_time_join, ["customer_id"], "request_timestamp", histories)
        .transform(with_annual_premium, "annual_premium_then")
        .transform(open_store(spark, data_dir).latest, PREMIUM_TRANSFORM.feature_inputs)
        .transform(with_annual_premium, "annual_premium_now")
        .selectExpr(
            "request_id",
            "request_timestamp",
            "annual_premium_then",
            "annual_premium_now",
            "CAST(annual_premium_now - annual_premium_then AS decimal(10,2)) AS premium_change",
        )
    )


JOBS = (
    quick_quote,
    standard_quote,
    comprehensive_quote,
    premium_quote,
    python_row_transform,
    vectorized_transform,
    book_repricing,
    historical_quote_replay,
)
