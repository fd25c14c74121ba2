"""Jobs that validate the JSON request contexts in the request log and price the valid requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, posexplode, struct, when

from riskloom.functions import rating
from riskloom.functions.evaluation import with_pushdown_barrier
from riskloom.functions.json_fields import (
    as_number,
    first_if_list,
    is_null_or_missing,
    is_number,
    is_string,
    with_json_object,
)
from riskloom.plans.catalog import PREMIUM_TRANSFORM, REQUEST_INPUTS, open_store
from riskloom.sources.tables import REQUEST_LOGS, SERVICES

PRICING_INPUTS = ("requested_coverage", "requested_deductible", "vehicle_age")


def validate_request_contexts(
    logs: DataFrame, services: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return deduplicated requests to services with a transform, adding ``inputs``, ``status`` and ``missing_count``."""
    transform_services = services.where("transform_count > 0").select("feature_service")
    requests = logs.join(transform_services, "feature_service", "left_semi")
    requests = REQUEST_LOGS.without_copies(
        requests, "feature_service", "request_context", *extra_columns
    )

    def has_wrong_type(name: str) -> Column:
        value = col("inputs")[name]
        return ~is_null_or_missing(value) & ~(
            is_string(value) if REQUEST_INPUTS[name] == "string" else is_number(value)
        )

    context = col("context")
    missing_count = sum(context[name].isNull().cast("int") for name in REQUEST_INPUTS)
    status = (
        when(col("request_context").isNull(), "absent")
        .when(context.isNull(), "malformed")
        .when(missing_count > 0, "missing_fields")
        .when(greatest(*map(has_wrong_type, REQUEST_INPUTS)), "wrong_type")
        .otherwise("ok")
    )
    inputs = struct(
        *(first_if_list(context[name]).alias(name) for name in REQUEST_INPUTS)
    )
    return (
        with_json_object(requests, "context", col("request_context"), REQUEST_INPUTS)
        .withColumn("inputs", with_pushdown_barrier(inputs))
        .withColumn("status", with_pushdown_barrier(status))
        .withColumn("missing_count", when(context.isNotNull(), missing_count))
    )


def request_context_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's context as absent, malformed, incomplete, wrongly typed or valid.

    Lists are unwrapped to their first element. Nulls and empty lists are valid because they fall back to defaults.
    """
    requests = validate_request_contexts(
        REQUEST_LOGS.read(spark, data_dir), SERVICES.read(spark, data_dir)
    )
    return requests.select("log_id", "feature_service", "status", "missing_count")


def logged_request_pricing(
    spark: SparkSession, data_dir: str, snapshots: str | None = None
) -> DataFrame:
    """Price each entity key in requests with a valid context. The context is parsed once per request, not per key."""
    entity_rows = (
        validate_request_contexts(
            REQUEST_LOGS.read(spark, data_dir),
            SERVICES.read(spark, data_dir),
            "entity_keys",
        )
        .where("status = 'ok'")
        .withColumns(
            {
                name: rating.input_or_default(as_number(col("inputs")[name]), name)
                for name in PRICING_INPUTS
            }
        )
        .select(
            "log_id",
            posexplode("entity_keys").alias("key_position", "customer_id"),
            *PRICING_INPUTS
        )
    )
    priced = rating.price(
        open_store(spark, data_dir, snapshots).latest(
            entity_rows, PREMIUM_TRANSFORM.feature_inputs
        )
    )
    return priced.select(
        *entity_rows.columns,
        rating.ANNUAL_PREMIUM_COLUMN,
        rating.MONTHLY_PREMIUM_COLUMN
    )


JOBS = (request_context_validation, logged_request_pricing)
