"""Claims assessment and fraud detection services, served from the feature tables that other jobs build."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.times import within
from riskloom.operators.lookup import shuffled
from riskloom.operators.versions import earliest
from riskloom.plans.catalog import (
    BUSINESS_DATE,
    CLAIMS_SERVICE,
    FRAUD_SERVICE,
    file_source_factory,
    build_insurance_catalog,
    open_store,
)
from riskloom.plans.claim_features import claims_aggregations_build
from riskloom.plans.providers import provider_features_build
from riskloom.plans.serving import open_feature_log, log_requests
from riskloom.plans.transactions import with_sequence_features
from riskloom.schema import conform_to_schema, create_summary_df
from riskloom.session import (
    checkpoint_to_parquet,
    resolve_output_dir,
    run_concurrently,
    write_dataset,
)
from riskloom.sources.batch import Source
from riskloom.sources.tables import (
    CLAIMS,
    MESSAGES,
    TRANSACTION_FEATURES,
    TRANSACTIONS,
    Table,
)
from riskloom.store import FeatureStore
from riskloom.streaming.messages import ARRIVAL_ORDER, CLAIM_TOPIC, TRANSACTION_TOPIC

# Feature views serve scores as floats for models. Reports cast them back to their stored decimal types.
_SCORE_TYPES = {
    "fraud_score": "decimal(5,1)",
    "fraud_risk_score": "decimal(5,1)",
    "overall_health_score": "decimal(5,1)",
    "risk_score": "decimal(5,1)",
    "suspicious_claim_ratio": "decimal(5,2)",
}


def _cast_scores_to_decimal(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: col(name).cast(_SCORE_TYPES[name])
            for name in df.columns
            if name in _SCORE_TYPES
        }
    )


def claims_assessment_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Build the claim and provider feature tables, serve features for every claim message, and log each lookup.

    All features are computed as of ``as_of``. The provider is taken from the stored claim. Rerunning with the same
    ``output`` appends only new lookups to ``feature_logs_claims``.
    """
    output = resolve_output_dir(spark, "claims-assessment", output)
    build_jobs = (claims_aggregations_build, provider_features_build)
    run_concurrently(spark, lambda job: job(spark, data_dir, output, as_of), build_jobs)
    claims_df = CLAIMS.current(spark, data_dir).where(
        within(col("event_timestamp"), end=as_of)
    )
    write_dataset(claims_df, output, CLAIMS.name)

    def resolve_source(table: Table) -> Source:
        return file_source_factory(
            output if table is CLAIMS else data_dir, built=output
        )(table)

    store = FeatureStore(spark, build_insurance_catalog(resolve_source)).within(
        None, as_of
    )
    messages_df = CLAIM_TOPIC.valid(CLAIM_TOPIC.parse(MESSAGES.read(spark, data_dir)))
    entity_df = messages_df.select(
        "message_id",
        "claim_id",
        "customer_id",
        col("received_at").alias("request_timestamp"),
    )
    assessments_df = write_dataset(
        _cast_scores_to_decimal(store.serve(CLAIMS_SERVICE.name, entity_df)),
        output,
        "claim_assessments",
    )

    feature_log = open_feature_log(spark, output, "feature_logs_claims")
    service_definition = {
        "feature_service": CLAIMS_SERVICE.name,
        "features": CLAIMS_SERVICE.features,
    }
    services_df = create_summary_df(
        spark,
        [service_definition],
        {"feature_service": "string", "features": "array<string>"},
    )
    requests_df = assessments_df.withColumns(
        {"request_id": col("message_id"), "feature_service": lit(CLAIMS_SERVICE.name)}
    )
    log_requests(feature_log, requests_df, services_df, entity_key="claim_id")
    log_ids_df = feature_log.read().select(
        col("request_id").alias("message_id"), "log_id"
    )
    return assessments_df.drop("request_timestamp").join(
        shuffled(log_ids_df), "message_id"
    )


def fraud_detection_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transaction_ids: DataFrame | None = None,
) -> DataFrame:
    """Materialize features for historical and streamed transactions, and serve them by ID with the customer's risk.

    A transaction in both sources is deduplicated in favor of the historical record. The streamed transactions are
    looked up unless ``transaction_ids`` is given; an unknown ID returns nulls. Later lookups need no rebuild:
    ``open_store(..., built=output)`` serves ``fraud_detection_v1``.
    """
    output = resolve_output_dir(spark, "fraud-detection", output)
    column_types = {
        "customer_id": "string",
        "amount": "double",
        "event_timestamp": "timestamp_ntz",
    }
    messages_df = TRANSACTION_TOPIC.valid(
        TRANSACTION_TOPIC.parse(MESSAGES.read(spark, data_dir))
    )
    streamed_df = earliest(
        messages_df, ["transaction_id"], ARRIVAL_ORDER
    ).withColumnRenamed("received_at", "created_at")
    streamed_df = checkpoint_to_parquet(
        streamed_df.select("transaction_id", *column_types, "created_at"), "streamed"
    )

    raw_df = TRANSACTIONS.read(spark, data_dir)
    history_df = conform_to_schema(
        raw_df,
        column_types,
        TRANSACTIONS.name,
        keep=["transaction_id", "created_at", "risk_score"],
    )
    stream_only_df = streamed_df.join(
        history_df, "transaction_id", "left_anti"
    ).withColumn("origin", lit("stream"))
    combined_df = (
        TRANSACTIONS.without_copies(history_df)
        .withColumn("origin", lit("history"))
        .unionByName(stream_only_df, True)
    )
    combined_df = checkpoint_to_parquet(combined_df, "transactions")
    write_dataset(
        with_sequence_features(combined_df, combined_df),
        output,
        TRANSACTION_FEATURES.name,
    )

    entity_df = (streamed_df if transaction_ids is None else transaction_ids).select(
        "transaction_id"
    )
    return _cast_scores_to_decimal(
        open_store(spark, data_dir, built=output).serve(FRAUD_SERVICE.name, entity_df)
    )


JOBS = (claims_assessment_service, fraud_detection_service)
