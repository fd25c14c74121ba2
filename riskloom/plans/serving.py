"""Bulk retrieval of current features: by group, by name, by service and in batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from riskloom.definitions import feature_refs
from riskloom.functions import rating
from riskloom.functions.numbers import coalesce_zero
from riskloom.operators.lookup import lookup, merge_by_key
from riskloom.plans.catalog import (
    CUSTOMER_FEATURES,
    PREMIUM_TRANSFORM,
    VIEW_NAMES,
    customer_feature_refs,
    open_store,
)
from riskloom.plans.materialization import customer_consolidated
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.appends import AppendOnlyTable, TimePartition
from riskloom.sources.tables import (
    CLAIMS,
    CREDIT,
    LABS,
    POLICIES,
    PROFILES,
    QUOTES,
    REQUEST_LOGS,
    RISK,
    SERVICES,
)

# Features from each customer feature view that are displayed on the underwriting screen.
UNDERWRITING_SCREEN_FEATURES = (
    *feature_refs(
        VIEW_NAMES[PROFILES],
        "age gender state region_risk_zone customer_tenure_months loyalty_tier".split(),
    ),
    *feature_refs(
        VIEW_NAMES[CREDIT],
        "credit_score credit_score_tier insurance_score bankruptcy_flag".split(),
    ),
    *feature_refs(
        VIEW_NAMES[RISK],
        "overall_risk_score claims_risk_score num_claims_3y risk_segment underwriting_tier".split(),
    ),
)

FEATURE_LOG_COLUMNS = {
    "request_id": "bigint",
    "log_id": "string",
    "feature_service": "string",
    "entity_key": "string",
    "request_timestamp": "timestamp_ntz",
    "features_requested": "string",
    "response_time_ms": "int",
}


def latest_lookup(
    spark: SparkSession,
    data_dir: str,
    group: str = "comprehensive_20",
    snapshots: str | None = None,
) -> DataFrame:
    """Enrich every quote with a named group of current customer features and a ``found`` flag."""
    requests = QUOTES.read(spark, data_dir).select("request_id", "customer_id")
    return open_store(spark, data_dir, snapshots).latest(
        requests, customer_feature_refs(group), found="found"
    )


def feature_reference_lookup(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = UNDERWRITING_SCREEN_FEATURES,
    full_names: bool = True,
    snapshots: str | None = None,
) -> DataFrame:
    """Enrich every quote with the features given as ``view:feature`` references.

    A customer missing from one view still gets features from the other views.
    """
    requests = QUOTES.read(spark, data_dir).select("request_id", "customer_id")
    return open_store(spark, data_dir, snapshots).latest(requests, features, full_names)


def dispatch(
    requests: DataFrame, services: DataFrame, customers: DataFrame
) -> DataFrame:
    """One row per request and feature of the service that it names; requests for unknown services give none.

    Service definitions stay data: each is turned once into positions in the list of all features,
    so mixed requests need a single lookup rather than one per service.
    """
    feature_types = {**CUSTOMER_FEATURES, **rating.OUTPUT_TYPES}
    stored_names = lit([*CUSTOMER_FEATURES])
    stored_positions = transform(
        array_intersect("features", stored_names),
        lambda name: array_position(stored_names, name),
    )
    computed_positions = sequence(
        lit(len(CUSTOMER_FEATURES) + 1), lit(len(feature_types))
    )
    positions = when(
        col("transform_count") > 0, concat(stored_positions, computed_positions)
    ).otherwise(stored_positions)

    def build_value_column(data_type: str, is_text: bool) -> Column:
        when_clauses = [
            f"WHEN {position} THEN CAST(`{name}` AS {data_type})"
            for position, name in enumerate(feature_types, 1)
            if (feature_types[name] in ("string", "boolean")) == is_text
        ]
        return expr(f"CASE position {' '.join(when_clauses)} END")

    priced = PREMIUM_TRANSFORM.apply(lookup(requests, customers, ["customer_id"]))
    return (
        lookup(
            priced,
            services.select("feature_service", positions.alias("positions")),
            ["feature_service"],
            "inner",
        )
        .withColumn("position", explode("positions"))
        .select(
            "request_id",
            "feature_service",
            element_at(lit([*feature_types]), col("position").cast("int")).alias(
                "feature_name"
            ),
            build_value_column("double", is_text=False).alias("number_value"),
            build_value_column("string", is_text=True).alias("text_value"),
        )
    )


def feature_service_dispatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each quote by the service it names. Those for unknown services are set aside in ``output``."""
    requests = QUOTES.read(spark, data_dir)
    services = SERVICES.read(spark, data_dir)
    unmatched_requests = requests.join(services, "feature_service", "left_anti")
    write_dataset(
        unmatched_requests,
        resolve_output_dir(spark, "dispatch", output),
        "unserved_requests",
    )
    return dispatch(requests, services, customer_consolidated(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each quote with customer profile, credit, risk and lab features, claim count and policy terms."""
    columns_by_table = {
        PROFILES: ["age", "state", "loyalty_tier"],
        CREDIT: ["credit_score"],
        RISK: ["overall_risk_score"],
        LABS: ["overall_health_score", "smoker_status"],
    }
    customer_dfs = [
        table.current(spark, data_dir).select("customer_id", *columns)
        for table, columns in columns_by_table.items()
    ]
    customer_dfs.append(CLAIMS.current(spark, data_dir).groupBy("customer_id").count())
    policies = POLICIES.current(spark, data_dir).selectExpr(
        "policy_id",
        "policy_type",
        "coverage_amount",
        "deductible",
        "customer_id AS policy_holder_id",
    )
    return (
        QUOTES.read(spark, data_dir)
        .select("request_id", "customer_id", "policy_id")
        .transform(lookup, merge_by_key(customer_dfs, ["customer_id"]), ["customer_id"])
        .transform(lookup, policies, ["policy_id"])
        .withColumn("claim_count", coalesce_zero("count"))
        .drop("count")
    )


def batched_lookup_responses(
    spark: SparkSession,
    data_dir: str,
    group: str = "basic_5",
    snapshots: str | None = None,
) -> DataFrame:
    """Build a response for each logged request with one array per feature, aligned with its entity keys.

    The size of each collected array is bounded by the request's own ``entity_keys`` array.
    """
    requests = REQUEST_LOGS.without_copies(
        REQUEST_LOGS.read(spark, data_dir), "entity_keys"
    )
    entity_rows = requests.select(
        "log_id",
        array_size("entity_keys").alias("size"),
        posexplode_outer("entity_keys").alias("at", "customer_id"),
    )
    feature_rows = open_store(spark, data_dir, snapshots).latest(
        entity_rows, customer_feature_refs(group), found="found"
    )
    feature_names = [ref.partition(":")[2] for ref in customer_feature_refs(group)]
    responses = feature_rows.groupBy("log_id", "size").agg(
        sort_array(collect_list(struct("at", *feature_names))).alias("answers"),
        count_if("found").cast("int").alias("keys_found"),
    )
    # Slicing to the key count drops the posexplode_outer placeholder for empty arrays and keeps null arrays null.
    feature_arrays = [
        F.slice(col("answers")[name], 1, col("size")).alias(name)
        for name in feature_names
    ]
    return responses.select("log_id", *feature_arrays, "keys_found")


def open_feature_log(
    spark: SparkSession, base_dir: str, table_name: str
) -> AppendOnlyTable:
    """Open an append-only audit log table, partitioned by month and sorted by request time."""
    partitioning = TimePartition("request_month", "request_timestamp", monthly=True)
    sort_columns = ["request_timestamp", "request_id"]
    return AppendOnlyTable(
        spark,
        f"{base_dir}/{table_name}",
        FEATURE_LOG_COLUMNS,
        partitioning,
        sorted_by=sort_columns,
    )


def log_requests(
    log: AppendOnlyTable, requests: DataFrame, services: DataFrame, entity_key: str
) -> None:
    """Append an audit row for each request to a known service, skipping requests that are already logged.

    The response time comes from the ``response_time_ms`` column of ``requests`` if present, and is null otherwise.
    """
    response_time = (
        col("response_time_ms") if "response_time_ms" in requests.columns else lit(None)
    )
    feature_lists = services.select(
        "feature_service", to_json("features").alias("features_requested")
    )
    entries = lookup(requests, feature_lists, ["feature_service"], "inner").withColumns(
        {
            "log_id": concat_ws("-", F.hex(xxhash64("feature_service")), "request_id"),
            "entity_key": col(entity_key),
            "response_time_ms": response_time.cast("int"),
        }
    )
    log.append(log.unseen(entries, ["request_id"]))


def feature_log_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "feature_logs_underwriting",
) -> DataFrame:
    """Log every quote request for a known service and return the log. Reruns are idempotent."""
    log = open_feature_log(spark, resolve_output_dir(spark, "logs", output), table)
    log_requests(
        log,
        QUOTES.read(spark, data_dir),
        SERVICES.read(spark, data_dir),
        entity_key="customer_id",
    )
    return log.read()


JOBS = (
    latest_lookup,
    feature_reference_lookup,
    feature_service_dispatch,
    customer_360,
    batched_lookup_responses,
    feature_log_sink,
)
