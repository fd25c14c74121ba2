"""Entity, feature view, feature group and feature service definitions for the insurance catalog."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.definitions import (
    Catalog,
    Entity,
    FeatureService,
    FeatureView,
    JoinedView,
    feature_refs,
    get_definition,
)
from riskloom.functions import rating, underwriting
from riskloom.functions.tiers import with_credit_tier, with_risk_tiers
from riskloom.functions.times import DAY, HOUR
from riskloom.operators.transforms import Transform
from riskloom.plans import meanings
from riskloom.schema import ColumnTypes
from riskloom.sources.batch import FileSource, Source
from riskloom.sources.tables import (
    DERIVED_TABLES,
    CLAIM_AGGREGATES,
    CLAIMS,
    CREDIT,
    LABS,
    POLICIES,
    PROFILES,
    PROVIDER_FEATURES,
    PROVIDERS,
    RISK,
    TRANSACTION_FEATURES,
    Table,
)
from riskloom.store import FeatureStore

BUSINESS_DATE = datetime(2025, 7, 1)
"""Default as-of time for all jobs, fixed so that results never depend on the system clock."""

CUSTOMER = Entity(
    "customer", ("customer_id",), "A person or firm that holds or asks for cover"
)
POLICY = Entity(
    "policy", ("policy_id",), "One contract of insurance, through all its renewals"
)
CLAIM = Entity("claim", ("claim_id",), "One request to be paid for a loss")
PROVIDER = Entity(
    "provider", ("provider_id",), "A business that treats or repairs for claimants"
)
TRANSACTION = Entity("transaction", ("transaction_id",), "One payment by a customer")

CUSTOMER_VIEW = "customer_consolidated_features"
VIEW_NAMES = {
    PROFILES: "customer_profile_features",
    CREDIT: "customer_credit_features",
    RISK: "customer_risk_features",
    POLICIES: "policy_features",
    CLAIMS: "claims_history_features",
    LABS: "lab_results_features",
    PROVIDERS: "provider_features",
    CLAIM_AGGREGATES: "claims_aggregation_features",
    PROVIDER_FEATURES: "provider_activity_features",
    TRANSACTION_FEATURES: "transaction_features",
}
TTLS = {
    PROFILES: DAY,
    CREDIT: HOUR,
    RISK: HOUR,
    POLICIES: DAY,
    CLAIMS: 7 * DAY,
    LABS: 7 * DAY,
    PROVIDERS: DAY,
    CLAIM_AGGREGATES: DAY,
    PROVIDER_FEATURES: DAY,
    TRANSACTION_FEATURES: None,
}


def get_stored_feature_types(table: Table, entity: Entity) -> ColumnTypes:
    """Return the storage type of each feature column, excluding entity keys and recency columns."""
    return {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in (*entity.keys, *table.recency)
    }


def get_served_feature_types(table: Table, entity: Entity) -> ColumnTypes:
    """Return the serving type of each feature: low-precision decimals (scores) become floats, others (amounts) doubles."""

    def to_served_type(dtype: str) -> str:
        if not dtype.startswith("decimal"):
            return dtype
        return (
            "float"
            if int(dtype.removeprefix("decimal(").split(",")[0]) <= 6
            else "double"
        )

    return {
        name: to_served_type(dtype)
        for name, dtype in get_stored_feature_types(table, entity).items()
    }


PROFILE_FEATURES = get_served_feature_types(PROFILES, CUSTOMER)
CREDIT_FEATURES = {
    "credit_score": "int",
    "credit_score_tier": "string",
    **get_served_feature_types(CREDIT, CUSTOMER),
}
RISK_FEATURES = {
    **get_served_feature_types(RISK, CUSTOMER),
    "risk_segment": "string",
    "underwriting_tier": "string",
}
CUSTOMER_FEATURES = {**PROFILE_FEATURES, **CREDIT_FEATURES, **RISK_FEATURES}

# Named subsets of the customer view.
FEATURE_GROUPS = {
    "basic_5": "age gender state credit_score overall_risk_score".split(),
    "standard_10": """
        age gender state region_risk_zone credit_score insurance_score overall_risk_score claims_risk_score
        num_claims_3y customer_tenure_months
    """.split(),
    "comprehensive_20": """
        age gender marital_status occupation state region_risk_zone customer_tenure_months num_policies
        credit_score credit_score_tier insurance_score bankruptcy_flag overall_risk_score claims_risk_score
        fraud_risk_score num_claims_3y avg_claim_amount late_payments_1y risk_segment underwriting_tier
    """.split(),
    "profile": [*PROFILE_FEATURES],
    "credit": [*CREDIT_FEATURES],
    "risk": [*RISK_FEATURES],
    "all": [*CUSTOMER_FEATURES],
}
RATING_FEATURES = ("age", "region_risk_zone", "credit_score")
QUICK_QUOTE_FEATURES = (
    "age",
    "state",
    "region_risk_zone",
    "credit_score",
    "overall_risk_score",
)

# Request-time inputs supplied by the caller for a quote.
REQUEST_INPUTS = {
    "requested_coverage": "double",
    "requested_deductible": "double",
    "policy_type": "string",
    "term_months": "int",
    "additional_drivers": "int",
    "vehicle_age": "int",
}


def customer_feature_refs(features: str | Sequence[str]) -> tuple[str, ...]:
    """Return ``view:feature`` references into the customer view for a feature group name or a list of features."""
    feature_names = (
        get_definition(FEATURE_GROUPS, features, "feature group")
        if isinstance(features, str)
        else features
    )
    return feature_refs(CUSTOMER_VIEW, feature_names)


def _source_view_feature_refs(features: Sequence[str]) -> tuple[str, ...]:
    """Return references into the individual customer views, so customers missing from one view still resolve in the others."""
    schemas = {PROFILES: PROFILE_FEATURES, CREDIT: CREDIT_FEATURES, RISK: RISK_FEATURES}
    return tuple(
        f"{VIEW_NAMES[table]}:{name}"
        for table, schema in schemas.items()
        for name in features
        if name in schema
    )


PREMIUM_TRANSFORM = Transform(
    rating.price,
    REQUEST_INPUTS,
    customer_feature_refs(RATING_FEATURES),
    rating.OUTPUT_TYPES,
    meanings.REQUEST_INPUT_DESCRIPTIONS | meanings.PREMIUM_OUTPUT_DESCRIPTIONS,
)
DECISION_TRANSFORM = Transform(
    underwriting.decide,
    REQUEST_INPUTS,
    _source_view_feature_refs(underwriting.FEATURE_INPUTS),
    underwriting.OUTPUTS,
    meanings.REQUEST_INPUT_DESCRIPTIONS | meanings.DECISION_OUTPUT_DESCRIPTIONS,
)
OFFERED_PREMIUM_TRANSFORM = replace(
    PREMIUM_TRANSFORM, feature_inputs=_source_view_feature_refs(RATING_FEATURES)
)

CLAIMS_SERVICE = FeatureService(
    "claims_assessment_v1",
    (
        *feature_refs(VIEW_NAMES[CLAIMS], ["provider_id", "fraud_score"]),
        *feature_refs(
            VIEW_NAMES[CLAIM_AGGREGATES],
            ["total_claims_lifetime", "claims_count_1y", "suspicious_claim_ratio"],
        ),
        *feature_refs(VIEW_NAMES[LABS], ["overall_health_score"]),
        *feature_refs(
            VIEW_NAMES[PROVIDER_FEATURES],
            [
                "claims_volume_monthly",
                "billing_anomaly_score",
                "referral_count_to",
                "network_centrality_score",
            ],
        ),
    ),
    tags={"use_case": "claims"},
    description="What an adjuster needs to know of a claim, its claimant and its provider",
)
FRAUD_SERVICE = FeatureService(
    "fraud_detection_v1",
    (
        *feature_refs(
            VIEW_NAMES[TRANSACTION_FEATURES],
            """customer_id amount event_timestamp origin risk_score is_first_transaction minutes_since_last_txn
            txn_count_last_hour txn_count_last_24h""".split(),
        ),
        *feature_refs(VIEW_NAMES[RISK], ["fraud_risk_score"]),
    ),
    tags={"use_case": "fraud"},
    description="A payment with its customer's recent activity and fraud risk",
)


def _build_service(
    name: str,
    features: str | Sequence[str],
    use_case: str,
    description: str,
    *transforms: Transform,
) -> FeatureService:
    return FeatureService(
        name,
        customer_feature_refs(features),
        transforms,
        {"use_case": use_case},
        description,
    )


# Feature groups used to benchmark latency against feature count, keyed by nominal size.
_BENCHMARK_GROUPS = {5: "basic_5", 10: "standard_10", 20: "comprehensive_20", 40: "all"}

FEATURE_SERVICES = (
    _build_service(
        "quick_quote",
        QUICK_QUOTE_FEATURES,
        "production",
        "A first price with five features",
        PREMIUM_TRANSFORM,
    ),
    _build_service(
        "standard_quote",
        "standard_10",
        "production",
        "A price with the ten main risk features",
        PREMIUM_TRANSFORM,
    ),
    _build_service(
        "comprehensive_quote",
        "all",
        "production",
        "A price with all that is known of the customer",
        PREMIUM_TRANSFORM,
    ),
    _build_service(
        "underwriting_decision",
        [],
        "production",
        "A verdict, with its price",
        DECISION_TRANSFORM,
        OFFERED_PREMIUM_TRANSFORM,
    ),
    *(
        _build_service(
            f"customer_{size}_features",
            group,
            "latency_testing",
            f"Times a lookup of the group {group}",
        )
        for size, group in _BENCHMARK_GROUPS.items()
    ),
    *(
        _build_service(
            f"customer_{size}_with_premium",
            group,
            "latency_testing",
            f"Times a quote with {group}",
            PREMIUM_TRANSFORM,
        )
        for size, group in _BENCHMARK_GROUPS.items()
    ),
    _build_service(
        "customer_baseline",
        "all",
        "baseline",
        "The lookup that the cost of transforms is measured against",
    ),
    _build_service(
        "premium_only",
        RATING_FEATURES,
        "baseline",
        "A price with only the features that it needs",
        PREMIUM_TRANSFORM,
    ),
    CLAIMS_SERVICE,
    FRAUD_SERVICE,
)


def _with_default_origin(transactions: DataFrame) -> DataFrame:
    """Add ``origin`` as ``history`` if the column is missing, since such a table was built from historical data only."""
    return (
        transactions
        if "origin" in transactions.columns
        else transactions.withColumn("origin", lit("history"))
    )


def build_insurance_catalog(source_factory: Callable[[Table], Source]) -> Catalog:
    """Build all views and services from a source factory such as ``Warehouse.source`` or ``file_source_factory(data_dir)``."""

    def build_view(
        table: Table, entity: Entity, features: ColumnTypes | None = None, **options
    ) -> FeatureView:
        features = features or get_served_feature_types(table, entity)
        options |= {
            "description": meanings.VIEW_DESCRIPTIONS[table],
            "meanings": meanings.FEATURE_DESCRIPTIONS[table],
        }
        return FeatureView(
            VIEW_NAMES[table],
            entity,
            source_factory(table),
            features,
            TTLS[table],
            **options,
        )

    pii_tags = {"pii": "true"}
    customer_views = (
        build_view(PROFILES, CUSTOMER, tags=pii_tags),
        build_view(
            CREDIT, CUSTOMER, CREDIT_FEATURES, derive=with_credit_tier, tags=pii_tags
        ),
        build_view(RISK, CUSTOMER, RISK_FEATURES, derive=with_risk_tiers),
    )
    transaction_types = {
        **get_served_feature_types(TRANSACTION_FEATURES, TRANSACTION),
        "event_timestamp": "timestamp_ntz",
    }
    views = (
        *customer_views,
        JoinedView(
            CUSTOMER_VIEW,
            customer_views,
            HOUR,
            tags=pii_tags,
            description="Profile, credit and risk in one",
        ),
        build_view(POLICIES, POLICY),
        build_view(CLAIMS, CLAIM),
        build_view(LABS, CUSTOMER, tags=pii_tags),
        build_view(PROVIDERS, PROVIDER),
        build_view(CLAIM_AGGREGATES, CUSTOMER, online=False),
        build_view(PROVIDER_FEATURES, PROVIDER, online=False),
        build_view(
            TRANSACTION_FEATURES,
            TRANSACTION,
            transaction_types,
            derive=_with_default_origin,
            online=False,
        ),
    )
    return Catalog(views, FEATURE_SERVICES)


def file_source_factory(
    data_dir: str, built: str | None = None
) -> Callable[[Table], Source]:
    """Return a source factory that reads raw extracts from ``data_dir`` and derived tables from ``built``, if given."""

    def create_source(table: Table) -> Source:
        return FileSource(
            table.path(built if built and table in DERIVED_TABLES else data_dir),
            tie_break=table.identity,
        )

    return create_source


def open_store(
    spark: SparkSession,
    data_dir: str,
    snapshot_dir: str | None = None,
    built: str | None = None,
) -> FeatureStore:
    """Open the insurance feature store over the raw extracts in ``data_dir``.

    ``built`` is the ``output`` directory of the jobs that build feature tables. It defaults to ``snapshot_dir``.
    """
    return FeatureStore(
        spark,
        build_insurance_catalog(file_source_factory(data_dir, built or snapshot_dir)),
        snapshot_dir,
    )
