"""Definitions of the raw and derived insurance tables: schemas, keys and required columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import within
from riskloom.operators.versions import newest
from riskloom.schema import ColumnTypes, conform_to_schema
from riskloom.sources.appends import EVENT_DAY, EVENT_MONTH, TimePartition

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` is the entity key, and an entity may have many versions. ``identity`` is the deduplication
    key: rows that share it are duplicate deliveries of the same record.
    """

    name: str
    key: str
    identity: str
    required: Sequence[str]
    definition: str

    @cached_property
    def declared(self) -> ColumnTypes:
        """The column types as declared in the warehouse."""
        return dict(re.findall(r"(\w+) (\S+?),?(?=\s|$)", self.definition))

    @cached_property
    def columns(self) -> ColumnTypes:
        """The read schema. ``varchar`` is read as ``string`` because raw values may exceed the declared length."""
        return {
            name: _VARCHAR_PATTERN.sub("string", dtype)
            for name, dtype in self.declared.items()
        }

    @cached_property
    def widths(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column in the warehouse."""
        return {
            name: int(match[1])
            for name, dtype in self.declared.items()
            if (match := _VARCHAR_PATTERN.match(dtype))
        }

    @property
    def recency(self) -> tuple[str, ...]:
        """The ordering columns that determine an entity's latest record."""
        return ("event_timestamp", "created_at", self.identity)

    @property
    def period(self) -> TimePartition:
        """The time partitioning of stored history: daily for events, monthly for the much smaller entity histories."""
        return EVENT_DAY if self.key == self.identity else EVENT_MONTH

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the extract and cast it to the read schema. A missing column raises instead of being filled with nulls."""
        return conform_to_schema(
            spark.read.parquet(self.path(data_dir)), self.columns, self.name
        )

    def current(
        self, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Return the latest record for each entity in the extract, excluding events after ``as_of``."""
        df = self.read(spark, data_dir)
        df = df.where(within(df["event_timestamp"], end=as_of)) if as_of else df
        return newest(df, [self.key], self.recency)

    def without_copies(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the ``identity`` column and the given columns (default: all), and deduplicate the rows.

        Duplicates match on every column, so a hash aggregate, with partial aggregation before the shuffle, removes them.
        """
        return (
            df.select(*dict.fromkeys([self.identity, *columns])) if columns else df
        ).distinct()


def _history(
    name: str, key: str, attributes_ddl: str, also_required: Sequence[str] = ()
) -> Table:
    """Define a history table with a row ID, the entity key, attribute columns, and event and creation timestamps."""
    definition = f"""
        row_id bigint, {key} varchar(20), {attributes_ddl.strip()}, event_timestamp timestamp_ntz, created_at timestamp_ntz
    """
    return Table(
        name,
        key,
        "row_id",
        ("row_id", key, *also_required, "event_timestamp"),
        definition,
    )


PROFILES = _history(
    "customer_profiles",
    "customer_id",
    """
    age int, gender varchar(10), marital_status varchar(20), occupation varchar(50), education_level varchar(50),
    state varchar(2), zip_code varchar(10), urban_rural varchar(20), region_risk_zone int,
    customer_tenure_months int, num_policies int, loyalty_tier varchar(20), has_agent boolean
    """,
)

CREDIT = _history(
    "customer_credit_data",
    "customer_id",
    """
    credit_score int, credit_score_change_3m int, credit_history_length_months int, num_credit_accounts int,
    num_delinquencies int, bankruptcy_flag boolean, annual_income decimal(15,2), debt_to_income_ratio decimal(5,2),
    payment_history_score decimal(5,1), insurance_score int, prior_coverage_lapse boolean
    """,
)

RISK = _history(
    "customer_risk_metrics",
    "customer_id",
    """
    overall_risk_score decimal(5,1), claims_risk_score decimal(5,1), fraud_risk_score decimal(5,1),
    churn_risk_score decimal(5,1), num_claims_1y int, num_claims_3y int, total_claims_amount_1y decimal(15,2),
    avg_claim_amount decimal(15,2), policy_changes_1y int, late_payments_1y int, inquiry_count_30d int,
    driving_violations_3y int, at_fault_accidents_3y int, dui_flag boolean
    """,
)

POLICIES = _history(
    "policy_details",
    "policy_id",
    """
    customer_id varchar(20), policy_type varchar(20), product_number int, coverage_amount decimal(15,2),
    deductible decimal(10,2), premium_rate decimal(6,5), policy_start_date varchar(20), policy_term_months int,
    days_until_renewal int, has_collision boolean, has_comprehensive boolean, has_liability boolean,
    has_uninsured_motorist boolean, has_roadside boolean, multi_policy_discount boolean,
    safe_driver_discount boolean, paperless_discount boolean, total_discount_pct decimal(5,2), vehicle_year int,
    vehicle_make varchar(50), vehicle_value decimal(15,2)
    """,
    also_required=["customer_id"],
)

CLAIMS = _history(
    "claims_history",
    "claim_id",
    """
    customer_id varchar(20), policy_id varchar(20), provider_id varchar(20), referring_provider_id varchar(20),
    claim_type varchar(30), claim_subtype varchar(30), claim_status varchar(20),
    claim_amount_requested decimal(15,2), claim_amount_approved decimal(15,2), claim_amount_paid decimal(15,2),
    approval_ratio decimal(4,3), paid_ratio decimal(4,3), days_to_first_contact int, days_to_settlement int,
    claim_age_days int, injury_flag boolean, fatality_flag boolean, litigation_flag boolean,
    attorney_represented boolean, num_parties_involved int, siu_referral boolean, fraud_score decimal(5,1),
    suspicious_indicators_count int, adjuster_id varchar(20), adjuster_workload int, priority_score decimal(5,1)
    """,
    also_required=["customer_id"],
)

LABS = _history(
    "lab_results",
    "customer_id",
    """
    latest_test_date varchar(20), test_provider varchar(100), overall_health_score decimal(5,1),
    cardiovascular_score decimal(5,1), metabolic_score decimal(5,1), liver_function_score decimal(5,1),
    kidney_function_score decimal(5,1), bmi_category varchar(20), smoker_status varchar(20),
    blood_pressure_category varchar(20), cholesterol_category varchar(20), diabetes_risk_level varchar(20),
    glucose_category varchar(20), a1c_category varchar(20), ldl_category varchar(20), hdl_category varchar(20),
    triglycerides_category varchar(20), health_trend_6m varchar(20), risk_trend_6m varchar(20),
    num_abnormal_results int, regular_checkups_flag boolean, medication_adherence_score decimal(5,1)
    """,
)

PROVIDERS = _history(
    "provider_network",
    "provider_id",
    """
    provider_name varchar(200), provider_type varchar(50), specialty varchar(100), network_status varchar(20),
    quality_score decimal(3,1), patient_satisfaction_score decimal(5,1), cost_efficiency_score decimal(5,1),
    outcome_score decimal(5,1), fraud_risk_score decimal(5,1), siu_investigation_count int, suspended_flag boolean,
    state varchar(2), region varchar(50), urban_rural varchar(20), accredited_flag boolean, years_in_network int
    """,
)

TRANSACTIONS = Table(
    "customer_transactions",
    key="transaction_id",
    identity="transaction_id",
    required=("transaction_id", "customer_id", "event_timestamp"),
    definition="""
    transaction_id varchar(20), customer_id varchar(20), merchant_id varchar(20), amount decimal(15,2),
    currency varchar(5), transaction_type varchar(20), channel varchar(20), merchant_category varchar(50),
    merchant_country varchar(50), merchant_risk_score decimal(5,2), device_type varchar(20),
    device_fingerprint_match boolean, ip_country varchar(50), distance_from_home decimal(10,1),
    risk_score decimal(5,1), high_risk_merchant_flag boolean, unusual_amount_flag boolean,
    unusual_time_flag boolean, unusual_location_flag boolean, is_fraud boolean, event_timestamp timestamp_ntz,
    created_at timestamp_ntz
    """,
)

QUOTES = Table(
    "quote_requests",
    key="request_id",
    identity="request_id",
    required=("request_id", "request_timestamp"),
    definition="""
    request_id bigint, customer_id string, policy_id string, feature_service string,
    request_timestamp timestamp_ntz, requested_coverage double, requested_deductible double, policy_type string,
    term_months int, additional_drivers int, vehicle_age int
    """,
)

MESSAGES = Table(
    "topic_messages",
    key="message_id",
    identity="message_id",
    required=("message_id", "topic", "partition_no", "received_at"),
    definition="message_id bigint, topic string, partition_no int, payload string, received_at timestamp_ntz",
)

REQUEST_LOGS = Table(
    "request_logs",
    key="log_id",
    identity="log_id",
    required=("log_id",),
    definition="""
    log_id string, feature_service string, entity_keys array<string>, request_context string, batch_size int,
    concurrency int, request_timestamp timestamp_ntz, latency_ms double, success boolean, error string
    """,
)

SERVICES = Table(
    "feature_services",
    key="feature_service",
    identity="feature_service",
    required=("feature_service", "features", "feature_count", "transform_count"),
    definition="""
    feature_service string, use_case string, features array<string>, feature_count int, transform_count int,
    target_p99_ms int, expected_mean_ms int, replaces_service string, expected_gain_ms int
    """,
)

HISTORY_TABLES = (PROFILES, CREDIT, RISK, POLICIES, CLAIMS, LABS, PROVIDERS)
EVENT_TABLES = (*HISTORY_TABLES, TRANSACTIONS)

# The tables below are derived by jobs rather than ingested from extracts.
CLAIM_AGGREGATES = Table(
    "claims_aggregations",
    key="customer_id",
    identity="customer_id",
    required=("customer_id", "event_timestamp"),
    definition="""
    customer_id varchar(20), total_claims_lifetime int, claims_count_1y int, claims_count_3y int,
    claims_count_5y int, total_claims_amount_lifetime decimal(15,2), total_claims_amount_1y decimal(15,2),
    total_claims_amount_3y decimal(15,2), avg_claim_amount decimal(15,2), max_claim_amount decimal(15,2),
    avg_days_between_claims decimal(10,2), days_since_last_claim int, claim_frequency_score decimal(5,2),
    pct_claims_approved decimal(5,2), pct_claims_denied decimal(5,2), avg_approval_ratio decimal(5,2),
    fraud_claims_count int, siu_referral_count int, suspicious_claim_ratio decimal(5,2), auto_claims_count int,
    property_claims_count int, liability_claims_count int, medical_claims_count int,
    avg_settlement_days decimal(10,2), litigation_rate decimal(5,2), event_timestamp timestamp_ntz,
    created_at timestamp_ntz
    """,
)

# Derived features for the provider directory.
PROVIDER_FEATURES = Table(
    "provider_features",
    key="provider_id",
    identity="provider_id",
    required=("provider_id", "event_timestamp"),
    definition="""
    provider_id varchar(20), claims_volume_monthly bigint, unique_patients_monthly bigint, avg_claim_amount double,
    billing_anomaly_score double, referral_count_to bigint, referral_count_from bigint, referral_partners bigint,
    network_centrality_score double, event_timestamp timestamp_ntz, created_at timestamp_ntz
    """,
)

TRANSACTION_FEATURES = Table(
    "transaction_features",
    key="transaction_id",
    identity="transaction_id",
    required=("transaction_id", "customer_id", "event_timestamp"),
    definition="""
    transaction_id string, customer_id string, amount double, origin string, risk_score decimal(5,1),
    is_first_transaction boolean, minutes_since_last_txn bigint, txn_count_last_hour bigint,
    txn_count_last_24h bigint, event_timestamp timestamp_ntz, created_at timestamp_ntz
    """,
)

DERIVED_TABLES = (CLAIM_AGGREGATES, PROVIDER_FEATURES, TRANSACTION_FEATURES)
