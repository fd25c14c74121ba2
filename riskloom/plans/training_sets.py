"""Point-in-time correct training sets: each row gets only the features that were valid at its timestamp."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.point_in_time import (
    HistorySpec,
    point_in_time_join,
    point_in_time_timeline,
)
from riskloom.operators.timeline import Slicing
from riskloom.operators.trailing import (
    TrailingAggregate,
    build_trailing_timeline,
    with_trailing_aggregates,
)
from riskloom.operators.versions import newest
from riskloom.plans.catalog import TTLS
from riskloom.session import resolve_output_dir, write_dataset
from riskloom.sources.tables import (
    CLAIMS,
    CREDIT,
    LABS,
    POLICIES,
    PROFILES,
    PROVIDERS,
    QUOTES,
    RISK,
    TRANSACTIONS,
    Table,
)


def _history_with_event_time(
    versions: DataFrame,
    features: list[str],
    time_alias: str,
    ttl: timedelta | None = None,
) -> HistorySpec:
    """Build a ``HistorySpec`` that also outputs the matched version's event timestamp as ``time_alias``."""
    return HistorySpec(
        versions, [*features, "event_timestamp"], ttl, {"event_timestamp": time_alias}
    )


def underwriting_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ttls: Mapping[Table, timedelta | None] = TTLS,
) -> DataFrame:
    """Write a training set of quotes with the profile, credit and risk features valid at request time.

    ``ttls`` overrides the TTL per table; a value of ``None`` disables expiry.
    """
    columns_by_table = {
        PROFILES: (["age", "state", "region_risk_zone"], "profile_time"),
        CREDIT: (["credit_score", "insurance_score"], "credit_time"),
        RISK: (["overall_risk_score", "num_claims_3y"], "risk_time"),
    }
    histories = [
        _history_with_event_time(
            table.read(spark, data_dir),
            *columns_by_table[table],
            ttls.get(table, TTLS[table])
        )
        for table in columns_by_table
    ]
    quotes = QUOTES.read(spark, data_dir).select(
        "request_id", "customer_id", "request_timestamp"
    )
    training_df = point_in_time_join(
        quotes, ["customer_id"], "request_timestamp", histories
    )
    return write_dataset(
        training_df,
        resolve_output_dir(spark, "training", output),
        "underwriting_training_set",
    )


def transaction_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training set of transactions with fraud labels and point-in-time risk and credit features."""
    raw_df = TRANSACTIONS.read(spark, data_dir)
    transactions = TRANSACTIONS.without_copies(
        raw_df, "customer_id", "event_timestamp", "amount", "is_fraud"
    )
    histories = [
        _history_with_event_time(
            RISK.read(spark, data_dir),
            ["overall_risk_score", "fraud_risk_score"],
            "risk_time",
        ),
        _history_with_event_time(
            CREDIT.read(spark, data_dir), ["credit_score"], "credit_time"
        ),
    ]
    training_df = point_in_time_join(
        transactions, ["customer_id"], "event_timestamp", histories, outline=raw_df
    )
    return write_dataset(
        training_df,
        resolve_output_dir(spark, "training", output),
        "transaction_training_set",
    )


def claims_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training set of claims with SIU referral labels and point-in-time features.

    Features cover the policy, the provider, recent lab results and the customer's prior claim count.
    """
    raw_df = CLAIMS.read(spark, data_dir)
    time_column = "event_timestamp"
    claim_columns = ["claim_id", "customer_id", time_column, "siu_referral"]
    histories = {
        "policy_id": HistorySpec(
            POLICIES.read(spark, data_dir), ["coverage_amount", "deductible"]
        ),
        "provider_id": HistorySpec(
            PROVIDERS.read(spark, data_dir),
            ["network_status", "fraud_risk_score"],
            renamed={"fraud_risk_score": "provider_fraud_risk"},
        ),
        "customer_id": HistorySpec(
            LABS.read(spark, data_dir),
            ["overall_health_score", "smoker_status"],
            TTLS[LABS],
        ),
    }
    claims = newest(raw_df, ["claim_id"]).select(
        *claim_columns, "policy_id", "provider_id"
    )
    prior_claims = TrailingAggregate("prior_claims", "count", None)
    claim_keys = raw_df.select("claim_id", time_column, *histories)
    timelines = {
        key: [point_in_time_timeline(claim_keys, key, time_column, history)]
        for key, history in histories.items()
    }
    timelines["customer_id"].append(
        build_trailing_timeline(
            claim_keys, "customer_id", time_column, [prior_claims], include_now=False
        )
    )
    slicings = Slicing.plan_each(timelines)

    training_df = claims
    for key, history in histories.items():
        training_df = point_in_time_join(
            training_df, [key], time_column, [history], claim_keys, slicings[key]
        )
    training_df = with_trailing_aggregates(
        training_df,
        ["customer_id"],
        time_column,
        [prior_claims],
        False,
        claim_keys,
        slicings["customer_id"],
    )
    feature_columns = [
        name
        for name in training_df.columns
        if name not in (*claims.columns, prior_claims.name)
    ]
    training_df = training_df.select(
        *claim_columns, *feature_columns, prior_claims.name
    )
    return write_dataset(
        training_df,
        resolve_output_dir(spark, "training", output),
        "claims_training_set",
    )


JOBS = (underwriting_training_set, transaction_training_set, claims_training_set)
