"""Test feature services over built tables, the end-to-end claims pipeline, and concurrency and SLA limits."""

import json

import pytest
from pyspark.sql import functions as F

from riskloom.models.quality import evaluate_classifier
from riskloom.plans.assessment import claims_assessment_service, fraud_detection_service
from riskloom.plans.catalog import CLAIMS_SERVICE, open_store
from riskloom.plans.claim_handling import claim_triage, claims_fraud_indicators
from riskloom.plans.claims_flow import claims_end_to_end
from riskloom.plans.latency import concurrency_limits, sla_compliance
from riskloom.plans.serving import open_feature_log
from riskloom.plans.transactions import transaction_features_build
from riskloom.sources.tables import CLAIMS, REQUEST_LOGS, SERVICES, TRANSACTIONS
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    assert_rows_equal,
    create_df,
    collect_by_key,
    run_reference_sql,
    stopped_at,
    values,
)


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_claims_assessment_serves_from_built_feature_tables(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    responses_df = claims_assessment_service(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        responses_df.drop("network_centrality_score", "log_id"),
        run_reference_sql(data_dir, "claim_lookups"),
    )
    assert responses_df.where(
        "isnull(network_centrality_score) <> isnull(referral_count_to)"
    ).isEmpty()

    features = [
        "claims_aggregation_features:claims_count_1y",
        "provider_activity_features:network_centrality_score",
    ]
    keys_df = responses_df.select("customer_id", "provider_id")
    features_df = open_store(spark, data_dir, built=str(tmp_path)).latest(
        keys_df, features
    )
    assert_rows_equal(features_df, responses_df.select(*features_df.columns))


def test_claim_lookup_logging_is_idempotent(spark, tiny, tmp_path):
    for _ in range(2):
        responses_df = claims_assessment_service(spark, tiny, str(tmp_path))
    log_df = open_feature_log(spark, str(tmp_path), "feature_logs_claims").read()
    assert values(log_df, "request_id", "entity_key", "log_id") == values(
        responses_df, "message_id", "claim_id", "log_id"
    )
    for log_id, entry in collect_by_key(log_df, "log_id").items():
        assert len(log_id) <= 50 and entry["feature_service"] == "claims_assessment_v1"
        assert json.loads(entry["features_requested"]) == [*CLAIMS_SERVICE.features]


def test_feature_store_and_fraud_service_serve_transactions_by_id(
    spark, tiny, tmp_path
):
    known_transaction = values(
        TRANSACTIONS.read(spark, tiny), "transaction_id", "customer_id"
    )[0]
    requests_df = create_df(
        spark, "transaction_id string", [(known_transaction[0],), ("unknown",), (None,)]
    )
    transaction_features_build(spark, tiny, str(tmp_path))
    from_history_df = open_store(spark, tiny, built=str(tmp_path)).serve(
        "fraud_detection_v1", requests_df
    )
    for served_df in (
        from_history_df,
        fraud_detection_service(spark, tiny, transaction_ids=requests_df),
    ):
        expected = [
            (None, None, None),
            (*known_transaction, "history"),
            ("unknown", None, None),
        ]
        assert values(served_df, "transaction_id", "customer_id", "origin") == expected


def test_claims_pipeline_matches_standalone_jobs_and_meets_quality_thresholds(
    spark, medium
):
    assessed_df = claims_end_to_end(spark, medium)
    claims_df = CLAIMS.current(spark, medium)
    standalone_df = claim_triage(spark, medium).join(
        claims_fraud_indicators(spark, medium), ["claim_id", "customer_id"]
    )
    shared_cols = ("claim_id", "customer_id", "priority", "signal_count")
    assert_rows_equal(
        assessed_df.select(*shared_cols), standalone_df.select(*shared_cols)
    )
    assert assessed_df.where(
        "isnull(predicted_reserve) = coalesce(claim_amount_requested > 0, false)"
    ).isEmpty()

    def compute_ratio_to_requested(df, amount_col: str) -> float:
        valid_df = df.where(f"claim_amount_requested > 0 AND {amount_col} IS NOT NULL")
        return float(
            valid_df.agg(F.sum(amount_col) / F.sum("claim_amount_requested")).first()[0]
        )

    payout_ratio = compute_ratio_to_requested(
        claims_df.where("event_timestamp < '2024-07-01'"), "claim_amount_paid"
    )
    assert (
        1 / 1.5
        < compute_ratio_to_requested(assessed_df, "predicted_reserve") / payout_ratio
        < 1.5
    )
    holdout_df = assessed_df.join(
        claims_df.where("event_timestamp >= '2024-07-01'"), "claim_id"
    )
    assert (
        evaluate_classifier(holdout_df, "siu_referral", "referral_probability")
        .first()
        .roc_auc
        > 0.68
    )


def test_claims_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward, tmp_path
):
    with pytest.raises(SimulatedCrash), stopped_at(8):
        claims_end_to_end(spark, awkward, str(tmp_path))
    model_mtimes = {
        path: path.stat().st_mtime
        for path in tmp_path.glob("referral_model/**/*.parquet")
    }
    assessed_df = claims_end_to_end(spark, awkward, str(tmp_path))
    assert_rows_equal(claims_end_to_end(spark, awkward, str(tmp_path)), assessed_df)
    assert model_mtimes and all(
        path.stat().st_mtime == mtime for path, mtime in model_mtimes.items()
    )
    assert len(list(tmp_path.glob("**/_commits/*.json"))) == 7
    assert all(
        0 <= row["referral_probability"] <= 1
        for row in collect_by_key(assessed_df, "claim_id").values()
    )


def write_request_logs(tmp_path, services: list[dict], calls: list[tuple]) -> str:
    """Write service and request log extracts and return the data directory.

    Each call is a (service, batch size, concurrency, latency) tuple, with a latency of None if it failed.
    """
    columns = ("feature_service", "batch_size", "concurrency", "latency_ms")
    rows = [
        {"log_id": str(n), "success": bool(call[3]), **dict(zip(columns, call))}
        for n, call in enumerate(calls)
    ]
    add_extract_file(tmp_path, SERVICES, services)
    return add_extract_file(tmp_path, REQUEST_LOGS, rows)


def test_concurrency_limits_cover_all_services_and_treat_failures_as_unsafe(
    spark, tmp_path
):
    services = [
        {"feature_service": name, "target_p99_ms": 100}
        for name in ("broken", "flaky", "idle", "slow")
    ]
    calls = [
        ("broken", 1, 1, None),
        ("flaky", 1, 1, 20.0),
        ("flaky", 1, 5, 20.0),
        ("flaky", 1, 5, None),
    ]
    calls += [
        ("slow", 1, 1, 50.0),
        ("slow", 1, 5, 100.0),
        ("slow", 1, 10, 101.0),
        ("slow", 1, 25, 60.0),
    ]
    assert values(
        concurrency_limits(spark, write_request_logs(tmp_path, services, calls))
    ) == [
        ("broken", 100, 1, None, None),
        ("flaky", 100, 5, 1, 20.0),
        ("idle", 100, None, None, None),
        ("slow", 100, 10, 5, 100.0),
    ]


def test_transform_time_is_measured_against_baseline_at_same_load(spark, tmp_path):
    services = [
        {"feature_service": "priced", "feature_count": 10, "transform_count": 1}
    ]
    calls = [
        ("customer_baseline", 2, 1, 60.0),
        ("customer_baseline", 2, 1, 100.0),
        ("customer_baseline", 0, 1, 9.0),
    ]
    calls += [
        ("priced", 2, 1, 44.0),
        ("priced", 2, 5, 500.0),
        ("priced", 0, 1, 500.0),
        ("priced", 2, 1, None),
    ]
    (sla_row,) = values(
        sla_compliance(spark, write_request_logs(tmp_path, services, calls))
    )
    assert sla_row == (
        "priced",
        3,
        348.0,
        500.0,
        None,
        None,
        True,
        True,
        "good",
        12.0,
        12.0,
        0.0,
    )
