"""Evaluate models on an out-of-time holdout, whose labels must not leak into training."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.models.claim_outcomes import claim_reserve_model, siu_referral_model
from riskloom.models.claim_propensity import (
    claim_propensity_model,
    build_labeled_customers,
)
from riskloom.models.latency_cost import TERMS, latency_cost_model
from riskloom.models.training import ModelInputs, fit_classifier, with_probability
from riskloom.models.transaction_fraud import transaction_fraud_model
from riskloom.sources.tables import (
    CLAIMS,
    CREDIT,
    PROFILES,
    REQUEST_LOGS,
    RISK,
    SERVICES,
    TRANSACTIONS,
)
from tests.support import (
    add_extract_file,
    at,
    create_df,
    collect_by_key,
    run_reference_sql,
    values,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    "job, least_auc",
    [
        (claim_propensity_model, 0.65),
        (siu_referral_model, 0.72),
        (transaction_fraud_model, 0.78),
    ],
)
def test_classifier_auc_and_calibration_on_holdout(
    spark, medium, tmp_path, job, least_auc
):
    scored_pdf = (
        job(spark, medium, str(tmp_path))
        .toDF("key", "outcome", "probability")
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf.key.is_unique and scored_pdf.probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna().astype({"outcome": bool})
    auc = roc_auc(labeled_pdf.outcome, labeled_pdf.probability)
    assert auc >= least_auc
    assert 1 / 1.5 <= labeled_pdf.probability.mean() / labeled_pdf.outcome.mean() <= 1.5
    assert spark.read.json(f"{tmp_path}/quality.json").first().roc_auc == pytest.approx(
        auc, abs=1e-3
    )


def test_reserve_model_beats_constant_payout_ratio_baseline(spark, small):
    scored_pdf = claim_reserve_model(spark, small).toArrow().to_pandas()
    assert (
        np.isfinite(scored_pdf.predicted_reserve).all()
        and (scored_pdf.predicted_reserve >= 0).all()
    )
    abs_errors = (
        scored_pdf[["predicted_reserve", "baseline_reserve"]]
        .sub(scored_pdf.claim_amount_paid.astype(float), axis=0)
        .abs()
    )
    assert (
        abs_errors.predicted_reserve.mean() <= 0.85 * abs_errors.baseline_reserve.mean()
    )

    claims_pdf = (
        run_reference_sql(small, "current_claims").to_pandas().set_index("claim_id")
    )
    claims_pdf = claims_pdf[claims_pdf.claim_amount_requested.astype(float) > 0]
    settled_pdf = claims_pdf[
        (claims_pdf.event_timestamp < "2024-07-01")
        & claims_pdf.claim_amount_paid.notna()
    ]
    payout_ratio = float(
        settled_pdf.claim_amount_paid.sum() / settled_pdf.claim_amount_requested.sum()
    )
    expected_baseline = (
        claims_pdf[
            claims_pdf.event_timestamp >= "2024-07-01"
        ].claim_amount_requested.astype(float)
        * payout_ratio
    )
    assert dict(zip(scored_pdf.claim_id, scored_pdf.baseline_reserve)) == pytest.approx(
        expected_baseline.to_dict()
    )


def test_holdout_labels_do_not_leak_into_fraud_probabilities(spark, awkward, tmp_path):
    original = pq.read_table(TRANSACTIONS.path(awkward))
    is_holdout = pc.greater_equal(original["event_timestamp"], at("2025-06-22"))
    labels = pc.if_else(
        is_holdout, pc.invert(original["is_fraud"]), original["is_fraud"]
    )
    flipped = original.set_column(
        original.column_names.index("is_fraud"), "is_fraud", labels
    )

    def predict_probabilities(dir_name: str, transactions) -> dict:
        scored_df = transaction_fraud_model(
            spark, add_extract_file(tmp_path / dir_name, TRANSACTIONS, transactions)
        )
        return dict(values(scored_df, "transaction_id", "fraud_probability"))

    assert predict_probabilities("flipped", flipped) == pytest.approx(
        predict_probabilities("original", original), abs=1e-9
    )


def test_propensity_features_exclude_data_after_cutoff(spark, tmp_path):
    cutoff = at("2023-07-01")
    after_cutoff = at("2023-07-01 00:00:01")
    signup_times = {"A": cutoff, "B": cutoff, "C": after_cutoff}
    add_extract_file(
        tmp_path,
        PROFILES,
        [
            {"customer_id": customer_id, "event_timestamp": ts}
            for customer_id, ts in signup_times.items()
        ],
    )
    add_extract_file(
        tmp_path,
        CREDIT,
        [{"customer_id": "A", "event_timestamp": after_cutoff, "credit_score": 400}],
    )
    add_extract_file(tmp_path, RISK, [])
    filings = [("A", at("2024-06-30")), ("B", cutoff), ("B", at("2024-06-30 00:00:01"))]
    claims = [
        {"claim_id": str(n), "customer_id": customer_id, "event_timestamp": ts}
        for n, (customer_id, ts) in enumerate(filings)
    ]
    customers_df = build_labeled_customers(
        spark, add_extract_file(tmp_path, CLAIMS, claims), cutoff
    )
    assert values(
        customers_df, "customer_id", "credit_score", "recent_claims", "had_claim"
    ) == [
        ("A", None, 0, True),
        ("B", None, 1, False),
    ]


@pytest.mark.parametrize(
    "examples", [[], [(None, "web", False)] * 8], ids=["no examples", "one outcome"]
)
def test_classifier_handles_null_features_and_missing_classes(
    spark, tmp_path, examples
):
    schema = "amount double, channel string, is_fraud boolean"
    model_path = str(tmp_path / "model")
    fit_classifier(
        create_df(spark, schema, examples),
        "is_fraud",
        ModelInputs(["amount"], ["channel"]),
        10,
        model_path,
    )
    scored_df = with_probability(
        create_df(spark, schema, [(None, None, None), (1e9, "unseen", None)]),
        model_path,
        "probability",
    )
    assert all(
        0 < probability <= 0.5 for (probability,) in values(scored_df, "probability")
    )


@pytest.mark.parametrize(
    "categories", [["channel"], []], ids=["one slot", "no categories"]
)
def test_numeric_features_do_not_collide_with_a_single_hash_bucket(
    spark, tmp_path, categories
):
    examples = [(1.0, 0.0, "web", True), (0.0, 1.0, "web", False)] * 20
    train_df = create_df(
        spark, "up double, down double, channel string, is_fraud boolean", examples
    )
    model_path = str(tmp_path / "m")
    fit_classifier(
        train_df,
        "is_fraud",
        ModelInputs(["up", "down"], categories, slots=1),
        1,
        model_path,
    )
    predictions = values(
        with_probability(train_df, model_path, "probability"), "is_fraud", "probability"
    )
    assert all(
        abs(probability - is_fraud) < 0.1 for is_fraud, probability in predictions
    )


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_latency_cost_model_matches_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    observations_pdf = (
        run_reference_sql(data_dir, "latency_observations")
        .to_pandas()
        .assign(intercept=1)
    )
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        observations_pdf[[*TERMS]].to_numpy(float), observations_pdf.ms
    )
    r_squared = 1 - residual_ss / (
        observations_pdf.ms.var() * (len(observations_pdf) - 1)
    )
    fit_by_term = collect_by_key(latency_cost_model(spark, data_dir), "term")
    assert [fit_by_term[term]["coefficient"] for term in TERMS] == pytest.approx(
        coefficients, rel=1e-9
    )
    for row in fit_by_term.values():
        assert (row["samples"], row["r_squared"]) == pytest.approx(
            (len(observations_pdf), r_squared)
        )


def test_latency_cost_model_handles_collinearity_and_zero_variance(
    spark, tiny, tmp_path
):
    add_extract_file(tmp_path, SERVICES, pq.read_table(SERVICES.path(tiny)))

    def make_request_logs(service: str) -> list[dict]:
        base_record = {"feature_service": service, "success": True, "latency_ms": 8.0}
        return [
            {
                **base_record,
                "log_id": f"{service}{n}",
                "batch_size": n,
                "concurrency": n * n,
            }
            for n in range(6)
        ]

    data_dir = add_extract_file(
        tmp_path,
        REQUEST_LOGS,
        make_request_logs("quick_quote") + make_request_logs("standard_quote"),
    )
    collinear_df = latency_cost_model(spark, data_dir)
    assert set(values(collinear_df, "coefficient", "samples", "r_squared")) == {
        (None, 12, None)
    }
    constant_df = latency_cost_model(
        spark,
        add_extract_file(
            tmp_path, REQUEST_LOGS, make_request_logs("customer_baseline")
        ),
    )
    assert values(constant_df, "coefficient", "r_squared") == [(0.0, None)] * 4 + [
        (8.0, None)
    ]
