"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.plans.latency import approx_latency_percentiles
from riskloom.plans.providers import (
    approx_provider_patients,
    provider_centrality,
    provider_features_build,
)
from riskloom.plans.traffic import approx_hot_entities
from riskloom.sources.tables import CLAIMS, REQUEST_LOGS
from tests.support import (
    add_extract_file,
    assert_rows_equal,
    at,
    collect_by_key,
    run_reference_sql,
    values,
)


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_daily_percentiles_are_within_rank_error(spark, data_dir):
    exact = {
        (s, day): ms
        for s, day, ms in zip(
            *run_reference_sql(data_dir, "daily_latency_samples").to_pydict().values()
        )
    }
    estimated = {
        row[:2]: row[2:] for row in values(approx_latency_percentiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *estimates) in estimated.items():
        assert count == len(exact[group])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = math.floor(count * (quantile - 0.002)) - 1
            high = math.floor(count * (quantile + 0.002)) + 1
            assert (
                exact[group][max(low, 0)]
                <= estimate
                <= exact[group][min(high, count - 1)]
            )


def test_distinct_patient_estimates_are_within_tolerance(spark, data_dir):
    key_columns = ["provider_id", "month_start", "claims_volume_monthly"]
    exact = (
        run_reference_sql(data_dir, "exact_provider_patients")
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    estimated = (
        approx_provider_patients(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert estimated.index.equals(exact.index)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 1)).all(axis=None)
    assert (estimated >= 1).all(axis=None)


def test_patient_counts_once_per_twelve_month_window_even_with_empty_id(
    spark, tmp_path
):
    visits = [("", "2024-01-31"), ("C1", "2024-12-01"), ("C1", "2025-01-01")]
    claims = [
        dict(
            claim_id=day,
            provider_id="P1",
            customer_id=customer_id,
            event_timestamp=at(day),
        )
        for customer_id, day in visits
    ]
    estimated_df = approx_provider_patients(
        spark, add_extract_file(tmp_path, CLAIMS, claims)
    )
    assert [row[-2:] for row in values(estimated_df)] == [(1, 1), (1, 2), (1, 1)]


def test_detects_hot_keys(spark, data_dir):
    exact = Counter(
        run_reference_sql(data_dir, "logged_keys")["customer_id"]
        .drop_null()
        .to_pylist()
    )
    total = exact.total()
    hot_keys = collect_by_key(approx_hot_entities(spark, data_dir), "entity_key")
    assert {key for key in exact if exact[key] >= 0.01 * total} <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert row["total_lookups"] == total
        assert exact[key] >= 0.005 * total
        assert abs(row["estimated_lookups"] - exact[key]) <= 0.002 * total


@pytest.mark.parametrize(
    "keys",
    [[None], [f"C{n}" for n in range(30_000)]],
    ids=["no lookups", "none stands out"],
)
def test_no_hot_keys(spark, tmp_path, keys):
    data_dir = add_extract_file(
        tmp_path, REQUEST_LOGS, [{"log_id": "a"}, {"log_id": "b", "entity_keys": keys}]
    )
    assert values(approx_hot_entities(spark, data_dir)) == []


def test_centrality_matches_exact_pagerank_within_tolerance(spark, data_dir):
    providers = sorted(
        run_reference_sql(data_dir, "current_providers")["provider_id"].to_pylist()
    )
    provider_index = {provider: index for index, provider in enumerate(providers)}
    size = len(providers)
    adjacency = np.zeros((size, size))
    for referral in run_reference_sql(data_dir, "referrals").to_pylist():
        adjacency[
            provider_index[referral["target"]], provider_index[referral["source"]]
        ] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(size, 0.15 / size),
    )

    provider_ids, ranks, scores = zip(*values(provider_centrality(spark, data_dir)))
    assert list(provider_ids) == providers
    assert sum(ranks) == pytest.approx(1, abs=1e-12)
    np.testing.assert_allclose(ranks, exact, rtol=1e-3)
    np.testing.assert_allclose(scores, exact / exact.max(), rtol=1e-3)


def test_provider_table_contains_derived_features(spark, small):
    features_df = provider_features_build(spark, small)
    assert_rows_equal(
        features_df.drop("network_centrality_score"),
        run_reference_sql(small, "provider_features"),
    )
    scores = [score for (score,) in values(features_df, "network_centrality_score")]
    assert 0 < scores[0] < scores[-1] == 1
