"""Tests for the feature catalog, drift report and capacity plan."""

import math
import random
from collections import Counter

import pytest

from riskloom.functions.times import HOUR, MICROSECOND, MINUTE, SECOND
from riskloom.operators.distributions import distances
from riskloom.plans.capacity import serving_capacity_plan
from riskloom.plans.catalog import CUSTOMER_FEATURES, CUSTOMER_VIEW, open_store
from riskloom.plans.feature_reports import feature_catalog, feature_drift_report
from riskloom.sources.snapshots import Snapshot
from riskloom.sources.tables import CREDIT, PROFILES, REQUEST_LOGS, RISK, SERVICES
from tests.support import (
    CLUSTER_LIKE_CONF,
    NOON,
    add_extract_file,
    assert_rows_equal,
    create_df,
    collect_by_key,
    settings,
    run_reference_sql,
    values,
)


def test_all_definitions_have_descriptions(spark):
    catalog = open_store(spark, "").catalog
    for view in catalog.views.values():
        assert (
            view.description
            and view.entity.description
            and view.meanings.keys() == view.features.keys()
        )
        assert len(set(view.meanings.values())) == len(view.features)
    for service in catalog.services.values():
        assert service.description
        assert all(
            t.meanings.keys() == {*t.request_inputs, *t.outputs}
            for t in service.transforms
        )


def test_catalog_matches_reference_sql_and_stored_metadata(spark, awkward, tmp_path):
    catalog_df = feature_catalog(spark, awkward, str(tmp_path))
    expected = run_reference_sql(awkward, "feature_counts_and_use")
    assert collect_by_key(
        catalog_df.select(*expected.column_names), "feature_name"
    ) == {row["feature_name"]: row for row in expected.to_pylist()}
    assert dict(values(catalog_df, "feature_name", "data_type")) == CUSTOMER_FEATURES
    assert Counter(values(catalog_df, "source_table")) == {
        (PROFILES.name,): 13,
        (CREDIT.name,): 12,
        (RISK.name,): 16,
    }

    (snapshot_dir,) = tmp_path.glob(f"snapshots/{CUSTOMER_VIEW}/rows-*")
    comments = {
        column.name: column.metadata.get("comment")
        for column in spark.read.parquet(str(snapshot_dir)).schema
    }
    assert (
        dict(values(catalog_df, "feature_name", "description")).items()
        <= comments.items()
    )
    definitions = collect_by_key(
        Snapshot(spark, f"{tmp_path}/definitions").read(), "name"
    )
    assert (
        dict(entity="customer", feature_count=41, ttl_seconds=3600).items()
        <= definitions[CUSTOMER_VIEW].items()
    )
    assert definitions["quick_quote"]["tags"] == [("use_case", "production")]


def test_reports_list_all_features_when_tables_are_empty(spark, tmp_path):
    for table in (PROFILES, CREDIT, RISK, SERVICES, REQUEST_LOGS):
        data_dir = add_extract_file(tmp_path, table, [])
    assert [row[4:] for row in values(feature_catalog(spark, data_dir))] == [
        (0, 0, 0, [], 0)
    ] * 41
    assert [row[1:] for row in values(feature_drift_report(spark, data_dir))] == [
        (0, 0, 0, 0, None)
    ] * 41


def test_distances_match_brute_force_in_either_order_and_with_skew_handling(spark):
    rng = random.Random(4)
    schema = "income double, state string, flag boolean, unset int"
    baseline = [
        (
            rng.choice([None, 5.0, rng.gauss(0, 9)]),
            rng.choice(["", "a", "A"]),
            True,
            None,
        )
        for _ in range(400)
    ]
    current = [
        (rng.gauss(3, 9), rng.choice(["a", "b", None]), False, 1) for _ in range(250)
    ]

    def compute_proportions(column_index: int, predicate) -> list[list[float]]:
        samples = [
            [row[column_index] for row in rows if row[column_index] is not None]
            for rows in (baseline, current)
        ]
        return [
            [sum(predicate(v, x) for v in sample) / len(sample) for sample in samples]
            for x in {*samples[0], *samples[1]}
        ]

    expected = {
        "income": pytest.approx(
            max(abs(a - b) for a, b in compute_proportions(0, lambda v, x: v <= x))
        ),
        "state": pytest.approx(
            sum(abs(a - b) for a, b in compute_proportions(1, lambda v, x: v == x)) / 2
        ),
        "flag": 1.0,
        "unset": None,
    }
    dfs = [create_df(spark, schema, baseline), create_df(spark, schema, current)]
    assert (
        dict(values(distances(*dfs, [*expected]), "feature_name", "distance"))
        == expected
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            dict(
                values(
                    distances(*reversed(dfs), [*expected]), "feature_name", "distance"
                )
            )
            == expected
        )


def test_capacity_plan_counts_reads_and_in_flight_requests_at_boundaries(
    spark, tmp_path
):
    millisecond = 1000 * MICROSECOND
    requests = [
        (NOON, 0.2, ["a", "a", None, "b", "c"]),
        (NOON + millisecond, 1.0, None),
        (NOON + SECOND - MICROSECOND, math.nan, []),
        (NOON + HOUR - SECOND, 1000.001, ["a"]),
        (NOON + HOUR + MINUTE, 0.0, ["a", "A"]),
        (NOON + 2 * HOUR, math.inf, None),
        (NOON + 3 * HOUR, 1e300, None),
        (NOON + 9 * HOUR, 5.0, None),
        (None, 5.0, ["a"]),
    ]
    columns = ("log_id", "request_timestamp", "latency_ms", "entity_keys")
    logs = [
        dict(zip(columns, (str(n), *request))) for n, request in enumerate(requests)
    ]
    data_dir = add_extract_file(tmp_path, REQUEST_LOGS, logs * 2)
    assert values(
        serving_capacity_plan(spark, data_dir, keys_per_read=2, rate_limit=1)
    ) == [
        (NOON, 4, 3, 3, 2, 2, 1),
        (NOON + HOUR, 1, 1, 1, 1, 0, 1),
        (NOON + 2 * HOUR, 1, 0, 1, 0, 0, 0),
        (NOON + 3 * HOUR, 1, 0, 1, 0, 0, 1),
        (NOON + 9 * HOUR, 1, 0, 1, 0, 0, 2),
    ]
    assert_rows_equal(
        serving_capacity_plan(spark, data_dir),
        run_reference_sql(data_dir, "serving_capacity_plan"),
    )
