"""Test the physical plan properties that the jobs rely on to scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit

from riskloom.jobs import discover_jobs
from riskloom.operators.lookup import lookup
from riskloom.operators.point_in_time import HistorySpec, point_in_time_join
from riskloom.operators.timeline import Slicing
from riskloom.operators.versions import newest
from riskloom.plans.catalog import VIEW_NAMES, open_store
from riskloom.plans.latency import load_test_matrix
from riskloom.plans.quoting import premium_quote
from riskloom.sources.tables import CREDIT, PROFILES, QUOTES, RISK
from riskloom.sources.warehouse import Warehouse
from riskloom.store import FeatureStore
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    at,
    get_executed_plan,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "name",
    [
        "comprehensive_quote",
        "customer_360",
        "logged_request_pricing",
        "claims_mix",
        "baseline_overhead",
    ],
)
def test_no_python_udfs_cross_joins_or_forced_broadcasts(spark, tiny, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|Cartesian|NestedLoop|Broadcast",
            get_executed_plan(discover_jobs()[name](spark, tiny)),
        )


def test_pricing_prunes_columns_and_deduplicates_before_shuffle(spark, tiny):
    plan = get_executed_plan(premium_quote(spark, tiny))
    assert not re.search(
        "occupation|annual_income|overall_risk_score|policy_type", plan
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3


def test_premium_filter_does_not_inline_pricing_expression(spark, tiny):
    plan = get_executed_plan(
        premium_quote(spark, tiny).where("estimated_monthly_premium > 100")
    )
    assert not any(
        "requested_coverage" in line for line in plan.splitlines() if " Filter " in line
    )


def test_snapshot_time_range_is_pushed_down_to_scan(spark, tiny):
    view = open_store(spark, tiny).catalog.view(VIEW_NAMES[CREDIT])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            view.snapshot(spark, at("2025-06-01"), at("2025-07-01"))
        )
    assert (
        "GreaterThanOrEqual(event_timestamp" in plan
        and "LessThanOrEqual(event_timestamp" in plan
    )


def test_lookup_uses_skew_join_directly_after_deduplication(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = newest(
        spark.range(1000).selectExpr("id % 500 AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in get_executed_plan(lookup(skewed_df, lookup_df, ["key"]))


def test_point_in_time_join_shuffles_once_for_all_histories(spark, tiny):
    feature_by_table = {PROFILES: "age", CREDIT: "credit_score", RISK: "dui_flag"}
    histories = [
        HistorySpec(table.read(spark, tiny), [feature])
        for table, feature in feature_by_table.items()
    ]
    plan = get_executed_plan(
        point_in_time_join(
            QUOTES.read(spark, tiny), ["customer_id"], "request_timestamp", histories
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "load_test_matrix",
        "latency_pivot",
        "sla_compliance",
        "concurrency_limits",
        "transform_overhead",
    ],
)
def test_latency_jobs_scan_request_log_once(spark, tiny, name):
    assert (
        get_executed_plan(discover_jobs()[name](spark, tiny)).count(
            "FileScan parquet [log_id"
        )
        == 1
    )


def test_bucketed_warehouse_tables_join_without_shuffle(spark, tiny, tmp_path):
    warehouse = Warehouse(spark, "colocated")
    warehouse.create_namespace(str(tmp_path))
    for table in (CREDIT, RISK):
        warehouse.recreate(table, buckets=4)
        warehouse.fill(table, table.read(spark, tiny))
    credit_df, risk_df = (
        newest(warehouse.source(table).read(spark), ["customer_id"])
        for table in (CREDIT, RISK)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_executed_plan(
            credit_df.join(risk_df, "customer_id").select("credit_score", "dui_flag")
        )


def test_bucketed_snapshot_lookup_avoids_shuffle_and_broadcasts_hot_key(
    spark, tiny, tmp_path
):
    Warehouse(spark, "serving").create_namespace(str(tmp_path / "serving"))
    store = FeatureStore(
        spark, open_store(spark, tiny).catalog, str(tmp_path), namespace="serving"
    )
    store.materialize(VIEW_NAMES[CREDIT])
    skewed_key_expr = (
        "format_string('CUST%08d', if(id % 3 = 0, 77, id % 200)) AS customer_id"
    )
    spark.range(3000).selectExpr("id", skewed_key_expr).write.bucketBy(
        8, "customer_id"
    ).saveAsTable("serving.requests")
    requests_df = spark.table("serving.requests")
    features = [f"{VIEW_NAMES[CREDIT]}:credit_score"]
    with settings(spark, CLUSTER_LIKE_CONF):
        served_df = store.latest(requests_df, features)
        plan = get_executed_plan(served_df)
    assert "Exchange hashpartitioning" not in plan and re.search(
        "BroadcastHashJoin .* LeftOuter", plan
    )
    assert_rows_equal(served_df, open_store(spark, tiny).latest(requests_df, features))

    updates = {
        "event_timestamp": expr("TIMESTAMP_NTZ '2030-01-01'"),
        "credit_score": lit(None),
    }
    push_df = CREDIT.current(spark, tiny).where(
        "customer_id IN ('CUST00000005', 'CUST00000077')"
    )
    store.push(VIEW_NAMES[CREDIT], push_df.withColumns(updates))
    with settings(spark, CLUSTER_LIKE_CONF):
        after_push_df = store.latest(requests_df, features)
        assert re.search(
            r"serving.customer_credit_features\S* .* Bucketed: true",
            get_executed_plan(after_push_df),
        )
    assert_rows_equal(
        after_push_df,
        open_store(spark, tiny, str(tmp_path)).latest(requests_df, features),
    )
    assert after_push_df.where(
        "customer_id = 'CUST00000077' AND credit_score IS NOT NULL"
    ).isEmpty()


def test_slicing_is_planned_once_per_partition_key(spark, tiny):
    with patch.object(Slicing, "plan", wraps=Slicing.plan) as plan_spy:
        discover_jobs()["claims_training_set"](spark, tiny)
    assert sorted(call.args[1] for call in plan_spy.call_args_list) == [
        ["customer_id"],
        ["policy_id"],
        ["provider_id"],
    ]
    assert all(call.args[3] > 0 for call in plan_spy.call_args_list)


@pytest.mark.parametrize(
    "chosen", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_percentiles_scan_and_aggregate_request_log_once(spark, tiny, chosen):
    with settings(spark, chosen):
        plan = get_executed_plan(load_test_matrix(spark, tiny))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"functions=\[partial_count\(sample#\d+\)\]", plan)) == 1
    # The shuffled partial counts are merged twice: once for the histogram and once shared by both joins.
    assert len(re.findall(r"functions=\[count\(sample#\d+\)\]", plan)) == 2


def get_broadcast_join_keys(spark, job_name: str, data_dir: str) -> set[str]:
    """Return the first key of each broadcast join in a job's intermediate Parquet writes and final result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(get_executed_plan(discover_jobs()[job_name](spark, data_dir)))
    return set(re.findall(r"Broadcast\w+Join .*?(\w+)#", "\n".join(plans)))


def test_centrality_does_not_broadcast_edges_or_ranks(spark, tiny):
    assert get_broadcast_join_keys(spark, "provider_centrality", tiny) == set()


def test_provider_features_broadcast_only_claim_type_baselines(spark, tiny):
    assert get_broadcast_join_keys(spark, "provider_features_build", tiny) == {
        "claim_type"
    }


def test_claims_service_does_not_broadcast_snapshots_or_feature_log(spark, tiny):
    assert get_broadcast_join_keys(spark, "claims_assessment_service", tiny) <= {
        "claim_type",
        "feature_service",
    }


def test_bulk_lookups_do_not_broadcast_snapshots(spark, tiny):
    served_df = open_store(spark, tiny).latest(
        QUOTES.read(spark, tiny), [f"{VIEW_NAMES[CREDIT]}:credit_score"]
    )
    assert "Broadcast" not in get_executed_plan(served_df)
