"""Tests for feature store definitions, materialization and retrieval."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from riskloom.definitions import DefinitionError
from riskloom.plans.catalog import CUSTOMER_VIEW, FEATURE_GROUPS, VIEW_NAMES, open_store
from riskloom.plans.materialization import (
    materialize_all_views,
    materialize_customer_view,
    materialize_incremental,
)
from riskloom.plans.quoting import DEFAULT_REQUEST_CONTEXT, book_repricing, quick_quote
from riskloom.plans.serving import feature_service_dispatch, latest_lookup
from riskloom.plans.underwriting import underwriting_end_to_end
from riskloom.schema import SchemaError
from riskloom.sources.tables import CREDIT, PROFILES, QUOTES, RISK, SERVICES
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    assert_rows_equal,
    at,
    get_executed_plan,
    create_df,
    run_reference_sql,
    stopped_at,
    values,
)

CREDIT_VIEW = VIEW_NAMES[CREDIT]


@pytest.fixture
def one_customer(tmp_path) -> str:
    """Write extracts for one customer whose credit score rises from 720 to 810 at noon."""
    morning_row = {"customer_id": "C1", "event_timestamp": at("2025-06-30 09:00")}
    add_extract_file(
        tmp_path,
        PROFILES,
        [{**morning_row, "age": 35, "region_risk_zone": 3, "has_agent": False}],
    )
    add_extract_file(tmp_path, RISK, [{**morning_row, "overall_risk_score": 30.1}])
    noon_row = {
        **morning_row,
        "event_timestamp": at("2025-06-30 12:00"),
        "credit_score": 810,
    }
    return add_extract_file(
        tmp_path, CREDIT, [{**morning_row, "credit_score": 720}, noon_row]
    )


def test_groups_and_services_have_expected_feature_counts(spark, tiny):
    assert [len(group) for group in FEATURE_GROUPS.values()] == [
        5,
        10,
        20,
        13,
        12,
        16,
        41,
    ]
    expected_counts = dict(
        quick_quote=13,
        standard_quote=18,
        comprehensive_quote=49,
        customer_baseline=41,
        premium_only=11,
    )
    for nominal_count, stored_count in {5: 5, 10: 10, 20: 20, 40: 41}.items():
        expected_counts |= {
            f"customer_{nominal_count}_features": stored_count,
            f"customer_{nominal_count}_with_premium": stored_count + 8,
        }
    store = open_store(spark, tiny)
    requests_df = QUOTES.read(spark, tiny)
    assert {
        name: len(store.serve(name, requests_df).columns) - len(requests_df.columns)
        for name in expected_counts
    } == expected_counts


def test_unknown_or_conflicting_names_raise_definition_error(spark, tiny):
    store = open_store(spark, tiny)
    requests_df = QUOTES.read(spark, tiny)
    conflicting_refs = [f"{CUSTOMER_VIEW}:age", f"{VIEW_NAMES[PROFILES]}:age"]
    for features in (
        ["nowhere:age"],
        [f"{CUSTOMER_VIEW}:height"],
        ["age"],
        conflicting_refs,
        ["policy_features:policy_type"],
    ):
        with pytest.raises(DefinitionError):
            store.latest(requests_df, features)
    assert (
        store.latest(requests_df, conflicting_refs, full_names=True).columns[-1]
        == "customer_profile_features__age"
    )
    with pytest.raises(DefinitionError, match="unknown service"):
        store.serve("slow_quote", requests_df)
    with pytest.raises(DefinitionError, match="unknown feature group"):
        latest_lookup(spark, tiny, "basic_6")


def test_missing_inputs_or_features_raise_schema_error(spark, tiny):
    store = open_store(spark, tiny)
    requests_df = QUOTES.read(spark, tiny)
    for column in ("term_months", "customer_id"):
        with pytest.raises(SchemaError, match=column):
            store.serve("quick_quote", requests_df.drop(column))
    with pytest.raises(SchemaError, match="vehicle_age"):
        book_repricing(
            spark,
            tiny,
            {name: 1 for name in DEFAULT_REQUEST_CONTEXT if name != "vehicle_age"},
        )
    with pytest.raises(SchemaError, match="height"):
        replace(store.catalog.view(CREDIT_VIEW), features={"height": "int"}).snapshot(
            spark
        )


def test_pricing_service_uses_latest_or_point_in_time_features(spark, one_customer):
    request_times = ("08:00", "10:00", "11:00", "12:30")
    requests_df = create_df(
        spark,
        "customer_id string, time timestamp_ntz",
        [("C1", at(f"2025-06-30 {time}")) for time in request_times],
    )
    store = open_store(spark, one_customer)
    latest_df = store.serve("premium_only", requests_df, DEFAULT_REQUEST_CONTEXT)
    assert set(values(latest_df, "credit_score", "estimated_annual_premium")) == {
        (810, 544.0)
    }
    point_in_time_df = store.serve(
        "premium_only", requests_df, DEFAULT_REQUEST_CONTEXT, time="time"
    )
    assert [
        row[1:] for row in values(point_in_time_df, "time", "age", "credit_score")
    ] == [
        (None, None),
        (35, 720),
        (None, None),
        (None, 810),
    ]


def test_fetch_pushes_down_entity_key_filters(spark, one_customer):
    store = open_store(spark, one_customer)
    quotes_df = store.fetch(
        "quick_quote",
        [{"customer_id": key, **DEFAULT_REQUEST_CONTEXT} for key in ("C1", "C9", None)],
    )
    assert values(quotes_df, "customer_id", "estimated_annual_premium") == [
        (None, 640.0),
        ("C1", 544.0),
        ("C9", 640.0),
    ]
    scores_df = store.fetch([f"{CREDIT_VIEW}:credit_score"], [{"customer_id": "C1"}])
    assert values(scores_df) == [("C1", 810)]
    assert "EqualTo(customer_id,C1)" in get_executed_plan(scores_df)


def test_expired_features_are_null_when_fresh_at_is_set(spark, one_customer):
    store = open_store(spark, one_customer)
    entity_df = create_df(spark, "customer_id string", [("C1",)])
    features = [f"{CREDIT_VIEW}:credit_score", f"{VIEW_NAMES[PROFILES]}:age"]
    assert values(
        store.latest(entity_df, features, fresh_at=at("2025-06-30 13:00"))
    ) == [("C1", 810, 35)]
    assert values(
        store.latest(entity_df, features, fresh_at=at("2025-06-30 13:00:01"))
    ) == [("C1", None, 35)]


def test_pushed_rows_are_served_unless_older(spark, one_customer, tmp_path):
    store = open_store(spark, one_customer, str(tmp_path / "snapshots"))
    history_df = CREDIT.read(spark, one_customer)
    assert values(
        store.materialize_incremental(CREDIT_VIEW, at("2025-06-30 09:00")),
        "credit_score",
    ) == [(720,)]
    for score in (810, 720):
        store.push(CREDIT_VIEW, history_df.where(col("credit_score") == score))
    assert values(store.current(CREDIT_VIEW), "credit_score", "credit_score_tier") == [
        (810, "A")
    ]


def test_push_updates_latest_and_historical_quotes_and_survives_materialization(
    spark, one_customer, tmp_path
):
    store = open_store(spark, one_customer, str(tmp_path / "snapshots"))
    request_rows = [("C1", at(f"2025-06-30 {time}")) for time in ("09:30", "13:30")]
    requests_df = create_df(
        spark, "customer_id string, time timestamp_ntz", request_rows
    )
    update = {
        "customer_id": "C1",
        "event_timestamp": at("2025-06-30 13:00"),
        "overall_risk_score": 99.5,
    }
    pushed_df = RISK.read(spark, add_extract_file(tmp_path / "pushed", RISK, [update]))

    def get_risk_scores(**options) -> list[float]:
        quotes_df = store.serve(
            "quick_quote", requests_df, DEFAULT_REQUEST_CONTEXT, **options
        )
        return [
            round(score, 1)
            for _, score in values(quotes_df, "time", "overall_risk_score")
        ]

    store.materialize(CUSTOMER_VIEW)
    store.push(VIEW_NAMES[RISK], pushed_df)
    assert get_risk_scores() == [99.5, 99.5] and get_risk_scores(time="time") == [
        30.1,
        99.5,
    ]
    store.materialize(CUSTOMER_VIEW)
    assert get_risk_scores() == [99.5, 99.5]
    with pytest.raises(SchemaError, match="customer_id"):
        store.push(VIEW_NAMES[RISK], pushed_df.withColumn("customer_id", lit(None)))


def test_time_range_snapshot_is_served_only_when_requested(spark, tiny, tmp_path):
    june_df = materialize_customer_view(spark, tiny, str(tmp_path))
    assert_rows_equal(
        quick_quote(spark, tiny, snapshots=str(tmp_path)),
        run_reference_sql(tiny, "quick_quote"),
    )
    june_store = open_store(spark, tiny, str(tmp_path)).within(
        at("2025-06-01"), at("2025-07-01")
    )
    assert set(june_store.current(CUSTOMER_VIEW).inputFiles()) == set(
        june_df.inputFiles()
    )


def test_incremental_materialization_is_resumable_and_idempotent(
    spark, awkward, tmp_path
):
    with pytest.raises(SimulatedCrash), stopped_at(2):
        materialize_incremental(spark, awkward, str(tmp_path))
    assert values(
        open_store(spark, awkward, str(tmp_path))
        .current(CREDIT_VIEW)
        .select("run_no")
        .distinct()
    ) == [(1,)]
    for _ in range(2):
        snapshot_df = materialize_incremental(spark, awkward, str(tmp_path))
        assert_rows_equal(
            snapshot_df, run_reference_sql(awkward, "materialize_incremental")
        )


def test_quotes_from_incremental_snapshot_match_reference(spark, tiny, tmp_path):
    store = open_store(spark, tiny, str(tmp_path))
    for end in ("2024-01-01", "2030-01-01"):
        store.materialize_incremental(CUSTOMER_VIEW, at(end))
    assert_rows_equal(
        quick_quote(spark, tiny, snapshots=str(tmp_path)),
        run_reference_sql(tiny, "quick_quote"),
    )


def test_rerun_after_crash_materializes_only_missing_views(spark, tiny, tmp_path):
    with pytest.raises(SimulatedCrash), stopped_at(4):
        materialize_all_views(spark, tiny, str(tmp_path))
    assert len(list(tmp_path.glob("**/_commits/*.json"))) == 3
    assert_rows_equal(
        materialize_all_views(spark, tiny, str(tmp_path)),
        run_reference_sql(tiny, "materialize_all_views"),
    )
    assert len(list(tmp_path.glob("**/_commits/*.json"))) == 7


def test_underwriting_pipeline_resumes_after_every_stage(spark, tiny, tmp_path):
    for _ in range(4):
        with pytest.raises(SimulatedCrash), stopped_at(2):
            underwriting_end_to_end(spark, tiny, str(tmp_path))
    assert_rows_equal(
        underwriting_end_to_end(spark, tiny, str(tmp_path)),
        run_reference_sql(tiny, "underwriting_end_to_end"),
    )
    assert len(list(tmp_path.glob("**/_commits/*.json"))) == 5


def test_dispatch_handles_edge_case_service_definitions(spark, one_customer, tmp_path):
    feature_names = [
        "has_agent",
        "overall_risk_score",
        "has_agent",
        None,
        "height",
        "age_factor",
    ]
    add_extract_file(
        tmp_path,
        SERVICES,
        [{"feature_service": "odd", "features": feature_names, "transform_count": 0}],
    )
    add_extract_file(
        tmp_path,
        SERVICES,
        [{"feature_service": "bare", "features": [], "transform_count": 2}],
    )
    service_names = ["odd", "bare", "ODD", None]
    add_extract_file(
        tmp_path,
        QUOTES,
        [
            dict(request_id=n, customer_id="C1", feature_service=s)
            for n, s in enumerate(service_names)
        ],
    )

    served_df = feature_service_dispatch(spark, one_customer, str(tmp_path / "out"))
    stored_features = values(
        served_df.where("request_id = 0"), "feature_name", "number_value", "text_value"
    )
    assert stored_features == [
        ("has_agent", None, "false"),
        ("overall_risk_score", 30.1, None),
    ]
    computed_features = dict(
        values(served_df.where("request_id > 0"), "feature_name", "number_value")
    )
    assert (
        len(computed_features) == 8
        and computed_features["estimated_annual_premium"] == 538.56
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/out/unserved_requests.parquet"), "request_id"
    ) == [(2,), (3,)]
