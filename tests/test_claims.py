"""Tests for claim features, their incremental refresh and backfill, and the rule-based claim and underwriting jobs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import avg, col, count, explode

from riskloom.functions.times import DAY, MICROSECOND, YEAR
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.plans.claim_features import claims_aggregations_build
from riskloom.plans.claim_handling import (
    FRAUD_SIGNALS,
    claim_triage,
    claims_fraud_indicators,
)
from riskloom.plans.claim_upkeep import (
    IncrementalClaimTotals,
    claims_aggregations_refresh,
    claims_feature_backfill,
)
from riskloom.plans.policies import policy_premium_adjustments
from riskloom.plans.providers import provider_features_build
from riskloom.plans.underwriting import underwriting_decision
from riskloom.schema import to_ddl
from riskloom.sources.tables import (
    CLAIM_AGGREGATES,
    CLAIMS,
    CREDIT,
    LABS,
    POLICIES,
    PROFILES,
    PROVIDERS,
    QUOTES,
    RISK,
)
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    make_arrow_table,
    assert_rows_equal,
    at,
    collect_by_key,
    run_reference_sql,
    stopped_at,
    values,
)

FILED_AT = at("2025-05-01")


def claim(claim_id: str, **columns) -> dict:
    return {
        "claim_id": claim_id,
        "customer_id": "C1",
        "event_timestamp": FILED_AT,
        **columns,
    }


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_aggregate_table_matches_schema_and_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    aggregates_df = claims_aggregations_build(spark, data_dir)
    expected = run_reference_sql(data_dir, "claim_aggregates")
    assert aggregates_df.dtypes == [*CLAIM_AGGREGATES.columns.items()]
    assert_rows_equal(aggregates_df.dropna().select(*expected.column_names), expected)


def test_aggregates_handle_boundary_values(spark, tmp_path):
    add_extract_file(tmp_path, PROFILES, [{"customer_id": "C1"}, {"customer_id": "C2"}])
    year_ago = BUSINESS_DATE - YEAR
    claims = [
        claim(
            "A",
            event_timestamp=year_ago,
            claim_amount_requested=3,
            claim_amount_approved=2,
        ),
        claim(
            "B",
            event_timestamp=year_ago + MICROSECOND,
            claim_amount_requested=3,
            claim_amount_approved=2,
        ),
        claim(
            "C",
            event_timestamp=BUSINESS_DATE,
            claim_amount_requested=24,
            claim_amount_approved=13,
        ),
        claim("D", customer_id="C2"),
        claim("D", customer_id="C2", event_timestamp=BUSINESS_DATE + MICROSECOND),
    ]
    by_customer = collect_by_key(
        claims_aggregations_build(spark, add_extract_file(tmp_path, CLAIMS, claims)),
        "customer_id",
    )
    columns = (
        "claims_count_1y",
        "avg_approval_ratio",
        "avg_settlement_days",
        "days_since_last_claim",
    )
    assert [by_customer["C1"][name] for name in columns] == [2, Decimal("0.62"), 30, 0]
    assert [by_customer["C2"][name] for name in columns] == [0, 0, 0, 9999]


def test_refresh_reassigns_corrected_claim_and_recovers_from_crashes(spark, tmp_path):
    history = [
        claim("A", claim_amount_requested=10),
        claim(
            "A",
            claim_amount_requested=10,
            customer_id="C2",
            created_at=at("2025-06-01"),
        ),
        claim(
            "A",
            claim_amount_requested=99,
            event_timestamp=FILED_AT - DAY,
            created_at=at("2025-06-20"),
        ),
        claim("B", created_at=at("2025-06-16")),
    ]
    data_dir = add_extract_file(tmp_path, CLAIMS, history)
    output_dir = str(tmp_path / "totals")
    for commit in (2, 2, 4):
        with pytest.raises(SimulatedCrash), stopped_at(commit):
            claims_aggregations_refresh(spark, data_dir, output_dir)
    expected = [
        (1, "C1", "insert", 1, 10),
        (2, "C1", "delete", 0, 0),
        (2, "C2", "insert", 1, 10),
        (3, "C1", "insert", 1, 0),
    ]
    for _ in range(2):
        assert (
            values(claims_aggregations_refresh(spark, data_dir, output_dir)) == expected
        )
    assert values(IncrementalClaimTotals(spark, output_dir).totals()) == [
        ("C1", 1, 0),
        ("C2", 1, 10),
    ]


def test_refresh_counts_late_arriving_rows_with_old_or_null_created_at(spark, tmp_path):
    output_dir = str(tmp_path / "totals")
    data_path = tmp_path / "odd name"
    data_dir = add_extract_file(
        data_path, CLAIMS, [claim("A"), claim("B", created_at=at("2025-07-20"))]
    )
    claims_aggregations_refresh(spark, data_dir, output_dir, cutoffs=())
    for expected_total, late_claim in (
        (3, claim("C", created_at=FILED_AT)),
        (4, claim("D")),
    ):
        changes_df = claims_aggregations_refresh(
            spark, add_extract_file(data_path, CLAIMS, [late_claim]), output_dir
        )
        assert values(IncrementalClaimTotals(spark, output_dir).totals()) == [
            ("C1", expected_total, 0)
        ]
        assert values(
            IncrementalClaimTotals(spark, output_dir).arrived.read(), "claim_id"
        ) == [(late_claim["claim_id"],)]
    assert values(changes_df, "run_no", "total_claims") == [(1, 2), (2, 3), (3, 4)]
    IncrementalClaimTotals(spark, output_dir).refresh(
        spark.createDataFrame(
            make_arrow_table(CLAIMS, [claim("E")]), to_ddl(CLAIMS.columns)
        )
    )
    assert values(IncrementalClaimTotals(spark, output_dir).totals()) == [("C1", 5, 0)]


def test_backfilling_one_date_preserves_other_dates(spark, tmp_path):
    output_dir = str(tmp_path / "features")
    claims_feature_backfill(
        spark, add_extract_file(tmp_path, CLAIMS, [claim("A")]), output_dir
    )
    backfilled_df = claims_feature_backfill(
        spark,
        add_extract_file(tmp_path, CLAIMS, [claim("B")]),
        output_dir,
        at("2025-06-01"),
        months=1,
    )
    assert values(backfilled_df, "as_of", "total_claims_lifetime") == [
        (FILED_AT, 1),
        (at("2025-06-01"), 2),
        (BUSINESS_DATE, 1),
    ]


def test_fraud_signals_use_data_as_of_filing_time(spark, tmp_path):
    add_extract_file(
        tmp_path,
        RISK,
        [
            {
                "customer_id": "C1",
                "fraud_risk_score": 80,
                "event_timestamp": FILED_AT + DAY,
            }
        ],
    )
    add_extract_file(
        tmp_path,
        PROVIDERS,
        [
            {
                "provider_id": "P1",
                "suspended_flag": True,
                "event_timestamp": FILED_AT + DAY,
            }
        ],
    )
    later_claim = claim(
        "B", provider_id="P1", fraud_score=40, event_timestamp=FILED_AT + 2 * DAY
    )
    claims = [claim("A", provider_id="P1"), later_claim]
    indicators_df = claims_fraud_indicators(
        spark, add_extract_file(tmp_path, CLAIMS, claims)
    )
    assert values(
        indicators_df, "claim_id", "signals", "indicator_score", "fraud_level"
    ) == [
        ("A", [], 0, "low"),
        (
            "B",
            [
                "high_fraud_score",
                "soon_after_another_claim",
                "risky_customer",
                "suspended_provider",
            ],
            60,
            "high",
        ),
    ]


def test_siu_referral_rate_increases_with_fraud_level(spark, medium):
    indicators_df = claims_fraud_indicators(spark, medium)
    claims_df = CLAIMS.current(spark, medium)
    by_level = indicators_df.join(claims_df, "claim_id").groupBy("fraud_level")
    rates_df = by_level.agg(
        count("*").alias("n"), avg(col("siu_referral").cast("int")).alias("rate")
    )
    levels = collect_by_key(rates_df, "fraud_level")
    assert sum(level["n"] for level in levels.values()) == claims_df.count()
    assert (
        levels["high"]["rate"]
        > 2 * levels["medium"]["rate"]
        > 4 * levels["low"]["rate"]
    )
    triggered_signals = values(indicators_df.select(explode("signals")).distinct())
    assert triggered_signals == sorted((signal.name,) for signal in FRAUD_SIGNALS)


def test_triage_prioritizes_and_routes_open_claims(spark, tmp_path):
    add_extract_file(
        tmp_path,
        LABS,
        [
            {
                "customer_id": "C1",
                "overall_health_score": 45,
                "event_timestamp": FILED_AT,
            }
        ],
    )
    add_extract_file(tmp_path, PROVIDERS, [])
    pending = {
        "claim_status": "Pending",
        "adjuster_id": "ADJ1",
        "claim_amount_requested": 300,
    }
    claims = [
        claim("small", **pending),
        claim("injury", **pending, injury_flag=True),
        claim("fatal", **pending, fatality_flag=True),
        claim("fatal and waiting", **pending, fatality_flag=True, adjuster_workload=45),
        claim("suspect", **pending, fraud_score=55),
        claim("blank", claim_status=" under REVIEW "),
        claim("settled", **pending),
        claim("settled", claim_status="Closed", created_at=FILED_AT),
    ]
    triaged_df = claim_triage(spark, add_extract_file(tmp_path, CLAIMS, claims))
    assert values(triaged_df, "claim_id", "priority", "priority_level", "queue") == [
        ("blank", 0, "low", "standard"),
        ("fatal", 50, "urgent", "senior_adjuster"),
        ("fatal and waiting", 60, "urgent", "reassign"),
        ("injury", 25, "normal", "standard"),
        ("small", 0, "low", "fast_track"),
        ("suspect", 15, "normal", "investigation"),
    ]


def test_underwriting_decisions(spark, tmp_path):
    customers = {
        "safe": (850, 20, False),
        "risky": (300, 60, False),
        "dui": (575, 40, True),
    }
    for table in (PROFILES, CREDIT, RISK):
        rows = [
            {
                "customer_id": name,
                "age": 40,
                "credit_score": credit,
                "overall_risk_score": risk,
                "dui_flag": dui,
            }
            for name, (credit, risk, dui) in customers.items()
        ]
        add_extract_file(
            tmp_path,
            table,
            [
                {name: row[name] for name in row if name in table.columns}
                for row in rows
            ],
        )
    requests = [
        ("safe", 1e5),
        ("safe", 9e5),
        ("safe", float("nan")),
        ("risky", 1e5),
        ("dui", 1e5),
        ("stranger", 1e5),
    ]
    add_extract_file(
        tmp_path, CREDIT, [{"customer_id": "credit only", "credit_score": 740}]
    )
    requests.append(("credit only", 1e5))
    quotes = [
        dict(request_id=n, customer_id=customer_id, requested_coverage=coverage)
        for n, (customer_id, coverage) in enumerate(requests)
    ]

    decisions_df = underwriting_decision(
        spark, add_extract_file(tmp_path, QUOTES, quotes)
    )
    assert values(
        decisions_df, "request_id", "underwriting_risk_score", "decision", "reasons"
    ) == [
        (0, 14.0, "accept", []),
        (1, 18.0, "accept", ["high_coverage"]),
        (2, 14.0, "refer", ["unusual_coverage"]),
        (3, 72.0, "decline", []),
        (4, 58.0, "refer", ["dui"]),
        (5, None, "refer", ["no_risk_data", "no_profile_data"]),
        (6, 20.0, "refer", ["no_profile_data"]),
    ]
    assert values(
        decisions_df.where("offered_annual_premium IS NULL"), "request_id"
    ) == [(3,)]


def test_provider_features_do_not_leak_future_data(spark, tmp_path):
    as_of, later = at("2025-06-01"), at("2025-06-02")
    versions = [("P1", "In", FILED_AT), ("P1", "Out", later), ("P2", "In", later)]
    add_extract_file(
        tmp_path,
        PROVIDERS,
        [
            dict(provider_id=p, network_status=s, event_timestamp=t)
            for p, s, t in versions
        ],
    )
    claims = [
        claim("A", provider_id="P1"),
        claim("B", provider_id="P1", event_timestamp=later),
    ]
    features_df = provider_features_build(
        spark, add_extract_file(tmp_path, CLAIMS, claims), as_of=as_of
    )
    columns = (
        "provider_id",
        "network_status",
        "claims_volume_monthly",
        "event_timestamp",
    )
    assert values(features_df, *columns) == [("P1", "In", 1, as_of)]


def test_renewals_ignore_future_records_denied_claims_and_invalid_scores(
    spark, tmp_path
):
    later = FILED_AT + 2 * DAY
    terms = {"coverage_amount": 1000, "premium_rate": 0.1, "event_timestamp": FILED_AT}
    policies = [{"policy_id": f"P{n}", "customer_id": f"C{n}", **terms} for n in (1, 2)]
    future_policies = [
        {**policies[0], "policy_id": key, "premium_rate": 0.2, "event_timestamp": later}
        for key in ("P1", "P3")
    ]
    add_extract_file(tmp_path, POLICIES, [*policies, *future_policies])
    scores = [("C1", 650, FILED_AT), ("C1", 820, later), ("C2", 999, FILED_AT)]
    add_extract_file(
        tmp_path,
        CREDIT,
        [dict(customer_id=c, credit_score=s, event_timestamp=t) for c, s, t in scores],
    )
    denied = [
        claim(status, policy_id="P1", claim_status=status)
        for status in ("Denied", "DENIED", " denied ")
    ]
    still_open = [
        claim("K", policy_id="P2"),
        claim("K", policy_id="P2", claim_status="Denied", event_timestamp=later),
    ]
    renewals_df = policy_premium_adjustments(
        spark, add_extract_file(tmp_path, CLAIMS, denied + still_open), FILED_AT + DAY
    )
    assert values(
        renewals_df, "policy_id", "credit_factor", "claims_factor", "renewal_premium"
    ) == [
        ("P1", Decimal("1.15"), Decimal("0.95"), Decimal("109.25")),
        ("P2", 1, Decimal("1.05"), 105),
    ]
