"""Tests for snapshot maintenance: pushes, incremental materialization and repairs."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.definitions import Catalog, DefinitionError
from riskloom.functions.times import DAY
from riskloom.plans.catalog import CUSTOMER_VIEW, VIEW_NAMES, open_store
from riskloom.plans.materialization import snapshot_repair
from riskloom.sources.batch import FileSource, QuerySource
from riskloom.sources.tables import CREDIT, PROFILES, RISK
from riskloom.store import FeatureStore
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    assert_rows_equal,
    at,
    get_executed_plan,
    rows_added,
    run_reference_sql,
    stopped_at,
    values,
)

CREDIT_VIEW = VIEW_NAMES[CREDIT]
RISK_VIEW = VIEW_NAMES[RISK]
MID_JUNE = at("2025-06-16")
JULY = at("2025-07-01")


def make_credit_report(
    customer_id: str, score: int, event_date: str, created_date: str | None = None
) -> dict:
    timestamps = {
        "event_timestamp": at(f"2025-{event_date}"),
        "created_at": created_date and at(f"2025-{created_date}"),
    }
    return {
        "row_id": score,
        "customer_id": customer_id,
        "credit_score": score,
        **timestamps,
    }


def make_store(spark, source, base_dir) -> FeatureStore:
    view = replace(open_store(spark, "").catalog.view(CREDIT_VIEW), source=source)
    return FeatureStore(spark, Catalog([view]), f"{base_dir}/snapshots")


def scores(snapshot_df) -> list[tuple]:
    return values(snapshot_df, "customer_id", "credit_score", "run_no")


def test_push_writes_only_pushed_rows_and_materialization_merges_them(
    spark, tiny, tmp_path
):
    store = open_store(spark, tiny, str(tmp_path / "snapshots"))
    store.materialize(CUSTOMER_VIEW)
    all_keys = values(PROFILES.current(spark, tiny), "customer_id")
    keys_without_risk = sorted(
        {*all_keys} - {*values(RISK.read(spark, tiny), "customer_id")}
    )
    update = {
        "row_id": -1,
        "event_timestamp": at("2030-01-01"),
        "overall_risk_score": 99.5,
    }
    pushed_rows = [
        {"customer_id": key, **update}
        for (key,) in list(dict.fromkeys([*keys_without_risk, *all_keys]))[:20]
    ]
    pushed_df = RISK.read(
        spark, add_extract_file(tmp_path / "pushed", RISK, pushed_rows * 2)
    )
    with rows_added(store.folder, 20):
        store.push(RISK_VIEW, pushed_df)
        store.push(RISK_VIEW, pushed_df)

    for table in (PROFILES, CREDIT, RISK):
        add_extract_file(tmp_path / "all", table, pq.read_table(table.path(tiny)))
    expected = run_reference_sql(
        add_extract_file(tmp_path / "all", RISK, pushed_rows), "served_customers"
    )
    assert_rows_equal(store.current(CUSTOMER_VIEW).drop("run_no"), expected)
    assert "SortMergeJoin" not in get_executed_plan(store.current(RISK_VIEW))

    for materialize in (
        lambda name: store.materialize_incremental(name, at("2029-01-01")),
        store.materialize,
    ):
        materialize(CUSTOMER_VIEW)
        assert_rows_equal(store.current(CUSTOMER_VIEW).drop("run_no"), expected)
        assert "Join" not in get_executed_plan(
            store.current(CUSTOMER_VIEW)
        ) + get_executed_plan(store.current(RISK_VIEW))
    with pytest.raises(DefinitionError, match="joins other views"):
        store.push(CUSTOMER_VIEW, pushed_df)


def test_lookup_does_not_list_files_of_materialized_pushes(spark, tmp_path):
    store = open_store(
        spark,
        add_extract_file(tmp_path, CREDIT, [make_credit_report("A", 500, "06-01")]),
        str(tmp_path / "snapshots"),
    )
    store.push(
        CREDIT_VIEW,
        CREDIT.read(
            spark,
            add_extract_file(
                tmp_path / "first", CREDIT, [make_credit_report("A", 600, "06-02")]
            ),
        ),
    )
    store.materialize(CREDIT_VIEW)
    store.push(
        CREDIT_VIEW,
        CREDIT.read(
            spark,
            add_extract_file(
                tmp_path / "second", CREDIT, [make_credit_report("B", 700, "06-03")]
            ),
        ),
    )
    current_df = store.current(CREDIT_VIEW)
    assert values(current_df, "customer_id", "credit_score") == [("A", 600), ("B", 700)]
    assert {
        segment
        for path in current_df.inputFiles()
        for segment in path.split("/")
        if "batch_no=" in segment
    } == {"batch_no=2"}


def test_joined_view_includes_push_materialized_only_in_upstream_view(narrow, tmp_path):
    for table in (PROFILES, RISK):
        add_extract_file(
            tmp_path, table, [{"customer_id": "A", "event_timestamp": MID_JUNE}]
        )
    store = open_store(
        narrow, add_extract_file(tmp_path, CREDIT, []), str(tmp_path / "snapshots")
    )
    assert values(store.materialize(CUSTOMER_VIEW)) == []
    store.push(
        CREDIT_VIEW,
        CREDIT.read(
            narrow,
            add_extract_file(
                tmp_path / "pushed", CREDIT, [make_credit_report("A", 810, "06-20")]
            ),
        ),
    )
    store.materialize(CREDIT_VIEW)
    assert values(
        store.current(CUSTOMER_VIEW), "credit_score", "credit_score_tier"
    ) == [(810, "A")]


def test_late_arriving_rows_are_merged_regardless_of_timestamps(narrow, tmp_path):
    initial_rows = [
        make_credit_report("A", 600, "06-01", "06-01"),
        make_credit_report("B", 610, "06-14", "06-14"),
        make_credit_report("B", 620, "06-20"),
    ]
    store = open_store(
        narrow,
        add_extract_file(tmp_path, CREDIT, initial_rows),
        str(tmp_path / "snapshots"),
    )
    assert scores(store.materialize_incremental(CREDIT_VIEW, MID_JUNE)) == [
        ("A", 600, 1),
        ("B", 610, 1),
    ]

    add_extract_file(
        tmp_path,
        CREDIT,
        [
            initial_rows[0],
            make_credit_report("C", 700, "06-15"),
            make_credit_report("D", 710, "01-01", "01-02"),
        ],
    )
    add_extract_file(
        tmp_path,
        CREDIT,
        [
            make_credit_report("A", 500, "05-01"),
            make_credit_report("E", 720, "06-10", "07-02"),
        ],
    )
    add_extract_file(tmp_path, CREDIT, [make_credit_report("F", 730, "02-02")])
    os.utime(f"{CREDIT.path(tmp_path)}/part-003.parquet", (1, 1))
    with pytest.raises(SimulatedCrash), stopped_at(2):
        store.materialize_incremental(CREDIT_VIEW, JULY)
    merged_df = store.materialize_incremental(CREDIT_VIEW, JULY)
    assert scores(merged_df) == [
        ("A", 600, 1),
        ("B", 620, 2),
        ("C", 700, 2),
        ("D", 710, 2),
        ("F", 730, 2),
    ]
    single_run_df = open_store(
        narrow, str(tmp_path), str(tmp_path / "single")
    ).materialize_incremental(CREDIT_VIEW, JULY)
    assert_rows_equal(merged_df.drop("run_no"), single_run_df.drop("run_no"))

    with rows_added(store.folder, 0):
        store.materialize_incremental(CREDIT_VIEW, JULY)
    add_extract_file(tmp_path, CREDIT, [make_credit_report("G", 740, "06-30")])
    assert scores(store.materialize_incremental(CREDIT_VIEW, MID_JUNE))[-1] == (
        "G",
        740,
        3,
    )
    assert ("E", 720, 4) in scores(
        store.materialize_incremental(CREDIT_VIEW, JULY + DAY)
    )


def test_incremental_reads_of_partitioned_source_preserve_partition_values(
    narrow, tmp_path
):
    store = make_store(
        narrow, FileSource(f"{tmp_path}/by_score", tie_break="row_id"), tmp_path
    )
    for run_no, row in enumerate(
        [make_credit_report("A", 600, "06-01"), make_credit_report("A", 700, "06-02")],
        1,
    ):
        batch_df = CREDIT.read(
            narrow, add_extract_file(tmp_path / str(run_no), CREDIT, [row])
        )
        batch_df.write.partitionBy("credit_score").parquet(
            f"{tmp_path}/by_score", mode="append"
        )
        assert scores(store.materialize_incremental(CREDIT_VIEW, MID_JUNE)) == [
            ("A", row["credit_score"], run_no)
        ]


def test_lookback_and_repair_recover_late_rows_from_query_source(narrow, tmp_path):
    data_dir = add_extract_file(
        tmp_path,
        CREDIT,
        [make_credit_report("A", 600, "06-12"), make_credit_report("C", 610, "01-01")],
    )
    store = make_store(
        narrow,
        QuerySource(f"FROM parquet.`{CREDIT.path(data_dir)}`", tie_break="row_id"),
        tmp_path,
    )
    with pytest.raises(ValueError, match="no end"):
        store.repair(CREDIT_VIEW, DAY)
    store.materialize_incremental(CREDIT_VIEW, MID_JUNE)
    add_extract_file(
        tmp_path,
        CREDIT,
        [make_credit_report("B", 700, "06-09"), make_credit_report("C", 710, "06-08")],
    )
    add_extract_file(tmp_path, CREDIT, [make_credit_report("D", 720, "06-30", "08-01")])

    merged_df = store.materialize_incremental(CREDIT_VIEW, JULY, lookback=7 * DAY)
    assert scores(merged_df) == [("A", 600, 1), ("B", 700, 2), ("C", 610, 1)]
    mismatches_df = store.audit(CREDIT_VIEW).select(
        "customer_id", "expected.row_id", col("stored.row_id").alias("stored")
    )
    assert values(mismatches_df) == [("C", 710, 610), ("D", 720, None)]
    assert scores(store.repair(CREDIT_VIEW, DAY)) == [*scores(merged_df), ("D", 720, 3)]
    store.repair(CREDIT_VIEW, timedelta.max)
    assert values(store.audit(CREDIT_VIEW)) == []
    assert store.snapshot_table(CREDIT_VIEW).notes()["end"] == JULY.isoformat()


def test_repair_reruns_after_crash_and_unbounded_lookback_repairs_all_keys(
    narrow, tiny, tmp_path
):
    with pytest.raises(SimulatedCrash), stopped_at(18, str(tmp_path)):
        snapshot_repair(narrow, tiny, str(tmp_path))
    expected = run_reference_sql(tiny, "snapshot_repair")
    assert_rows_equal(snapshot_repair(narrow, tiny, str(tmp_path)), expected)
    full_repair_df = snapshot_repair(
        narrow, tiny, str(tmp_path), lookback=timedelta.max
    )
    assert (
        values(full_repair_df, "repaired") == [(True,)] * expected.num_rows
        and False in expected["repaired"].to_pylist()
    )
