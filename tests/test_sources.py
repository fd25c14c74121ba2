"""Tests for append-only tables, snapshots, staged loads, warehouse and database tables, exports and data quality checks."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskloom.functions.times import DAY
from riskloom.plans.claim_features import claims_aggregations_build
from riskloom.plans.quality import verify_table_counts
from riskloom.plans.serving import open_feature_log, feature_log_sink, log_requests
from riskloom.schema import SchemaError
from riskloom.session import get_shared_dir
from riskloom.sources.appends import EVENT_DAY, AppendOnlyTable
from riskloom.sources.snapshots import UpsertTable, Snapshot
from riskloom.sources.staging import StagedLoader
from riskloom.sources.tables import (
    CLAIMS,
    CREDIT,
    PROFILES,
    QUOTES,
    RISK,
    SERVICES,
    TRANSACTIONS,
    Table,
)
from tests.support import (
    SimulatedCrash,
    add_extract_file,
    assert_rows_equal,
    at,
    damage,
    get_executed_plan,
    create_df,
    collect_by_key,
    rows_added,
    run_reference_sql,
    stopped_at,
    values,
)


def test_append_is_idempotent_after_replay_or_crash(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    assert table.last() == 0 and values(table.read()) == []
    table.append(spark.range(2), 1)
    with pytest.raises(SimulatedCrash), stopped_at(1):
        table.append(spark.range(9), 2)
    assert values(table.read()) == [(0,), (1,)]
    table.append(spark.range(5, 6))
    for replayed_batch_no in (1, 2):
        table.append(spark.range(9), replayed_batch_no)
    assert (
        values(table.scan())
        == values(spark.read.parquet(table.path))
        == [(0, 1), (1, 1), (5, 2)]
    )


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = Snapshot(spark, str(tmp_path))
    previous_df = table.replace(spark.range(2), reached=1)
    with pytest.raises(SimulatedCrash), stopped_at(1):
        table.replace(spark.range(10, 12), reached=9)
    assert values(table.read()) == [(0,), (1,)] and table.notes() == {"reached": 1}
    table.replace(spark.range(10, 12))
    assert values(table.read()) == [(10,), (11,)]
    assert values(previous_df) == [(0,), (1,)]


def test_concurrent_write_conflict_raises_without_data_loss(spark, tmp_path):
    stale_writer = Snapshot(spark, str(tmp_path))
    Snapshot(spark, str(tmp_path)).replace(spark.range(1))
    with patch.object(stale_writer, "version", lambda: 0), pytest.raises(
        RuntimeError, match="another writer"
    ):
        stale_writer.replace(spark.range(5, 6))
    assert values(stale_writer.read()) == [(0,)]


def test_upsert_table_writes_only_changes_and_compacts_on_materialize(spark, tmp_path):
    columns = {"key": "int", "version": "int", "value": "string"}
    schema = "key int, version int, value string"
    table = UpsertTable(
        spark, str(tmp_path), columns, ["key"], ["version"], present="value <> 'gone'"
    )
    assert values(table.read()) == []
    table.append(
        create_df(spark, schema, [(key, 1, "first") for key in (None, *range(4))])
    )
    table.materialize()
    with rows_added(tmp_path, 6):
        table.append(
            create_df(
                spark,
                schema,
                [(0, 2, "newer"), (1, 0, "older"), (2, 2, "gone"), (None, 1, "as new")],
            )
        )
        table.append(create_df(spark, schema, [(0, 2, "as new"), (9, 1, "first")]))
    expected = [
        (None, 1, "as new"),
        (0, 2, "as new"),
        (1, 1, "first"),
        (3, 1, "first"),
        (9, 1, "first"),
    ]
    assert values(table.read()) == expected
    assert values(
        table.read(among=create_df(spark, "key int", [(0,), (2,), (3,), (7,)]))
    ) == [expected[1], expected[3]]
    assert values(table.materialize()) == expected
    assert "Exchange" not in get_executed_plan(table.read())


def test_repeated_appends_do_not_rewrite_existing_rows(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), {"id": "bigint"})
    for row_id in range(50):
        with rows_added(tmp_path, 1):
            table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert (
        values(table.read()) == [(row_id,) for row_id in range(50)]
        and table.last() == 50
    )


def test_deduplication_scans_only_partitions_in_the_batch(spark, tmp_path):
    def make_events_df(*ids: int):
        rows = [
            (id_, at("2025-06-01") + id_ // 100 * DAY if id_ >= 0 else None)
            for id_ in ids
        ]
        return create_df(spark, "id bigint, event_timestamp timestamp_ntz", rows)

    table = AppendOnlyTable(
        spark, str(tmp_path), dict(make_events_df().dtypes), EVENT_DAY
    )
    table.append(make_events_df(*range(-1, 1000)))
    damage(tmp_path, spared="2025-06-01|2025-06-10|DEFAULT_PARTITION")
    assert values(table.unseen(make_events_df(3, 998, 1005, -1, -2), ["id"]), "id") == [
        (-2,),
        (1005,),
    ]
    assert values(table.during(make_events_df())) == []


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_extract_missing_declared_column_raises_schema_error(spark, tiny, tmp_path):
    data_dir = add_extract_file(
        tmp_path, PROFILES, pq.read_table(PROFILES.path(tiny)).drop_columns("age")
    )
    with pytest.raises(SchemaError, match="lacks age"):
        PROFILES.read(spark, data_dir)


def test_staged_load_matches_columns_by_name_deduplicates_and_rejects_missing_data(
    spark, tiny, tmp_path
):
    loader = StagedLoader(
        spark, TRANSACTIONS, "ledger", str(tmp_path), str(tmp_path / "stage")
    )
    extract_df = TRANSACTIONS.read(spark, tiny)
    for invalid_df in (
        extract_df.drop("customer_id"),
        extract_df.withColumn("event_timestamp", lit(None)),
    ):
        with pytest.raises(SchemaError):
            loader.load(invalid_df, 1)
    loader.load(
        extract_df.where("amount > 50").select(*reversed(extract_df.columns)), 1
    )
    loader.load(extract_df, 2)
    assert_rows_equal(loader.target.read().drop("load_no"), extract_df.distinct())


def test_readable_table_counts_match_reference(spark, small):
    report_df = verify_table_counts(spark, small)
    assert_rows_equal(
        report_df.where("status = 'ok'"),
        run_reference_sql(small, "readable_table_counts"),
    )
    assert values(report_df.where("status = 'error'"), "table_name") == [
        ("claims_aggregations",)
    ]


def test_verify_table_counts_continues_after_unreadable_tables(spark, tiny, tmp_path):
    data_dir = add_extract_file(
        tmp_path, PROFILES, [{"customer_id": key} for key in ("a", "a", "A", "a ")]
    )
    add_extract_file(tmp_path, CREDIT, [])
    add_extract_file(tmp_path, CLAIMS, pq.read_table(CLAIMS.path(tiny)))
    # Both corrupt files are synthetic; the second fails only at scan time.
    Path(RISK.path(data_dir)).write_text("not Parquet")
    Path(CLAIMS.path(data_dir), "part-001.parquet").write_text("not Parquet")

    report = collect_by_key(verify_table_counts(spark, data_dir), "table_name")
    assert [*report.pop(PROFILES.name).values()][1:] == ["ok", 4, 3, 1, None]
    assert [*report.pop(CREDIT.name).values()][1:] == ["ok", 0, 0, 0, None]
    assert len(report) == 7
    for row in report.values():
        assert (
            row["status"] == "error"
            and row["error_message"]
            and row["row_count"] is None
        )


def test_feature_log_records_each_request_once(spark, awkward, tmp_path):
    feature_log_sink(spark, awkward, str(tmp_path))
    log_df = feature_log_sink(spark, awkward, str(tmp_path))
    assert_rows_equal(
        log_df.drop("log_id"), run_reference_sql(awkward, "feature_log_entries")
    )
    assert all(1 <= len(log_id) <= 50 for log_id in collect_by_key(log_df, "log_id"))


def test_logging_writes_only_new_requests(spark, tiny, tmp_path):
    feature_log = open_feature_log(spark, str(tmp_path), "log")
    services_df = SERVICES.read(spark, tiny)
    requests_df = QUOTES.read(spark, tiny).where(
        "feature_service = 'quick_quote' AND year(request_timestamp) = 2025"
    )
    log_requests(
        feature_log, requests_df.where("request_id % 2 = 0"), services_df, "customer_id"
    )
    with rows_added(tmp_path, requests_df.where("request_id % 2 = 1").count()):
        log_requests(feature_log, requests_df, services_df, "customer_id")
    assert (tmp_path / "log/batch_no=2/request_month=2025-06-01").is_dir()
