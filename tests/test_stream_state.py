"""Tests for the state store contents and incremental I/O of streaming jobs."""

from datetime import date

import pyarrow as pa

from riskloom.functions.times import DAY, HOUR, MINUTE
from riskloom.schema import to_ddl
from riskloom.sources.tables import CLAIMS, MESSAGES, TRANSACTIONS
from riskloom.streaming import first_messages
from riskloom.streaming.claims import ClaimBackfill
from riskloom.streaming.inputs import read_file_stream
from riskloom.streaming.transactions import TransactionBackfill, TransactionIngest
from riskloom.streaming.windows import ClosedWindows, WindowedAmounts, SlidingWindows
from tests.support import (
    NOON,
    add_extract_file,
    make_arrow_table,
    at,
    damage,
    get_executed_plan,
    make_message,
    rows_added,
    values,
)


def feed(job, data_dir, *messages):
    """Write the messages to a new input file and run the job on it."""
    return job.catch_up(
        read_file_stream(
            job.spark, MESSAGES, add_extract_file(data_dir, MESSAGES, messages)
        )
    )


def read_state_store(job, operator_id: int = 0) -> list[dict]:
    reader = job.spark.read.format("statestore").option("operatorId", operator_id)
    return (
        reader.load(f"{job.folder}/_checkpoints/output")
        .select("value.*")
        .toArrow()
        .to_pylist()
    )


def test_state_excludes_payload_and_earlier_message_is_appended_with_retraction(
    narrow, tmp_path
):
    job = TransactionIngest(narrow, str(tmp_path / "job"))
    large_id = 2**62 + 1
    far_future_ts = at("9000-01-01 00:00:00.000001")
    feed(
        job,
        tmp_path,
        make_message(large_id, far_future_ts, NOON, transaction_id="T1", amount=5),
        make_message(2),
        make_message(3),
    )
    (group_state,) = [row["groupState"] for row in read_state_store(job)]
    assert [*group_state] == [
        "transaction_id",
        "received_at",
        "message_id",
        "event_timestamp",
    ]
    assert sorted(group_state["message_id"]) == [2, 3, large_id]

    earlier_message = make_message(
        large_id + 2, NOON - DAY, transaction_id="T1", amount=7
    )
    duplicate_message = make_message(4, transaction_id="T2")
    with rows_added(job.output.path, 2):
        ingested_df = feed(
            job, tmp_path, earlier_message, duplicate_message, make_message(3)
        )
    assert values(ingested_df, "message_id", "amount") == [
        (2, None),
        (3, None),
        (large_id + 2, 7.0),
    ]
    retractions = values(
        job.output.scan().where("withdrawn"),
        "message_id",
        "event_timestamp",
        "event_day",
    )
    assert retractions == [(large_id, far_future_ts, date(9000, 1, 1))]


def test_duplicates_are_dropped_before_shuffle():
    ids = ["hot"] * 999 + ["other"]
    batch = pa.record_batch(
        {"id": ids, "received_at": [5] * 1000, "message_id": range(1000, 0, -1)}
    )
    (deduplicated,) = first_messages._deduplicate_batches("id", [batch])
    assert sorted(
        zip(deduplicated["id"].to_pylist(), deduplicated["message_id"].to_pylist())
    ) == [("hot", 2), ("other", 1)]


def test_window_totals_are_stored_in_state_and_retraction_can_empty_a_window(
    narrow, tmp_path
):
    job = WindowedAmounts(narrow, SlidingWindows(HOUR, HOUR), str(tmp_path / "job"))
    feed(
        job,
        tmp_path,
        make_message(1, amount=2.5),
        make_message(2, customer_id="C2", amount=1),
        make_message(3, customer_id="C2"),
    )
    job.output.materialize()
    superseding_messages = [
        make_message(-n, transaction_id=f"T{n}", customer_id="C3", amount=n)
        for n in (1, 2)
    ]
    with rows_added(job.folder, 3):
        windows_df = feed(job, tmp_path, *superseding_messages)
    assert values(windows_df, "customer_id", "transaction_count", "amount_avg") == [
        ("C2", 1, None),
        ("C3", 2, 1.5),
    ]
    assert not any("batch_no=1" in path for path in windows_df.inputFiles())
    assert (
        narrow.read.format("statestore")
        .load(f"{job.folder}/_checkpoints/output")
        .count()
        == 3
    )


def test_timers_evict_closed_window_ids_and_late_transactions_are_recorded(
    narrow, tmp_path
):
    job = ClosedWindows(narrow, SlidingWindows(HOUR, HOUR), str(tmp_path / "job"))
    feed(
        job,
        tmp_path,
        make_message(1),
        make_message(2, NOON, NOON + 2 * HOUR),
        make_message(1000, NOON + 3 * HOUR),
    )
    assert len(read_state_store(job)) == 2
    feed(
        job,
        tmp_path,
        make_message(3),
        make_message(1001, NOON + 3 * HOUR, NOON + 5 * HOUR),
    )
    assert [
        sorted(row["groupState"]["message_id"]) for row in read_state_store(job)
    ] == [[1000, 1001]]
    assert values(job.late_transactions(), "message_id") == [(2,), (3,), (1001,)]

    on_time_message = make_message(1002, NOON + 3 * HOUR, transaction_id="T1001")
    closed_windows_df = feed(
        job, tmp_path, on_time_message, make_message(1003, NOON + 4 * HOUR + 5 * MINUTE)
    )
    assert values(closed_windows_df, "window_start", "transaction_count") == [
        (NOON, 1),
        (NOON + 3 * HOUR, 2),
    ]
    assert values(job.late_transactions(), "message_id") == [(2,), (3,)]


def test_backfill_prunes_day_partitions_and_does_not_rewrite_history(narrow, tmp_path):
    history_rows = [
        {
            "transaction_id": f"T{n}",
            "customer_id": "C1",
            "event_timestamp": NOON - n * DAY,
        }
        for n in range(5)
    ]
    history_df = narrow.createDataFrame(
        make_arrow_table(TRANSACTIONS, history_rows), to_ddl(TRANSACTIONS.columns)
    )
    job = TransactionBackfill(narrow, history_df, str(tmp_path / "job"))
    plan = (
        job.lacking(history_df.where("transaction_id = 'T0'"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(event_day" in plan
    damage(job.output.path, spared="event_day=2025-06-28")
    with rows_added(job.output.path, 1):
        feed(job, tmp_path, make_message(0), make_message(7))
    assert values(job.output.scan().where("event_day = '2025-06-28'"), "origin") == [
        ("history",),
        ("stream",),
    ]
    assert all("batch_no=0" in path for path in job.lacking(history_df).inputFiles())


def test_claim_history_is_neither_rewritten_nor_shuffled(narrow, tmp_path):
    history_rows = [
        {"claim_id": "K1", "customer_id": "C1", "event_timestamp": NOON - n * 40 * DAY}
        for n in range(3)
    ]
    history_df = narrow.createDataFrame(
        make_arrow_table(CLAIMS, history_rows), to_ddl(CLAIMS.columns)
    )
    job = ClaimBackfill(narrow, history_df, str(tmp_path / "job"))
    with rows_added(job.output.path, 1):
        timeline_df = feed(
            job,
            tmp_path,
            *(make_message(n, topic="claims", claim_id=f"K{n}") for n in (1, 2)),
        )
    assert values(timeline_df, "claim_id", "origin") == [("K1", "history")] * 3 + [
        ("K2", "stream")
    ]
    assert "Exchange" not in get_executed_plan(timeline_df).partition("FileScan")[0]
