"""Tests that streaming results are independent of batch boundaries, input order, restarts and replays."""

import os
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from riskloom.definitions import DefinitionError
from riskloom.functions.times import DAY, HOUR, MINUTE
from riskloom.jobs import discover_jobs
from riskloom.plans.catalog import (
    CUSTOMER_VIEW,
    file_source_factory,
    build_insurance_catalog,
)
from riskloom.schema import SchemaError
from riskloom.sources.batch import ManagedSource
from riskloom.sources.tables import (
    CREDIT,
    MESSAGES,
    PROFILES,
    QUOTES,
    REQUEST_LOGS,
    RISK,
    TRANSACTIONS,
)
from riskloom.store import FeatureStore
from riskloom.streaming.inputs import read_file_stream, from_kafka_records
from riskloom.streaming.messages import TRANSACTION_TOPIC, stream_message_rejects
from riskloom.streaming.push import PushIngest, pushed_risk_quotes
from riskloom.streaming.quotes import stream_quote_pricing
from riskloom.streaming.windows import (
    WindowedAmounts,
    SlidingWindows,
    stream_closed_windows,
    stream_hourly_counts,
    stream_sliding_amounts,
)
from tests.support import (
    NOON,
    RAW_TABLES,
    add_extract_file,
    make_arrow_table,
    assert_rows_equal,
    at,
    create_df,
    make_message,
    collect_by_key,
    run_reference_sql,
    run_cases_concurrently,
    stopped_at,
    get_parquet_file_stats,
    values,
)

STREAM_JOB_INPUTS = {
    "risk_push_upsert": RISK,
    "transaction_push_upsert": TRANSACTIONS,
    "stream_latency_alerts": REQUEST_LOGS,
    "stream_transaction_ingest": MESSAGES,
    "stream_claim_ingest": MESSAGES,
    "stream_hourly_counts": MESSAGES,
    "stream_sliding_amounts": MESSAGES,
    "stream_transaction_backfill": MESSAGES,
    "stream_claim_backfill": MESSAGES,
    "stream_risk_enrichment": MESSAGES,
    "stream_late_events": MESSAGES,
    "stream_velocity_features": MESSAGES,
}


def check_restarts(spark, tiny, tmp_path, name: str, in_arrival_order: bool) -> None:
    """Run a job three times, adding a third of the rows each time, and compare it with the reference SQL.

    The first run's checkpoint commit is deleted to force a replay of its batch, and the second run
    is interrupted before its last commit.
    """
    stream_table = STREAM_JOB_INPUTS[name]
    job = discover_jobs()[name]
    output = str(tmp_path / "job")
    for table in set(RAW_TABLES) - {stream_table}:
        add_extract_file(tmp_path, table, pq.read_table(table.path(tiny)))
    rows = pq.read_table(stream_table.path(tiny))
    if stream_table is MESSAGES:
        times = [NOON + n * 20 * MINUTE for n in range(1, 40)]
        duplicates = [
            make_message(-n, time, transaction_id=f"R{n % 8}", amount=n)
            for n, time in enumerate(times, 1)
        ]
        claim_updates = [
            make_message(
                -n, times[n % 3], topic="claims", claim_id="K1", claim_amount=n
            )
            for n in range(50, 70)
        ]
        rows = make_arrow_table(
            MESSAGES, [*rows.to_pylist(), *duplicates, *claim_updates]
        )
    if in_arrival_order:
        rows = rows.sort_by([("received_at", "ascending"), ("message_id", "ascending")])
    else:
        rows = rows.take(np.random.default_rng(3).permutation(rows.num_rows))
    first, second, third = (
        rows.take(indices) for indices in np.array_split(range(rows.num_rows), 3)
    )

    job(spark, add_extract_file(tmp_path, stream_table, first), output)
    commits_per_run = len(
        [*tmp_path.glob("job/**/batch_no=1"), *tmp_path.glob("job/*/_commits/*.json")]
    )
    (tmp_path / "job/_checkpoints/output/commits/0").unlink()
    with pytest.raises(StreamingQueryException, match="stopped on purpose"), stopped_at(
        commits_per_run, output
    ):
        job(spark, add_extract_file(tmp_path, stream_table, second), output)
    assert_rows_equal(
        job(spark, add_extract_file(tmp_path, stream_table, third), output),
        run_reference_sql(str(tmp_path), name),
    )


def check_fifty_daily_batches(spark, tmp_path) -> None:
    """Check that each of 50 daily batches writes only the windows it changes.

    Every batch contains a duplicate of the first transaction; some also contain a late or superseding one.
    """
    expected = []
    for n in range(50):
        duplicate = make_message(
            1000 + n, NOON, NOON + n * DAY + HOUR, transaction_id="T0"
        )
        late = [make_message(2000 + n, NOON + n // 2 * DAY, NOON + n * DAY)] * (
            n % 10 == 9
        )
        superseding = [make_message(-1, NOON + 2 * DAY, transaction_id="T7")] * (
            n == 30
        )
        input_dir = add_extract_file(
            tmp_path,
            MESSAGES,
            [make_message(n, NOON + n * DAY), duplicate, *late, *superseding],
        )
        os.utime(f"{MESSAGES.path(input_dir)}/part-{n:03}.parquet", (n + 1, n + 1))
        expected += [
            (n + 1, NOON + day * DAY)
            for day in (n, *([n // 2] if late else [2, 7] if superseding else []))
        ]

    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    job = WindowedAmounts(spark, SlidingWindows(HOUR, HOUR, lateness=100 * DAY))
    windows = job.catch_up(read_file_stream(spark, MESSAGES, input_dir, batch_bytes=1))
    assert values(job.output.changes.scan(), "batch_no", "window_start") == sorted(
        expected
    )
    assert sum(
        row_count for row_count, _ in get_parquet_file_stats(job.folder).values()
    ) == len(expected)
    expected_counts = [
        (NOON + n * DAY, 1 + (n in (2, 4, 9, 14, 19, 24))) for n in range(50) if n != 7
    ]
    assert values(windows, "window_start", "transaction_count") == expected_counts
    assert_rows_equal(
        ManagedSource(job.output, event_time="window_end", created_time=None).read(
            spark
        ),
        windows,
    )
    assert_rows_equal(job.output.materialize(), windows)


@pytest.fixture(scope="module")
def runs(request, spark, tiny, tmp_path_factory):
    def run_restart_case(name: str, in_arrival_order: bool) -> None:
        check_restarts(
            spark,
            tiny,
            tmp_path_factory.mktemp(f"{name}-{in_arrival_order}"),
            name,
            in_arrival_order,
        )

    checks_by_test = {
        "test_a_batch_writes_only_its_own_windows": lambda: check_fifty_daily_batches(
            spark, tmp_path_factory.mktemp("days")
        ),
        "test_cuts_stops_and_replays_change_nothing": run_restart_case,
    }
    yield from run_cases_concurrently(request, checks_by_test)


@pytest.mark.parametrize(
    ("name", "in_arrival_order"),
    [
        *((name, False) for name in STREAM_JOB_INPUTS),
        ("stream_late_events", True),
        ("stream_velocity_features", True),
    ],
)
def test_cuts_stops_and_replays_change_nothing(request, runs, name, in_arrival_order):
    runs[request.node].result()


def test_replayed_batch_does_not_duplicate_rejects(spark, tiny, tmp_path):
    rows = pq.read_table(MESSAGES.path(tiny))
    output = tmp_path / "job"
    stream_message_rejects(
        spark, add_extract_file(tmp_path, MESSAGES, rows[:200]), str(output)
    )
    for commit_file in output.glob("_checkpoints/rejects/commits/*"):
        commit_file.unlink()
    rejects = stream_message_rejects(
        spark, add_extract_file(tmp_path, MESSAGES, rows[200:]), str(output)
    )
    assert_rows_equal(rejects, run_reference_sql(tiny, "stream_message_rejects"))


def test_running_job_handles_empty_and_duplicate_batches(spark, tiny, tmp_path):
    rows = pq.read_table(MESSAGES.path(tiny))
    for indices in [
        *np.array_split(range(rows.num_rows), 2),
        np.arange(0),
        np.arange(50),
    ]:
        input_dir = add_extract_file(tmp_path, MESSAGES, rows.take(indices))
    job = WindowedAmounts(spark, SlidingWindows(24 * HOUR, HOUR))
    (query,) = job.start(read_file_stream(spark, MESSAGES, input_dir, batch_bytes=1))
    query.processAllAvailable()
    query.stop()
    assert job.output.has(4)
    assert_rows_equal(job.result(), run_reference_sql(tiny, "stream_sliding_amounts"))


def test_ingest_jobs_write_rejects_and_events(spark, tmp_path):
    messages = [
        make_message(1, customer_id=""),
        make_message(2, topic="claims"),
        make_message(3, topic="claims", claim_id="K1"),
    ]
    data_dir = add_extract_file(tmp_path, MESSAGES, messages)
    for name in ("transaction", "claim"):
        discover_jobs()[f"stream_{name}_ingest"](spark, data_dir, f"{data_dir}/{name}")
    tables = ("transaction/rejects", "claim/rejects", "claim/claim_events")
    assert [
        values(spark.read.parquet(f"{data_dir}/{name}"), "message_id")
        for name in tables
    ] == [[(1,)], [(2,)], [(3,)]]


def test_reject_reason_is_first_failed_check(spark, tmp_path):
    cases = [
        ({**make_message(1), "topic": "Claims", "payload": None}, "unknown_topic"),
        ({**make_message(2), "payload": None}, "malformed"),
        ({**make_message(3), "payload": make_message(3)["payload"] + "}"}, "malformed"),
        (make_message(4, topic="claims"), "missing_key"),
        (make_message(5, customer_id=77, event_timestamp="soon"), "missing_key"),
        (make_message(6, event_timestamp=1751112000), "bad_time"),
        (make_message(7, event_timestamp="2025-06-31 12:00:00"), "bad_time"),
        (make_message(8, amount="n/a", customer_id=" ", extra=[1]), None),
    ]
    rejects = stream_message_rejects(
        spark, add_extract_file(tmp_path, MESSAGES, [message for message, _ in cases])
    )
    assert values(rejects, "message_id", "payload", "reason") == [
        (message["message_id"], message["payload"], reason)
        for message, reason in cases
        if reason
    ]


def test_windows_close_exactly_after_allowed_lateness(spark, tmp_path):
    close_time = NOON + HOUR + 5 * MINUTE
    after_close = close_time + timedelta(microseconds=1)
    messages = [
        make_message(1, NOON, close_time, amount=1.005),
        make_message(2, NOON, after_close, amount=-2.675),
    ]
    input_dir = add_extract_file(tmp_path, MESSAGES, messages)
    assert values(
        stream_hourly_counts(spark, input_dir), "window_start", "transaction_count"
    ) == [(NOON, 1)]
    assert values(
        stream_hourly_counts(spark, input_dir, lateness=HOUR), "transaction_count"
    ) == [(2,)]
    sliding_rows = values(
        stream_sliding_amounts(spark, input_dir),
        "window_end",
        "transaction_count",
        "amount_sum",
    )
    assert [(count, float(total)) for _, count, total in sliding_rows] == [
        (1, 1.01)
    ] + [(2, -1.67)] * 23


def test_watermark_emits_closed_windows_and_drops_late_events(spark, tmp_path):
    batches = [
        [
            make_message(1),
            make_message(2, transaction_id="T1"),
            make_message(3, NOON + 64 * MINUTE),
        ],
        [make_message(4, NOON + 59 * MINUTE), make_message(5, NOON + 66 * MINUTE)],
        [make_message(6), make_message(7, NOON + 3 * HOUR)],
    ]
    emitted = []
    for batch in batches:
        windows = stream_closed_windows(
            spark, add_extract_file(tmp_path, MESSAGES, batch), str(tmp_path / "job")
        )
        emitted.append(values(windows, "window_start", "transaction_count"))
    assert emitted == [[], [(NOON, 2)], [(NOON, 2), (NOON + HOUR, 2)]]
    assert values(spark.read.parquet(f"{tmp_path}/job/late"), "message_id") == [(6,)]


def test_closed_windows_are_independent_of_file_and_batch_boundaries(
    spark, tiny, tmp_path
):
    rows = pq.read_table(MESSAGES.path(tiny))
    for indices in np.array_split(
        np.random.default_rng(3).permutation(rows.num_rows), 4
    ):
        input_dir = add_extract_file(tmp_path, MESSAGES, rows.take(indices))
    single_batch_df = stream_closed_windows(spark, input_dir)
    assert_rows_equal(
        stream_closed_windows(spark, input_dir, batch_bytes=1), single_batch_df
    )
    assert_rows_equal(single_batch_df, run_reference_sql(tiny, "stream_closed_windows"))


def test_closed_windows_use_arrival_time_for_lateness_after_empty_and_interrupted_runs(
    spark, tmp_path
):
    close_time = NOON + HOUR + 5 * MINUTE
    output = str(tmp_path / "job")
    run_job = partial(
        stream_closed_windows,
        spark,
        add_extract_file(tmp_path, MESSAGES, []),
        output,
        length=2 * HOUR,
    )
    assert values(run_job()) == []
    after_close = close_time + timedelta(microseconds=1)
    add_extract_file(
        tmp_path,
        MESSAGES,
        [
            make_message(1, NOON, close_time),
            make_message(2, NOON, after_close),
            make_message(3, NOON + 4 * HOUR),
        ],
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"), stopped_at(
        1, output
    ):
        run_job()
    assert values(run_job(), "window_end", "transaction_count") == [
        (NOON + HOUR, 1),
        (NOON + 2 * HOUR, 2),
    ]
    assert values(spark.read.parquet(f"{output}/late"), "message_id") == [(2,)]


def test_future_dated_event_does_not_advance_watermark(spark, tmp_path):
    for batch in (
        [make_message(1, at("2052-06-28"), NOON)],
        [make_message(2), make_message(3, NOON + 2 * HOUR)],
    ):
        windows = stream_closed_windows(
            spark, add_extract_file(tmp_path, MESSAGES, batch), str(tmp_path / "job")
        )
    assert values(windows, "window_start", "transaction_count") == [(NOON, 1)]
    assert values(spark.read.parquet(f"{tmp_path}/job/misdated"), "message_id") == [
        (1,)
    ]


def test_closed_windows_support_sliding_windows(spark, tmp_path):
    messages = [
        make_message(1, amount=1),
        make_message(2, NOON + HOUR, amount=3),
        make_message(3, NOON + 4 * HOUR),
    ]
    windows = stream_closed_windows(
        spark, add_extract_file(tmp_path, MESSAGES, messages), length=2 * HOUR
    )
    assert values(windows, "window_start", "amount_avg") == [
        (NOON - HOUR, 1.0),
        (NOON, 2.0),
        (NOON + HOUR, 3.0),
    ]


def test_quotes_are_priced_once_across_runs(spark, tiny, tmp_path):
    for table in (PROFILES, CREDIT, RISK):
        add_extract_file(tmp_path, table, pq.read_table(table.path(tiny)))
    requests = pq.read_table(QUOTES.path(tiny))
    for batch in (requests[:100], requests[100:]):
        priced_df = stream_quote_pricing(
            spark, add_extract_file(tmp_path, QUOTES, batch), str(tmp_path / "job")
        )
    assert_rows_equal(priced_df, run_reference_sql(tiny, "quick_quote"))


@pytest.mark.parametrize("target", ["history", "snapshot"])
def test_push_writes_only_to_target_and_serves_from_it(spark, tiny, target):
    job = PushIngest(spark, RISK, ["customer_id"], target)
    job.process(RISK.read(spark, tiny), 1)
    assert (job.history.has(1), job.snapshot.has(1)) == (
        target == "history",
        target == "snapshot",
    )
    assert_rows_equal(
        job.result().select(*RISK.columns), run_reference_sql(tiny, "current_risk")
    )
    catalog = build_insurance_catalog(
        lambda table: (
            job.as_source() if table is RISK else file_source_factory(tiny)(table)
        )
    )
    assert_rows_equal(
        FeatureStore(spark, catalog).current(CUSTOMER_VIEW),
        run_reference_sql(tiny, "served_customers"),
    )


def test_point_in_time_reads_succeed_on_pushed_history_and_fail_on_snapshot(
    spark, tiny
):
    def get_historical_scores(source):
        catalog = build_insurance_catalog(
            lambda table: source if table is RISK else file_source_factory(tiny)(table)
        )
        features = ["customer_risk_features:overall_risk_score"]
        ttls = {"customer_risk_features": None}
        return FeatureStore(spark, catalog).as_of(
            QUOTES.read(spark, tiny), "request_timestamp", features, ttls=ttls
        )

    dual_write_job, snapshot_job = (
        PushIngest(spark, RISK, ["customer_id"], target)
        for target in ("both", "snapshot")
    )
    dual_write_job.process(RISK.read(spark, tiny), 1)
    assert_rows_equal(
        get_historical_scores(dual_write_job.as_source()),
        get_historical_scores(file_source_factory(tiny)(RISK)),
    )
    with pytest.raises(DefinitionError, match="no history"):
        get_historical_scores(snapshot_job.as_source())


def test_push_rejects_batches_that_violate_schema(spark, tiny):
    job = PushIngest(spark, RISK, ["customer_id"])
    df = RISK.read(spark, tiny)
    null_key_df = df.withColumn("customer_id", lit(None).cast("string"))
    for batch in (
        df.drop("dui_flag"),
        df.withColumn("dui_flag", lit("no")),
        null_key_df,
    ):
        with pytest.raises(SchemaError):
            job.process(batch, 1)
    assert not job.history.has(1) and not job.snapshot.has(1)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    partition_offsets = [
        ("payments", 0, 0),
        ("payments", 1, 0),
        ("payments", 0, 1),
        ("losses", 0, 0),
        ("losses", 1, 1),
    ]
    records = create_df(
        spark, "topic string, partition int, offset bigint", partition_offsets
    ).withColumns(
        {
            "value": lit(make_message(1)["payload"].encode()),
            "timestamp": expr("TIMESTAMP '2025-06-28 12:00:00Z'"),
        }
    )
    messages = from_kafka_records(
        records, {"payments": "transactions", "losses": "claims"}
    )
    assert len(set(values(messages, "message_id"))) == len(partition_offsets)
    valid_df = TRANSACTION_TOPIC.valid(TRANSACTION_TOPIC.parse(messages))
    assert values(valid_df, "transaction_id", "received_at") == [("T1", NOON)] * 3


def test_a_batch_writes_only_its_own_windows(request, runs):
    """Keep this test last: its 50 batches run in the background and take as long as the tests above."""
    runs[request.node].result()
