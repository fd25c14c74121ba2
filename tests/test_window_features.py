"""Tests for windowed features over the transaction stream. All messages are synthetic."""

import random
from decimal import Decimal

import pytest

from riskloom.definitions import DefinitionError
from riskloom.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from riskloom.sources.tables import MESSAGES
from riskloom.streaming.inputs import read_file_stream
from riskloom.streaming.window_features import TransactionTiles, WindowFeature
from tests.support import (
    NOON,
    add_extract_file,
    create_df,
    make_message,
    collect_by_key,
    rows_added,
    stopped_at,
    values,
)

REQUESTS_SCHEMA = "request_id bigint, customer_id string, asked_at timestamp_ntz"
WINDOW_CLOSE_TIME = NOON + HOUR + 5 * MINUTE


def feed(job, input_dir, *messages):
    return job.catch_up(
        read_file_stream(
            job.spark, MESSAGES, add_extract_file(input_dir, MESSAGES, messages)
        )
    )


def test_features_match_aggregates_of_on_time_messages_for_each_window_length(
    narrow, tmp_path
):
    rng = random.Random(5)
    messages = []
    earliest_by_id = {}
    for message_id in range(300):
        event_time = NOON + rng.randrange(150) * 5 * MINUTE
        received_at = event_time + rng.choice([0, 0, 1, 2, 13, 50, 400]) * 5 * MINUTE
        customer_id, amount, txn_id = (
            rng.choice(["C1", "C1", "C2"]),
            rng.choice([None, -3, 7, 40]),
            rng.randrange(220),
        )
        messages.append(
            make_message(
                message_id,
                event_time,
                received_at,
                transaction_id=f"T{txn_id}",
                customer_id=customer_id,
                amount=amount,
            )
        )
        record = (received_at, message_id, event_time, customer_id, amount)
        earliest_by_id[txn_id] = min(
            earliest_by_id.get(txn_id, record), record, key=lambda x: x[:2]
        )
    job = TransactionTiles(narrow, folder=str(tmp_path / "job"))
    feed(job, tmp_path, *messages[:150])
    job.output.materialize()
    feed(job, tmp_path, *messages[150:])

    window_hours = (1, 3, 24)
    agg_functions = ("count", "sum", "avg")
    features = [
        WindowFeature(f"{name}{hours}", name, hours * HOUR)
        for hours in window_hours
        for name in agg_functions
    ]
    requests = [
        (n, rng.choice(["C1", "C2", "C3"]), NOON + rng.randrange(-20, 500) * 5 * MINUTE)
        for n in range(400)
    ]
    results_by_id = collect_by_key(
        job.as_of(create_df(narrow, REQUESTS_SCHEMA, requests), "asked_at", features),
        "request_id",
    )
    for request_id, customer_id, request_time in requests:
        window_end = (request_time - 5 * MINUTE).replace(minute=0)
        on_time_records = [
            record
            for record in earliest_by_id.values()
            if record[3] == customer_id and record[0] <= window_end + 5 * MINUTE
        ]
        for hours in window_hours:
            window_amounts = [
                amount
                for _, _, event_time, _, amount in on_time_records
                if window_end - hours * HOUR <= event_time < window_end
            ]
            non_null_amounts = [
                amount for amount in window_amounts if amount is not None
            ]
            expected = [
                len(window_amounts),
                *(
                    (
                        sum(non_null_amounts),
                        sum(non_null_amounts) / len(non_null_amounts),
                    )
                    if non_null_amounts
                    else (None, None)
                ),
            ]
            assert [
                results_by_id[request_id][f"{name}{hours}"] for name in agg_functions
            ] == expected


def test_transaction_writes_one_tile_and_is_served_after_window_closes(
    narrow, tmp_path
):
    output_dir = str(tmp_path / "job")
    with stopped_at(1, output_dir), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        feed(
            TransactionTiles(narrow, folder=output_dir),
            tmp_path,
            make_message(1, amount=2.5),
        )
    job = TransactionTiles(narrow, folder=output_dir)
    with rows_added(output_dir, 1):
        feed(job, tmp_path, make_message(2, transaction_id="T1", amount=9))

    times = [
        WINDOW_CLOSE_TIME - MICROSECOND,
        WINDOW_CLOSE_TIME,
        WINDOW_CLOSE_TIME + DAY - MICROSECOND,
        WINDOW_CLOSE_TIME + DAY,
        None,
    ]
    requests = [
        *((n, "C1", time) for n, time in enumerate(times)),
        (5, None, WINDOW_CLOSE_TIME),
        (1, "C1", WINDOW_CLOSE_TIME),
    ]
    assert values(
        job.as_of(create_df(narrow, REQUESTS_SCHEMA, requests), "asked_at").drop(
            "customer_id", "asked_at"
        )
    ) == [
        (0, 0, None, None),
        (1, 1, Decimal("2.50"), 2.5),
        (1, 1, Decimal("2.50"), 2.5),
        (2, 0, Decimal("2.50"), 2.5),
        (3, 0, None, None),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_requests_are_served_before_any_message_is_ingested(narrow):
    result = TransactionTiles(narrow).as_of(
        create_df(narrow, REQUESTS_SCHEMA, [(1, "C1", NOON)]), "asked_at"
    )
    assert values(result) == [(1, "C1", NOON, 0, None, None)]


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ([], "at least one"),
        ([("spent", "median", HOUR)], "unknown function"),
        ([("spent", "sum", 90 * MINUTE)], "positive multiple"),
        ([("spent", "sum", 0 * HOUR)], "positive multiple"),
        ([("Asked_At", "sum", HOUR)], "more than one column"),
    ],
)
def test_invalid_feature_definitions_are_rejected(narrow, declared, complaint):
    with pytest.raises(DefinitionError, match=complaint):
        features = [WindowFeature(*feature_args) for feature_args in declared]
        TransactionTiles(narrow).as_of(
            create_df(narrow, REQUESTS_SCHEMA, []), "asked_at", features
        )
