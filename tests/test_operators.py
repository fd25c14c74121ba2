"""Test the generic operators against brute-force implementations, with and without hot-key handling."""

import math
import random
import sys
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.times import HOUR, MINUTE
from riskloom.operators.dominance import with_dominated_sum
from riskloom.operators.graphs import connected_components, page_rank
from riskloom.operators.lookup import lookup, merge_by_key
from riskloom.operators.percentiles import order_statistics, percentile_rank
from riskloom.operators.point_in_time import HistorySpec, point_in_time_join
from riskloom.operators.timeline import Slicing, with_running_sum
from riskloom.operators.trailing import TrailingAggregate, with_trailing_aggregates
from riskloom.operators.versions import newest
from tests.support import (
    CLUSTER_LIKE_CONF,
    at,
    create_df,
    collect_by_key,
    settings,
    values,
)

START = at("2025-03-09")
VERSIONS_SCHEMA = "key string, event_timestamp timestamp_ntz, created_at timestamp_ntz, row_id bigint, value int"


@pytest.fixture(params=["whole", "sliced"])
def either_path(request, spark):
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "sliced" else {}):
        yield


@pytest.fixture
def draw():
    return random.Random(11)


def random_key(rng):
    return rng.choice(["hot", "hot", "hot", None, "warm", f"cold{rng.randrange(30)}"])


def random_timestamp(rng):
    """Return a random timestamp, biased toward ties and values on or near window boundaries."""
    return (
        START
        + rng.choice([0, rng.randrange(24)]) * 15 * MINUTE
        + timedelta(microseconds=rng.choice([0, 0, 1]))
    )


def test_newest_breaks_ties_and_preserves_nulls(spark):
    early, late = at("2025-01-01"), at("2025-01-02")
    rows = [
        ("a", late, None, 9, 1),
        ("a", late, early, 1, None),
        ("a", early, late, 8, 3),
    ]
    rows += [("b", late, None, 1, 4), ("b", late, None, 2, 5), ("b", late, None, 2, 5)]
    assert values(
        newest(create_df(spark, VERSIONS_SCHEMA, rows), ["key"]), "key", "value"
    ) == [("a", None), ("b", 5)]


def test_lookup_preserves_left_rows_and_null_safe_matching_is_opt_in(spark):
    left_df = create_df(spark, "key string", [("a",), ("a",), ("A",), (None,)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert values(lookup(left_df, lookup_df, ["key"])) == [
        (None, None),
        ("A", None),
        ("a", 1),
        ("a", 1),
    ]
    assert values(lookup(left_df, lookup_df, ["key"], match_nulls=True)) == [
        (None, 2),
        ("A", None),
        ("a", 1),
        ("a", 1),
    ]


def test_merge_by_key_preserves_keys_from_all_inputs(spark):
    left_df = create_df(spark, "k int, a int", [(1, 1), (2, None)])
    right_df = create_df(spark, "k int, b string", [(2, "x"), (3, "y")])
    assert values(merge_by_key([left_df, right_df], ["k"])) == [
        (1, 1, None),
        (2, None, "x"),
        (3, None, "y"),
    ]


def test_point_in_time_join_boundaries(spark):
    def to_timestamp(time_str):
        return at(f"2025-01-01 {time_str}")

    history = [
        ("10:00", "10:01", 1),
        ("10:00", "10:05", 2),
        ("10:30", "10:31", None),
        ("12:00", "12:01", 4),
    ]
    expected = {
        "09:59": None,
        "10:00": 2,
        "10:45": None,
        "13:00": 4,
        "13:00:00.000001": None,
    }
    history_df = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            ("a", to_timestamp(event), to_timestamp(created), 0, value)
            for event, created, value in history
        ],
    )
    spine_df = create_df(
        spark,
        "key string, time timestamp_ntz",
        [("a", to_timestamp(time_str)) for time_str in expected],
    )
    joined_df = point_in_time_join(
        spine_df, ["key"], "time", [HistorySpec(history_df, ["value"], HOUR)]
    )
    assert values(joined_df, "time", "value") == [
        (to_timestamp(time_str), value) for time_str, value in expected.items()
    ]


def test_point_in_time_join_matches_brute_force(spark, draw, either_path):
    versions = [
        (
            random_key(draw),
            random_timestamp(draw),
            draw.choice([None, random_timestamp(draw)]),
            n,
            draw.choice([None, n]),
        )
        for n in range(200)
    ]
    spine = [
        (n, random_key(draw), None if n % 50 == 0 else random_timestamp(draw))
        for n in range(400)
    ]

    def get_value_as_of(key, time, ttl):
        candidates = [
            v
            for v in versions
            if key and time and v[0] == key and v[1] <= time and time - v[1] <= ttl
        ]
        return (
            max(candidates, key=lambda v: (v[1], v[2] or at("2000-01-01"), v[3]))[4]
            if candidates
            else None
        )

    history_df = create_df(spark, VERSIONS_SCHEMA, versions * 2)
    joined_df = point_in_time_join(
        create_df(spark, "id int, key string, time timestamp_ntz", spine * 2),
        ["key"],
        "time",
        [
            HistorySpec(history_df, ["value"]),
            HistorySpec(history_df, ["value"], HOUR, {"value": "recent"}),
        ],
    )
    expected = [
        (n, get_value_as_of(key, time, timedelta.max), get_value_as_of(key, time, HOUR))
        for n, key, time in spine
    ]
    assert values(joined_df, "id", "value", "recent") == sorted(
        expected * 2, key=lambda row: row[0]
    )


def test_point_in_time_join_forward_fills_all_later_rows_of_hot_key(spark, either_path):
    spine_df = create_df(
        spark,
        "key string, time timestamp_ntz",
        [("hot", START + n * MINUTE) for n in range(300)],
    )
    history = HistorySpec(
        create_df(spark, VERSIONS_SCHEMA, [("hot", START + 100 * MINUTE, None, 1, 7)]),
        ["value"],
    )
    assert (
        values(point_in_time_join(spine_df, ["key"], "time", [history]), "value")
        == [(None,)] * 100 + [(7,)] * 200
    )


@pytest.mark.parametrize("include_now", [True, False])
def test_trailing_aggregates_match_brute_force(spark, draw, either_path, include_now):
    rows = [
        (
            n,
            random_key(draw),
            random_timestamp(draw),
            draw.choice([None, draw.randrange(-50, 50)]),
        )
        for n in range(400)
    ]
    aggregates = [
        TrailingAggregate("hour_count", "count", HOUR),
        TrailingAggregate("two_hour_sum", "sum", 2 * HOUR, "amount"),
        TrailingAggregate("all_time_mean", "avg", None, "amount"),
    ]

    def compute_expected(row_id, key, time, _):
        history = [
            (time - r[2], r[3])
            for r in rows
            if r[1] == key and (r[2] < time or include_now and r[2] == time)
        ]
        amounts = [(age, amount) for age, amount in history if amount is not None]
        recent_amounts = [amount for age, amount in amounts if age < 2 * HOUR]
        mean = sum(amount for _, amount in amounts) / len(amounts) if amounts else None
        return (
            row_id,
            sum(age < HOUR for age, _ in history),
            sum(recent_amounts) if recent_amounts else None,
            mean,
        )

    input_df = create_df(
        spark, "id int, key string, time timestamp_ntz, amount int", rows
    )
    result_df = with_trailing_aggregates(
        input_df, ["key"], "time", aggregates, include_now
    )
    assert values(result_df, "id", *(aggregate.name for aggregate in aggregates)) == [
        compute_expected(*row) for row in rows
    ]


def test_extreme_doubles_affect_only_their_own_windows(spark, either_path):
    inf, nan = math.inf, math.nan
    amounts = [
        1e18,
        None,
        5.0,
        0.1,
        0.2,
        nan,
        1.0,
        2.0,
        inf,
        -inf,
        3.0,
        4.0,
        -1e300,
        None,
        None,
        1e-9,
    ] * 4
    rows = [
        (1, at("2025-06-01") + n * MINUTE, amount) for n, amount in enumerate(amounts)
    ]
    aggregates = [
        TrailingAggregate("total", "sum", 2 * MINUTE, "amount"),
        TrailingAggregate("mean", "avg", 2 * MINUTE, "amount"),
    ]
    result_df = with_trailing_aggregates(
        create_df(spark, "key int, time timestamp_ntz, amount double", rows),
        ["key"],
        "time",
        aggregates,
    )
    _, totals, means = zip(*values(result_df, "time", "total", "mean"))
    expected = (
        1e18,
        1e18,
        5.0,
        5.1,
        0.1 + 0.2,
        nan,
        nan,
        3.0,
        inf,
        nan,
        -inf,
        7.0,
        -1e300,
        -1e300,
        None,
        1e-9,
    ) * 4
    assert repr(totals) == repr(expected) and means[2:5] == (5.0, 2.55, (0.1 + 0.2) / 2)


def test_trailing_sums_are_within_one_ulp_at_any_magnitude(spark, draw, either_path):
    magnitudes = [5e-324, 2.0**-1022, 1e-10, 0.1, 2.0**18 - 2.0**-35, 2.0**18, 2e20]
    amounts = [
        sys.float_info.max,
        *(draw.choice(magnitudes) * draw.choice([-1, 1, 3]) for _ in range(300)),
    ]
    rows = [(1, START + n * MINUTE, amount) for n, amount in enumerate(amounts)]
    aggregates = [
        TrailingAggregate("alone", "sum", MINUTE, "amount"),
        TrailingAggregate("three", "sum", 3 * MINUTE, "amount"),
    ]
    result_df = with_trailing_aggregates(
        create_df(spark, "key int, time timestamp_ntz, amount double", rows),
        ["key"],
        "time",
        aggregates,
    )
    _, one_minute_sums, three_minute_sums = zip(
        *values(result_df, "time", "alone", "three")
    )
    assert list(one_minute_sums) == amounts
    exact_sums = [
        math.fsum(amounts[max(n - 2, 0) : n + 1]) for n in range(len(amounts))
    ]
    assert all(
        abs(actual - expected) <= math.ulp(expected) * (expected != 0)
        for actual, expected in zip(three_minute_sums, exact_sums)
    )


def test_slices_are_balanced_with_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id", "1 AS one"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        slicing = Slicing.plan(df, ["key"], ["time", "id"])
    max_slice_size = (
        slicing.numbered(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 2 * 300_000 / slicing.slices < 50_000
    running_count_df = with_running_sum(df, slicing, {"place": "one"})
    assert running_count_df.where("place <> if(key = -1, id div 3 + 1, 1)").isEmpty()


def test_dominated_sum_matches_brute_force(spark, draw, either_path):
    def random_coordinate():
        return draw.choice([0, draw.randrange(-20, 20)])

    rows = [
        (
            n,
            random_key(draw),
            random_coordinate(),
            draw.randrange(2),
            random_coordinate(),
            draw.randrange(3),
        )
        for n in range(500)
    ]
    input_df = create_df(
        spark, "id int, key string, x bigint, x2 bigint, y bigint, weight int", rows
    )
    expected = [
        (
            r[0],
            sum(o[5] for o in rows if o[1] == r[1] and o[2:4] < r[2:4] and o[4] < r[4]),
        )
        for r in rows
    ]
    assert (
        values(
            with_dominated_sum(
                input_df, ["key"], ["x", "x2"], ["y"], "weight", "total"
            ),
            "id",
            "total",
        )
        == expected
    )


def test_percentiles_are_exact(spark, draw):
    groups = {
        "hundred": list(range(1, 101)),
        "four": [10, 20, 30, 40],
        "one": [7.5],
        "tied": [3.0] * 50 + [4.0],
        "narrow": [1000 + draw.random() / 1000 for _ in range(200)],
        "neighbours": [1000 + draw.randrange(-50, 50) * 2.0**-43 for _ in range(200)],
        "extreme": [
            sign * magnitude
            for sign in (-1, 1)
            for magnitude in (5e-324, 1e-323, 1e-300, 1.0, 1e308, 1.7e308)
        ],
        None: [
            draw.choice([-1, 0, 1]) * draw.lognormvariate(0, 30) for _ in range(200)
        ],
    }
    rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ] + [("four", None), ("no", None)]
    percentiles = (0, 50, 90, 95, 99, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    result_df = order_statistics(
        create_df(spark, "name string, value double", rows), ["name"], "value", ranks
    )
    actual = {row[0]: row[1:] for row in values(result_df)}
    assert actual["hundred"] == (1, 51, 91, 96, 100, 100)
    assert actual == {
        name: tuple(
            sorted(group)[min(len(group) * percentile // 100, len(group) - 1)]
            for percentile in percentiles
        )
        for name, group in groups.items()
    }


def test_page_rank_converges_to_exact_solution(spark, draw):
    num_nodes = 40
    edges = [
        (draw.randrange(25), draw.choice([0, draw.randrange(30)]), draw.randrange(1, 4))
        for _ in range(80)
    ]
    edges += [(1, 30, 1), (30, 31, 1), (31, 30, 1)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[target, source] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranks_df = page_rank(
        spark.range(num_nodes).toDF("node"),
        create_df(spark, "source bigint, target bigint, weight int", edges),
    )
    nodes, absolute_ranks, relative_ranks = zip(*values(ranks_df))
    assert nodes == tuple(range(num_nodes))
    np.testing.assert_allclose(absolute_ranks, expected, rtol=1e-3)
    np.testing.assert_allclose(relative_ranks, expected / expected.max(), rtol=1e-3)


def test_connected_components_handles_long_chains(spark, draw):
    chain = draw.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(70)),
        (5, 5),
    ]
    component_by_node = defaultdict(set)
    for source, target in edges:
        merged = (
            component_by_node[source] | component_by_node[target] | {source, target}
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = collect_by_key(
        connected_components(create_df(spark, "source int, target int", edges)), "node"
    )
    expected = {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }
    assert {node: row["component"] for node, row in actual.items()} == expected
