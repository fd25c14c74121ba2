"""Tests for suffix arrays and benchmark matching, checked against brute-force comparison."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    with_benchmark_matches,
)
from riskloom.llm.queries import benchmark_overlap
from riskloom.llm.suffix_arrays import SuffixArray
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    words,
)
from tests.support import assert_rows_equal, create_df, run_reference_sql, values

SEQUENCES = st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 3]), max_size=60).map(
    lambda ids: np.array([0, *ids, 0])
)


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return next(i for i, (a, b) in enumerate(zip(left, right)) if a != b or a == 0)


@settings(deadline=None)
@given(SEQUENCES)
def test_suffixes_are_sorted(sequence):
    order = SuffixArray.build(sequence).order
    suffixes = [
        tuple(sequence[i : i + common_prefix_length(sequence[i:], sequence[i:])])
        for i in order
    ]
    assert sorted(order) == np.flatnonzero(sequence).tolist() and suffixes == sorted(
        suffixes
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_maximal_matches_agree_with_brute_force(sequence, query, window):
    starts = np.array(
        [
            i
            for i in range(len(query))
            if common_prefix_length(query[i:], query[i:]) >= window
        ],
        int,
    )
    expected = [
        (start, position, length)
        for start in starts
        for position in np.flatnonzero(sequence)
        if (length := common_prefix_length(query[start:], sequence[position:]))
        >= window
        and common_prefix_length(query[start - 1 :], sequence[position - 1 :]) == 0
    ]
    actual = SuffixArray.build(sequence).maximal_matches(
        query, starts, np.full(len(starts), window)
    )
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 100}])
def test_matches_and_offsets_for_edge_case_rows(spark, sizes):
    item_words = words(25, 1)
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, "Short, É!"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    benchmark_df = create_df(spark, "item_id bigint, text string", items)
    rows = [
        (0, None),
        (1, ""),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18]) + " short"),
        (4, "É short é"),
        (5, "x y " + ", ".join(item_words[3:15]).upper() + " short É"),
        (6, f"{prose(20_000, 2, 'bb')} {' '.join(item_words)}"),
        (None, "nameless nameless"),
        (2, " ".join(item_words[:9])),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "matches", "n_hit")
    matches_df = with_benchmark_matches(docs, benchmark_df, **sizes)
    assert_conflicting_columns_preserved(matches_df)
    actual = values(matches_df, "doc_id", "n_words", "n_hit", "matches")
    assert [
        (*row[:3], [tuple(match.values()) for match in row[3]]) for row in actual
    ] == [
        (None, 2, 2, [(None, 0, 0, 1), (None, 0, 1, 1)]),
        *(
            (doc_id, num_words, 0, [])
            for doc_id, num_words in [(0, 0), (1, 0), (2, 9), (2, 9), (3, 10), (4, 3)]
        ),
        (5, 16, 14, [("10", 3, 2, 12), ("9", 0, 14, 2)]),
        (6, 180_025, 25, [("10", 0, 180_000, 25)]),
    ]
    expected_longest = [
        (None, 0, 0, 1, None),
        ("10", 0, 180_000, 25, 6),
        ("9", 0, 14, 2, 5),
    ]
    assert values(longest_matches(docs, benchmark_df, **sizes)) == expected_longest
    clean_df = drop_contaminated(docs, benchmark_df, **sizes)
    assert values(clean_df, "doc_id", "n_hit") == [
        (doc_id, "n_hit") for doc_id in (0, 1, 2, 2, 3, 4)
    ]


def test_repeated_word_in_document_and_benchmark_scales_linearly(spark):
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, "la " * 50_000)]
    )
    matches_df = with_benchmark_matches(
        documents(spark, ["la " * 100_000]), benchmark_df
    )
    assert values(matches_df.selectExpr("n_hit", "array_max(matches.length)")) == [
        (100_000, 50_000)
    ]


def test_shard_is_searched_only_for_candidate_windows():
    items = [" ".join(words(30, seed)) for seed in range(3000)]
    block = decontamination._TestBlock.of(
        pa.table({"item_id": [*map(str, range(3000))], "text": items}), window=10
    )
    starts, lengths = block._possible_in(
        np.concatenate([block.words[:13], block.words[::-1][:5000]])
    )
    assert {1, 2, 3} <= {*starts} and len(starts) < 10 and {*lengths} == {10}


def test_item_with_null_id_is_included_in_count_and_digest(spark, tmp_path):
    documents(spark, ["a b"]).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(
        spark, "item_id bigint, text string", [(None, "a"), (7, "b")]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    report_df = benchmark_overlap(spark, str(tmp_path))
    assert values(report_df, "n_items", "items_sha256") == [
        (2, hashlib.sha256(b",7").hexdigest())
    ]


def test_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        create_df(spark, "item_id bigint, text string", items)
        for items in ([], [(1, "a")])
    )
    assert values(
        with_benchmark_matches(documents(spark, ["a b"]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert values(drop_contaminated(documents(spark, []), benchmark_df)) == []


def test_query_matches_reference_sql(spark, small):
    expected = run_reference_sql(small, "benchmark_overlap")
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(benchmark_overlap(spark, small), expected)
