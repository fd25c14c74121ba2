"""Tests for exact search over vector-approximation files (VA-files). All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.approximations import ApproximationFile
from riskloom.llm.queries import nearest_vectors
from riskloom.llm.vector_search import VectorIndex, search_shard
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    run_reference_sql,
    values,
)

INT64_BOUND = 2**63
COMPONENTS = st.sampled_from(
    [
        st.integers(-2, 2),
        st.integers(-300, 300),
        st.integers(-INT64_BOUND, INT64_BOUND - 1),
    ]
)


def brute_force_top_k(rows, queries, k: int, skip_own: bool = True) -> list[tuple]:
    def clamped_dot_product(left, right):
        return max(
            min(sum(a * b for a, b in zip(left, right)), INT64_BOUND - 1), -INT64_BOUND
        )

    result = []
    for query_id, query in queries:
        candidates = [
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own
        ]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(result)


def stored(ids, vectors, bits: int) -> ApproximationFile:
    return ApproximationFile.from_record(
        ApproximationFile.of(ids, vectors, bits).to_record()
    )


def to_query_table(vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors.tolist(), pa.list_(pa.int64())),
        }
    )


@given(st.data(), st.integers(0, 4), COMPONENTS, st.integers(1, 8), st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_file_search_matches_brute_force(data, dims, components, bits, k):
    vectors = data.draw(
        st.lists(
            st.lists(components, min_size=dims, max_size=dims), min_size=1, max_size=40
        )
    )
    matrix = np.array(vectors, np.int64).reshape(len(vectors), dims)
    ids = np.arange(len(vectors))
    result = stored(ids, matrix, bits).search(matrix, k, ids)
    expected = brute_force_top_k([*enumerate(vectors)], [*enumerate(vectors)], k)
    assert [*zip(result.queries, result.ids, result.scores)] == [
        (query, id_, score) for query, _, id_, score in expected
    ]


@given(st.data(), st.integers(0, 4), COMPONENTS, st.integers(2, 6), st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_shard_search_matches_brute_force_with_ties_across_files(
    data, dims, components, num_files, k
):
    vectors = data.draw(
        st.lists(
            st.lists(components, min_size=dims, max_size=dims),
            min_size=num_files,
            max_size=40,
        )
    )
    matrix = np.array(vectors, np.int64)
    order = data.draw(st.permutations(range(len(vectors))))
    result = search_shard(
        [stored(ids, matrix[ids], 3) for ids in np.array_split(order, num_files)],
        to_query_table(matrix),
        k,
    )
    expected = brute_force_top_k([*enumerate(vectors)], [*enumerate(vectors)], k)
    assert [*zip(result.queries, result.ids, result.scores)] == [
        (query, id_, score) for query, _, id_, score in expected
    ]


def test_scores_from_earlier_files_prune_exact_reads_in_later_files():
    vectors = np.random.default_rng(3).integers(-256, 256, size=(16_000, 32))
    files = [stored(ids, vectors[ids], 6) for ids in np.split(np.arange(16_000), 16)]
    queries = to_query_table(vectors[:20])
    independent_reads = sum(
        search_shard([file], queries, 5).vectors_read for file in files
    )
    assert search_shard(files, queries, 5).vectors_read < independent_reads / 2


def test_quantization_cells_bound_all_scores_and_prune_most_exact_reads():
    vectors = np.random.default_rng(0).normal(size=(5000, 32))
    queries, reads = vectors[:20], []
    for bits in (2, 4, 6):
        file = stored(np.arange(5000), vectors, bits)
        lower, upper = file.bounds(queries)
        assert (lower <= queries @ file.exact.T).all() and (
            queries @ file.exact.T <= upper
        ).all()
        reads.append(file.search(queries, 5).vectors_read)
    assert reads[0] > reads[1] > reads[2] and reads[2] < 0.01 * 20 * 5000


def test_duplicate_vectors_are_read_once():
    result = stored(np.arange(3000), np.ones((3000, 4), np.int64), 6).search(
        np.ones((1, 4), np.int64), 2, np.array([1])
    )
    assert (result.ids.tolist(), result.vectors_read) == ([0, 2], 1)


@pytest.mark.parametrize("components", [1 << 20, 300], ids=["one tile", "many tiles"])
def test_index_search_matches_brute_force_on_edge_cases(spark, components):
    random_vectors = np.random.default_rng(1).integers(-3, 4, size=(240, 6)).tolist()
    rows = [
        (n, random_vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(random_vectors)
    ]
    rows += [
        (300, [0] * 6),
        (305, []),
        (310, [9]),
        (315, [1] * 5000),
        (-5, [2**40] * 6),
        (-10, [2**40, -(2**62)]),
    ]
    invalid_rows = [(400, None), (405, [1, None, 3]), (None, [5] * 6)]
    vectors_df = create_df(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [*rows, *rows[:20], *invalid_rows],
    ).repartition(3)
    vectors_df = with_conflicting_columns(
        vectors_df, "file", "dims", "score", "query_id"
    )
    index = VectorIndex.build(vectors_df, bits=3, file_components=components)
    result_df = index.search(
        vectors_df.where("vec_id % 5 = 0 OR vec_id IS NULL"),
        4,
        block_components=10 * components,
    )
    assert values(result_df) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 5 == 0], 4
    )
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_searches_double_vectors_with_external_queries(spark):
    rows = [
        *enumerate(
            (np.random.default_rng(2).integers(-999, 999, size=(50, 3)) / 64).tolist()
        )
    ]
    schema = "vec_id bigint, embedding array<double>"
    queries = [(1, [0.5, -2.0, 0.0])]
    index = VectorIndex.build(
        create_df(spark, schema, [*rows, (60, [math.nan]), (61, [1.0, -math.inf])])
    )
    result_df = index.search(create_df(spark, schema, queries), 99, skip_own=False)
    assert values(result_df) == brute_force_top_k(rows, queries, 99, skip_own=False)


def test_job_floors_components_and_drops_null_and_non_finite_vectors(spark, tmp_path):
    invalid_rows = [
        (2, [math.nan, 1.0]),
        (50, [math.inf, 0.0]),
        (3, [None, 1.0]),
        (4, None),
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 1.0]), *invalid_rows]
    create_df(spark, "vec_id bigint, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert values(nearest_vectors(spark, str(tmp_path))) == [(0, 1, 1, 256 * 128 - 256)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df, single_row_df = (
        create_df(spark, "vec_id bigint, embedding array<int>", rows)
        for rows in ([], [(1, [1])])
    )
    assert (
        values(VectorIndex.build(empty_df).search(single_row_df, 3))
        == values(VectorIndex.build(single_row_df).search(empty_df, 3))
        == []
    )


def test_job_matches_reference_sql(spark, medium):
    assert_rows_equal(
        nearest_vectors(spark, medium), run_reference_sql(medium, "nearest_vectors")
    )
