"""Tests for bottom-k sketch estimates, checked against exact shingle sets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws

from riskloom.llm.fingerprints import BottomKSketcher, from_hex, to_hex, with_sketch
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    words,
)
from tests.support import get_executed_plan, create_df, values


def shingles(tokens: list[str]) -> set[tuple]:
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def estimate_similarities(
    spark, sketcher: BottomKSketcher, pairs: list[tuple[list[str], list[str]]]
) -> list[tuple]:
    texts_df = create_df(
        spark,
        "n int, a string, b string",
        [(n, " ".join(a), " ".join(b)) for n, (a, b) in enumerate(pairs)],
    )
    a, b = col("a"), col("b")
    sketches_df = texts_df.withColumns(
        {"a": sketcher.sketch(a), "b": sketcher.sketch(b)}
    )
    metrics_df = sketches_df.select(
        "n",
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_shingles(a),
    )
    return [row[1:] for row in values(metrics_df)]


def exact(pairs: list[tuple[list[str], list[str]]]) -> np.ndarray:
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    return np.array(
        [
            (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
            for a, b in shingle_sets
        ]
    )


def test_estimates_are_exact_for_short_texts(spark):
    base = words(60, 1)
    pairs = [
        (base[:40], base[20:]),
        (base[:20] * 3, base),
        (base[:2], base[:2]),
        (base[:2], base[:3]),
    ]
    assert np.allclose(
        estimate_similarities(spark, BottomKSketcher(), pairs), exact(pairs)
    )
    assert estimate_similarities(
        spark, BottomKSketcher(), [([], []), ([], base), (base[:5], [])]
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    pairs = [
        (base[:2000], base[n * 20 :]) for n in range(100) for base in [words(3000, n)]
    ]
    estimated = np.array(estimate_similarities(spark, BottomKSketcher(k=256), pairs))
    expected = exact(pairs)
    errors = np.column_stack(
        [estimated[:, :2] - expected[:, :2], estimated[:, 2] / expected[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < 0.02).all() and (
        errors.std(axis=0) < [0.04, 0.05, 0.08]
    ).all()


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    sketcher = BottomKSketcher(k=300)
    tokens = words(310, 1)
    parts_df = create_df(
        spark,
        "a string, b string",
        [
            (" ".join(tokens[:split]), " ".join(tokens[split:]))
            for split in (5, 90, 305)
        ],
    )
    a, b = col("a"), col("b")
    merged = sketcher.merge(
        sketcher.sketch(a), sketcher.seam(a, b), sketcher.sketch(b), sketcher.sketch(a)
    )
    assert (
        values(parts_df.select(merged == sketcher.sketch(concat_ws(" ", a, b))))
        == [(True,)] * 3
    )


def test_merges_sketches_by_key(spark):
    rows = [
        *((1, " ".join(words(100, n % 150))) for n in range(300)),
        (None, "a b"),
        (None, "c"),
        (2, None),
    ]
    sketches_df = with_sketch(documents(spark, rows))
    hashes = {key: set() for key in (None, 1, 2)}
    for key, sketch in values(sketches_df, "doc_id", "sketch"):
        hashes[key].update(sketch)
    assert values(BottomKSketcher().merge_by(sketches_df, ["doc_id"])) == [
        (key, sorted(hashes[key])[:64]) for key in hashes
    ]


def test_edge_case_rows(spark):
    long_doc_words = words(200_000, 1)
    rows = [
        (0, None),
        (1, " \n"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a\tB\n"),
        (3, " ".join(long_doc_words)),
    ]
    sketches_df = with_sketch(
        with_conflicting_columns(documents(spark, rows), "Sketch")
    )
    assert_conflicting_columns_preserved(sketches_df)
    assert "Python" not in get_executed_plan(sketches_df)
    sketch = col("sketch")
    hex_col = to_hex(sketch)
    result_df = sketches_df.select(
        "doc_id",
        hex_col,
        from_hex(hex_col) == sketch,
        BottomKSketcher().distinct_shingles(sketch),
    )
    _, hex_strings, round_trips, counts = zip(*values(result_df))
    assert [*map(len, hex_strings)] == [16, 0, 0, 16, 16, 1024] and hex_strings[
        0
    ] == hex_strings[3] == hex_strings[4]
    assert all(round_trips) and counts[-1] == pytest.approx(
        len(long_doc_words), rel=0.4
    )
    assert values(with_sketch(documents(spark, []))) == []
