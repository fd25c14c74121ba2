"""Tests for prefix-free parsing, phrase counting and collocation mining. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm import collocations
from riskloom.llm.collocations import mine_collocations
from riskloom.llm.phrase_counts import ChunkDictionary
from riskloom.llm.queries import phrase_collocations
from tests.llm.corpora import with_conflicting_columns, words
from tests.support import assert_rows_equal, create_df, run_reference_sql, values

SCHEMA = "lang string, text string"


def count_phrases(rows, max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = [word.decode() for word in re.findall(rb"[^\x20\x09]+", segment)]
            for size in range(1, max_words + 1):
                ngrams = zip(*(tokens[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows, min_count: int, max_words: int, top: int
) -> list[tuple]:
    counts = count_phrases(rows, max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        num_words = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        candidates = {
            f" {' '.join(phrase)} ": (phrase, a)
            for phrase, a in freqs.items()
            if phrase[1:] and a >= min_count
        }
        scored = []
        for text, (phrase, a) in candidates.items():
            if not any(
                text in other != text and 100 * b >= 80 * a
                for other, (_, b) in candidates.items()
            ):
                splits = [
                    (freqs[phrase[:k]], freqs[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                left, right = min(
                    splits, key=lambda split, a=a: 2_000_000 * a // sum(split)
                )
                scored.append(
                    (
                        text[1:-1],
                        a,
                        left,
                        right,
                        num_words,
                        2_000_000 * a // (left + right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate texts from a small vocabulary, so that many phrases repeat and tie, plus edge-case rows."""
    rng = random.Random(2)
    terms = [
        *"abcdef",
        "É",
        "é",
        "😀",
        "￿",
        "\x00",
        "x\xa0y",
        "New York",
        "new york City Hall",
        "ad hoc",
        "it's",
    ]
    separators = [" "] * 20 + ["  ", "\t", ". ", ",", "\n", "\v", "\r\n", " ?! "]
    texts = [
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randrange(120))
        )
        for _ in range(60)
    ]
    rows = [
        (rng.choice(["aa", "bb", "", None, "und"]), text.rstrip()) for text in texts
    ]
    return [
        *rows,
        *rows[:4],
        ("aa", None),
        ("aa", ""),
        ("cc", " .. "),
        ("dd", "one"),
        ("ee", "la " * 200_000),
    ]


@pytest.mark.parametrize(
    ("max_words", "period", "min_count"),
    [(4, 1, 1), (4, 3, 3), (2, 2, 2), (5, 10**9, 300)],
)
def test_counts_each_occurrence_once_regardless_of_chunk_boundaries(
    spark, corpus, max_words, period, min_count
):
    docs = create_df(spark, SCHEMA, corpus).fillna("und", ["lang"]).repartition(3)
    expected = [
        (lang, " ".join(phrase), n)
        for (lang, phrase), n in count_phrases(corpus, max_words).items()
    ]
    counts_df = ChunkDictionary.parse(docs, max_words, period).frequent(min_count)
    assert values(counts_df) == sorted(row for row in expected if row[2] >= min_count)


def test_passage_produces_same_chunks_in_any_context(spark):
    passage = words(400, 0)
    docs = create_df(
        spark,
        SCHEMA,
        [
            ("aa", " ".join([*words(n, n), *passage, *words(3, -n)]))
            for n in range(1, 21)
        ],
    )
    chunks = values(
        ChunkDictionary.parse(docs, 4, trigger_period=8).chunks, "owned", "uses"
    )
    assert sum(owned for owned, uses in chunks if uses == 20) > 350


@pytest.mark.parametrize(
    ("max_words", "top", "costs"),
    [(4, 2000, {}), (4, 9, dict(trigger_period=2, sieve_bytes=8)), (2, 5, {})],
)
def test_collocations_match_brute_force(spark, corpus, max_words, top, costs):
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, corpus).repartition(3),
        "phrase",
        "chunk",
        "words",
        "score",
        "a",
        "n",
    )
    result_df = mine_collocations(
        docs, min_count=4, max_words=max_words, top=top, **costs
    )
    assert values(result_df) == brute_force_collocations(corpus, 4, max_words, top)


def test_phrase_is_subsumed_at_exact_threshold_even_by_subsumed_phrase(spark):
    rows = (
        [("aa", "a b c d")] * 16
        + [("aa", "a b c")] * 4
        + [("aa", "a b")] * 5
        + [("aa", "c d")] * 5
    )
    assert values(
        mine_collocations(create_df(spark, SCHEMA, rows), 10), "phrase", "a"
    ) == [("a b c d", 16), ("c d", 21)]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 4 * 10**18
    left_count = 8 * 10**18
    right_count = 8 * 10**18 + 1
    counts_df = create_df(
        spark,
        "lang string, phrase string, count bigint",
        [("aa", "x", left_count), ("aa", "y", right_count)],
    )
    phrases_df = create_df(
        spark,
        "lang string, phrase string, a bigint, words array<string>",
        [("aa", "x y", phrase_count, ["x", "y"])],
    )
    assert values(
        collocations._score_weakest_splits(phrases_df, counts_df), "score"
    ) == [(499_999,)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("aa", "...")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert values(mine_collocations(create_df(spark, SCHEMA, rows))) == []


def test_query_matches_reference_sql(spark, small):
    assert_rows_equal(
        phrase_collocations(spark, small),
        run_reference_sql(small, "phrase_collocations"),
    )
