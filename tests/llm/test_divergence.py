"""Tests for the source divergence audit and perfect hashing. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import term_counts
from riskloom.llm.arrays import xxhash64_array
from riskloom.llm.divergence import audit_sources, smoothed_probabilities
from riskloom.llm.perfect_hash import PerfectHash
from riskloom.llm.queries import source_divergence
from riskloom.llm.term_counts import Vocabulary
from tests.llm.corpora import with_conflicting_columns, words
from tests.support import assert_rows_equal, create_df, run_reference_sql, values

SCHEMA = "lang string, source string, text string"


def brute_force_divergence(rows, min_documents=3, top_terms=200) -> list[tuple]:
    pattern = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [
        (lang or "", source or "", pattern.findall((text or "").encode().lower()))
        for lang, source, text in rows
    ]
    result = []
    for lang in {lang for lang, _, _ in docs}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in docs if doc_lang == lang
        ]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs if source == name for t in terms
            )
            for name, _ in lang_docs
        }

        def to_probabilities(freqs: Counter, vocab=vocab) -> dict:
            total = sum(freqs[term] + 1 for term in vocab)
            return {term: 1 + 10**9 * (freqs[term] + 1) // total for term in vocab}

        q, by_source = to_probabilities(sum(counts.values(), Counter())), {
            name: to_probabilities(n) for name, n in counts.items()
        }
        for source, p in by_source.items():
            pairs = {
                name: sum((p[t] - o[t]) ** 2 // o[t] for t in vocab)
                for name, o in by_source.items()
                if o is not p
            }
            terms = {
                t.decode(): (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            }
            for part, items, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    items.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, item, value, rank)
                    for rank, (item, value) in enumerate(ranked, 1)
                ]
    return sorted(result)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate texts in three languages, with a third of the rows skewed to one source, plus edge-case rows."""
    rng = random.Random(1)
    sources = ["hot"] * 4 + [f"s{n}" for n in range(7)] + [None, ""]
    rows = [
        (lang, rng.choice(sources), " ".join(words(60, n, lang)))
        for n in range(70)
        for lang in ("aa", "cc")
    ]
    tied_rows = [
        ("bb", source, "Zebra ÉCHO écho 😀 ￿ a_b x1y \x00nul") for source in "xxxy"
    ] + [("bb", "y", "x")]
    sparse_rows = [
        ("dd", "x", "once"),
        ("dd", "y", None),
        ("aa", "silent", "123 ..."),
        ("aa", "empty", ""),
        ("ee", "x", "a"),
    ]
    return [
        *rows,
        *rows[:5],
        *tied_rows,
        *sparse_rows,
        *[(None, None, "No language")] * 3,
        ("", "z", "no " * 300_000),
    ]


@given(
    st.sets(st.binary(max_size=4), max_size=300),
    st.sets(st.binary(max_size=4)),
    st.sampled_from([3, 2**63]),
)
@settings(deadline=None)
def test_perfect_hash_assigns_unique_slots_and_rejects_unknown_keys(
    stored_keys, lookup_keys, distinct_hashes
):
    def with_hashes(keys) -> tuple:
        keys = pa.array(sorted(keys), pa.large_binary())
        return keys, xxhash64_array(keys) % np.uint64(distinct_hashes)

    table = PerfectHash.build(*with_hashes(stored_keys))
    slots = table.slots(*with_hashes(stored_keys))
    assert sorted(slots) == list(range(len(stored_keys)))
    assert table.keys.take(slots).to_pylist() == sorted(stored_keys)
    assert set(table.slots(*with_hashes(lookup_keys - stored_keys))) <= {-1}


def test_perfect_hash_uses_under_four_bits_per_key():
    keys = pa.array([b"%d" % n for n in range(50_000)], pa.large_binary())
    assert PerfectHash.build(keys, xxhash64_array(keys)).bits.nbytes * 8 < 4 * len(keys)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        dict(shard_terms=40, broadcast_bytes=900, tile_sources=3),
        dict(shard_terms=100, broadcast_bytes=0),
    ],
    ids=["all broadcast", "partly broadcast", "none broadcast"],
)
def test_audit_matches_brute_force(spark, corpus, limits):
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, corpus).repartition(3),
        "term",
        "slot",
        "item",
        "value",
        "words",
        "size",
    )
    assert values(audit_sources(docs, top_terms=7, **limits)) == brute_force_divergence(
        corpus, top_terms=7
    )


def test_broadcasts_terms_with_highest_document_frequency_within_size_limit(spark):
    docs = create_df(
        spark,
        SCHEMA,
        [("aa", "x", f"everywhere {' '.join(words(50, n))}") for n in range(40)],
    )
    vocabulary = Vocabulary.fit(
        docs, min_documents=2, shard_terms=10, broadcast_bytes=600
    )
    broadcast_terms = [
        term for (term,) in values(vocabulary.terms().where("shard >= 0"), "term")
    ]
    assert b"everywhere" in broadcast_terms and sum(map(len, broadcast_terms)) < 600
    assert not vocabulary.is_all_broadcast and vocabulary.terms().count() > 5 * len(
        broadcast_terms
    )


def test_early_counter_flush_preserves_counts(spark, monkeypatch):
    docs = create_df(
        spark, SCHEMA, [("aa", f"s{n % 3}", "to be or not to be") for n in range(9)]
    )
    shards = spark.sparkContext.broadcast(Vocabulary.fit(docs, 1).shards.toArrow())
    monkeypatch.setattr(term_counts, "_MOST_SLOTS", 1)
    monkeypatch.setattr(term_counts, "_SLICE_BYTES", 1)
    rows = pa.Table.from_batches(
        term_counts._count_terms(shards, False, docs.toArrow().to_batches())
    ).to_pylist()
    assert (
        len(rows) == 9
        and sum(entry["count"] for row in rows for entry in row["counts"]) == 9 * 6
    )


@pytest.mark.parametrize("count", [2**63 // 10**9 - 1, 2**63 // 10**9, 7 * 10**17])
def test_smoothed_probabilities_are_exact_beyond_64_bits(count):
    total = 9 * 10**18 + 1
    assert smoothed_probabilities(np.array([count]), np.array([total])).tolist() == [
        1 + 10**9 * (count + 1) // total
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(audit_sources(create_df(spark, SCHEMA, []))) == []


def test_query_matches_reference_sql(spark, small):
    assert_rows_equal(
        source_divergence(spark, small), run_reference_sql(small, "source_divergence")
    )
