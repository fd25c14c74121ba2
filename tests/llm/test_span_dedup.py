"""Test span deduplication against a brute-force comparison of all sentence spans."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.queries import deduplicated_passages, read_table
from riskloom.llm.span_dedup import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    words,
)
from tests.support import create_df, collect_by_key, values


def reference_span_dedup(
    texts: list[str], rule: SpanRule, max_sentences: int = 40
) -> list[list[str]]:
    """Return each text's words after dropping long enough repeated spans and repeated bridge n-grams outside them."""
    seen, deduplicated = set(), []
    for text in texts:
        sentences, span_positions = [
            tuple(sentence.lower().split()) for sentence in split_sentences(text)
        ], set()
        tokens, offsets = [word for sentence in sentences for word in sentence], [
            0,
            *accumulate(map(len, sentences)),
        ]
        spanless_windows = set(range(len(tokens) - rule.sure_words + 1))
        for start in range(len(sentences)):
            for stop in range(
                start + 1, min(start + max_sentences, len(sentences)) + 1
            ):
                span = tuple(sentences[start:stop])
                n_words = sum(map(len, span))
                if (
                    n_words >= rule.long_words
                    or len(span) >= rule.sentences
                    and n_words >= rule.min_words
                ):
                    span_positions.update(
                        range(offsets[start], offsets[stop]) if span in seen else ()
                    )
                    spanless_windows.difference_update(
                        range(offsets[stop] - rule.sure_words + 1, offsets[start])
                    )
                    seen.add(span)

        hashes, ngram_positions = [
            xxhash.xxh3_64_intdigest(word) >> 48 for word in tokens
        ], set()
        candidate_ranges = [
            range(window, window + rule.sure_words - rule.bridge_words + 1)
            for window in spanless_windows
        ]
        for anchor in sorted(
            {min(candidates, key=hashes.__getitem__) for candidates in candidate_ranges}
        ):
            positions = range(anchor, anchor + rule.bridge_words)
            ngram = tuple(tokens[anchor : anchor + rule.bridge_words])
            ngram_positions.update(
                positions
                if ngram in seen and span_positions.isdisjoint(positions)
                else ()
            )
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for i, word in enumerate(tokens)
                if i not in span_positions and i not in ngram_positions
            ]
        )
    return deduplicated


@given(st.text(alphabet='aB .!?\n\t"。」)\xa0'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text and all(split_sentences(text))


def test_detects_sentence_boundaries():
    expected = [
        " Pi is 3.14. ",
        'He said "go!" ',
        "A line\n\n",
        "好。",
        "Really?! ",
        "end",
    ]
    assert split_sentences("".join(expected)) == expected


@given(st.lists(st.none() | st.text(alphabet="ab  .\n"), min_size=1, max_size=5))
def test_spans_are_independent_of_batching(texts):
    rule = SpanRule(
        sentences=2, min_words=2, long_words=3, bridge_words=2, sure_words=4
    )

    def extract_spans(batch: list) -> list[dict]:
        return pa.table(rule.distinct_spans(pa.array(batch, pa.string()))).to_pylist()

    assert extract_spans(texts) == [extract_spans([text])[0] for text in texts]


def test_span_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentence_pool = [
        prose(1, seed, length=rng.choice([1, 1, 2, 3, 5, 15])) for seed in range(14)
    ]
    texts = [
        rng.choice(" \n").join(rng.choices(sentence_pool, k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    results = values(
        remove_repeated_spans(documents(spark, texts), rule),
        "doc_id",
        "text",
        "removed",
    )
    assert [text.lower().split() for _, text, _ in results] == reference_span_dedup(
        texts, rule
    )
    for original, (_, text, removed) in zip(texts, results):
        remaining_chars = [
            c
            for i, c in enumerate(original)
            if not any(span["start"] <= i < span["end"] for span in removed)
        ]
        assert "".join(remaining_chars).split() == text.split()


def test_keeps_first_occurrence_and_short_repeats(spark):
    passage = prose(6, 1)
    long_sentence = prose(1, 2, length=55)
    unique_texts = [prose(2, 10 + n) for n in range(8)]
    cases = {
        9: (
            f"{unique_texts[0]} {passage.upper()}\n{unique_texts[1]}",
            f"{unique_texts[0]}\n{unique_texts[1]}",
        ),
        2: (f"{unique_texts[2]}\n{passage}  {long_sentence}\n", None),
        5: (
            f"{long_sentence}\n{unique_texts[3]} Yes. No. Maybe.",
            f"{unique_texts[3]} Yes. No. Maybe.",
        ),
        6: (f"  {unique_texts[4]} Yes. No. Maybe.\n\n", None),
        7: (
            f"{prose(4, 3)} {unique_texts[5]} {prose(4, 3)}",
            f"{prose(4, 3)} {unique_texts[5]}",
        ),
        8: (passage, ""),
    }
    deduplicated_df = remove_repeated_spans(
        documents(spark, [(n, text) for n, (text, _) in cases.items()])
    )
    expected = {
        n: text if remaining is None else remaining
        for n, (text, remaining) in cases.items()
    }
    assert dict(values(deduplicated_df, "doc_id", "text")) == expected


def test_detects_fifty_word_repeats_regardless_of_sentence_boundaries(spark):
    rng, texts, passages = random.Random(1), [], []
    for seed in range(150):
        avg_sentence_length = rng.choice([6, 12, 20, 35, 10_000])
        passage = " ".join(
            word + "." * (rng.random() < 1 / avg_sentence_length)
            for word in words(50, seed, "bb")
        )
        for _ in range(2):
            base_words = prose(8, len(texts)).split()
            insert_pos = rng.randrange(72)
            texts.append(
                " ".join([*base_words[:insert_pos], passage, *base_words[insert_pos:]])
            )
            passages.append(passage)
    results = values(
        remove_repeated_spans(documents(spark, texts)),
        "doc_id",
        "text",
        "n_removed",
        "removed",
    )
    assert [text.lower().split() for _, text, _, _ in results] == reference_span_dedup(
        texts, SpanRule()
    )
    assert [text for _, text, _, _ in results[::2]] == texts[::2]
    for doc_id, text, n_removed, removed in results[1::2]:
        assert n_removed > 0 and passages[doc_id] not in text
        assert all(
            texts[doc_id][span["start"] : span["end"]].strip() in passages[doc_id]
            for span in removed
        )


def test_removes_long_unpunctuated_repeat_except_boundary_words(spark):
    passage = words(2000, 0, "bb")
    texts = [
        " ".join([*words(30, seed), *passage, *words(30, seed + 2)]) for seed in (0, 1)
    ]
    (_, first), (_, second) = values(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    )
    assert first == texts[0] and len(second.split()) <= 30 + 10 + 10 + 30
    assert second.split()[:30] == words(30, 1) and second.split()[-30:] == words(30, 3)


@pytest.mark.parametrize("first_letter", "一ぁァก𠀀")
def test_removes_repeats_in_scripts_without_spaces(spark, first_letter):
    def random_letters(count: int, seed: int) -> str:
        """Generate a random string from the 40 code points starting at `first_letter`."""
        return "".join(
            chr(ord(first_letter) + n)
            for n in random.Random(seed).choices(range(40), k=count)
        )

    passage, short_passage = (
        "".join(f"{random_letters(size, size + n)}。" for n in range(3))
        for size in (8, 3)
    )
    unique_texts = [f"{random_letters(12, 20 + n)}。" for n in range(4)]
    unpunctuated = random_letters(200, 30)
    texts = [
        unique_texts[0] + passage + unique_texts[1] + short_passage,
        unique_texts[2] + passage + unique_texts[3] + short_passage,
        f"a{unpunctuated}",
        f"B {unpunctuated} c",
    ]
    results = values(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text", "n_removed"
    )
    assert results[:3] == [
        (0, texts[0], 0),
        (1, unique_texts[2] + unique_texts[3] + short_passage, 3),
        (2, texts[2], 0),
    ]
    _, remaining, _ = results[3]
    assert (
        remaining.startswith("B ")
        and remaining.endswith(" c")
        and len(remaining) <= 2 + 10 + 10 + 2
    )


def test_rejects_bridge_ngram_longer_than_window():
    with pytest.raises(ValueError, match="bridge_words"):
        SpanRule(sure_words=30)


def test_handles_edge_case_rows(spark):
    passage = prose(5, 1)
    duplicate_text = prose(5, 2)
    long_text = prose(20_000, 3)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, passage),
        (4, f"{long_text} {passage}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *((n, passage) for n in range(5, 505))]),
        "removed",
        "N_Removed",
        "spans",
    )
    deduplicated_df = remove_repeated_spans(docs)
    assert_conflicting_columns_preserved(deduplicated_df)
    expected = [
        (None, "", 5),
        *((*row, 0) for row in rows if row[0] is not None),
        *((n, "", 5) for n in range(5, 505)),
    ]
    assert values(deduplicated_df, "doc_id", "text", "n_removed") == expected
    assert values(remove_repeated_spans(documents(spark, []))) == []


def test_query_matches_brute_force(spark, tiny):
    ids, texts = zip(*values(read_table(spark, tiny, "documents"), "doc_id", "text"))
    results = collect_by_key(deduplicated_passages(spark, tiny), "doc_id")
    assert [
        results[doc_id]["text"].lower().split() for doc_id in ids
    ] == reference_span_dedup(texts, SpanRule(), 21)
    assert all(
        results[n]["has_repeats"]
        == (results[n]["removed_chars"] > 0)
        == (results[n]["text"] != texts[n])
        for n in ids
    )


def test_supports_string_doc_ids(spark):
    docs = create_df(
        spark,
        "doc_id string, text string",
        [(doc_id, prose(9, 1)) for doc_id in ("b", "7", "a")],
    )
    assert values(remove_repeated_spans(docs), "doc_id", "text") == [
        ("7", prose(9, 1)),
        ("a", ""),
        ("b", ""),
    ]
