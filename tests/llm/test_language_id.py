"""Tests for the conditional random field against brute force, and for language identification on held-out text."""

import itertools
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from riskloom.llm.arrays import hash_slots
from riskloom.llm.crf import ChainCrf, SparseFeatures
from riskloom.llm.language_id import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from riskloom.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
)
from tests.support import create_df, collect_by_key, values

TRAINING_SAMPLES = [
    (prose(8, seed, language), language) for language in SYLLABLES for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("1234", "dd"),
        (prose(3, 99), None),
        *TRAINING_SAMPLES[:5],
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(
                spark, "text string, lang string", [*TRAINING_SAMPLES, *edge_cases]
            )
        )
    )


def log_likelihood(crf: ChainCrf, slots: np.ndarray, labels: tuple) -> float:
    def score(path) -> float:
        return (
            crf.weights[path, slots].sum() + crf.transitions[path[:-1], path[1:]].sum()
        )

    paths = itertools.product(range(len(crf.transitions)), repeat=len(slots))
    return score(labels) - np.logaddexp.reduce([score(path) for path in paths])


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(3, 3)))
    slots = rng.integers(5, size=8)
    labels = rng.integers(3, size=8)
    offsets = np.array([0, 1, 1, 5, 8])
    features = SparseFeatures(np.arange(8), slots, 8)
    sequences = [slice(0, 1), slice(1, 5), slice(5, 8)]

    expected = np.zeros((8, 3))
    for sequence in sequences:
        for path in itertools.product(range(3), repeat=len(slots[sequence])):
            expected[np.arange(8)[sequence], path] += np.exp(
                log_likelihood(crf, slots[sequence], path)
            )
    assert np.allclose(crf.marginals(crf.potentials(features), offsets), expected)

    def total_log_likelihood() -> float:
        return sum(
            log_likelihood(crf, slots[sequence], tuple(labels[sequence]))
            for sequence in sequences
        )

    for parameters, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(features, labels, offsets)
    ):
        for index in np.ndindex(parameters.shape):
            before = total_log_likelihood()
            parameters[index] += 1e-7
            assert (total_log_likelihood() - before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def word_scores(model, word: str) -> np.ndarray:
    """Return the word's score for each language by summing its feature weights."""
    affix_sizes = range(1, min(len(word), 4) + 1)
    ngrams = [
        word[i : i + size] for size in (1, 2, 3) for i in range(len(word) - size + 1)
    ]
    slots = []
    num_hash_slots = model.lexicon.slots - sum(model.lexicon.listed.shape)
    for family, parts in enumerate(
        [
            [word[:size] for size in affix_sizes],
            [word[-size:] for size in affix_sizes],
            ngrams,
        ]
    ):
        keys = [
            sum(ord(c) * 1_000_003**power for power, c in enumerate(part[::-1])) % 2**64
            for part in parts
        ]
        slots += hash_slots(
            np.array(keys, np.uint64), family, num_hash_slots.bit_length() - 1
        ).tolist()
    for index, lexicon_word in enumerate(model.lexicon.words.to_pylist()):
        if lexicon_word.decode("utf-32-le") == word:
            slots += [
                *(num_hash_slots + np.flatnonzero(model.lexicon.listed[index])),
                num_hash_slots + len(model.languages) + index,
            ]
    return model.field.weights[:, slots].sum(axis=1)


def brute_force_prediction(model, text: str) -> tuple:
    """Compute the text's language, score and spans by enumerating all label sequences."""
    word_spans = [
        match.span()
        for match in re.finditer(
            "L[LM]*", "".join(unicodedata.category(c)[0] for c in text)
        )
    ]
    scores = np.array(
        [word_scores(model, text[start:end].lower()) for start, end in word_spans]
    )
    marginals, steps = np.zeros_like(scores), range(len(word_spans))
    for path in itertools.product(range(len(model.languages)), repeat=len(word_spans)):
        marginals[steps, path] += np.exp(
            scores[steps, path].sum()
            + model.field.transitions[path[:-1], path[1:]].sum()
        )
    marginals /= marginals.sum(axis=1, keepdims=True)
    runs = [
        (label, [*run])
        for label, run in itertools.groupby(
            steps, lambda step: marginals[step].argmax()
        )
    ]
    spans = [
        (word_spans[run[0]][0], word_spans[run[-1]][1], model.languages[label])
        for label, run in runs
    ]
    mean_marginals = marginals.mean(axis=0)
    return (
        model.languages[mean_marginals.argmax()],
        pytest.approx(mean_marginals.max(), abs=1e-5),
        spans,
    )


def test_predictions_match_brute_force(spark, model):
    rng = np.random.default_rng(1)
    words = [word for language in SYLLABLES for word in prose(2, 200, language).split()]
    edge_cases = ["Z\u00dcRICH", "e\u0301te\u0301", "a1b", "42", "😀", " \u0301"]
    texts = [
        " ".join([*rng.choice(words, 1 + n % 4), edge_cases[n % len(edge_cases)]])
        for n in range(48)
    ]
    predictions = with_language(documents(spark, texts), model).collect()
    assert len(predictions) == len(texts) and {
        row.lang_pred for row in predictions
    } == {*SYLLABLES}
    for row in predictions:
        assert (
            row.lang_pred,
            row.score,
            [*map(tuple, row.spans)],
        ) == brute_force_prediction(model, row.text)


def test_labels_spans_in_code_switched_text(spark, model):
    parts = [prose(4, 100, "aa"), prose(1, 101, "cc").upper(), prose(2, 102, "bb")]
    text = "😀 " + " ".join(parts)
    (prediction,) = with_language(documents(spark, [text]), model).collect()
    assert [
        (text[span.start : span.end] + ".", span.lang) for span in prediction.spans
    ] == [*zip(parts, ["aa", "cc", "bb"])]
    assert prediction.lang_pred == "aa" and prediction.score == pytest.approx(
        4 / 7, abs=0.02
    )


def test_transitions_label_unknown_word_from_context(spark, model):
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()
    texts = [
        f"{prose(1, 1, language)} ξξ {prose(1, 2, language)}" for language in SYLLABLES
    ]
    assert values(with_language(documents(spark, texts), model), "spans.lang") == [
        (["aa"],),
        (["bb"],),
        (["cc"],),
    ]


def test_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    long_text = f"{prose(5_000, 1, 'aa')} {prose(15_000, 2, 'bb')}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 34 \u0301 😀"),
        (3, long_text),
        (None, "oireau"),
        (4, "oireau"),
        (4, "oireau"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "Score", "spans")
    predictions_df = with_language(docs, model)
    assert_conflicting_columns_preserved(predictions_df)
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == ["cc", "und", "und", "und", "bb", "cc", "cc"]
    assert [row[2] for row in actual[1:]] == [
        0,
        0,
        0,
        pytest.approx(0.75, abs=0.01),
        actual[0][2],
        actual[0][2],
    ]
    assert values(filter_by_language(docs, model), "doc_id", "Score") == [
        (n, "Score") for n in (None, 3, 4, 4)
    ]
    assert values(filter_by_language(docs, model, languages=["bb"]), "doc_id") == [(3,)]
    assert (
        values(filter_by_language(docs, model, min_score=0.8, languages=["bb"])) == []
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert values(
        with_language(documents(spark, ["kami"]), empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert values(with_language(documents(spark, []), empty_model)) == []


def test_learns_language_with_only_duplicate_samples(spark):
    rows = [(prose(8, 0, "aa"), "aa"), *[(prose(8, 0, "bb"), "bb")] * 5000]
    model = fit_language_model(
        create_df(spark, "text string, lang string", rows), sample_rows=10
    )
    assert values(
        with_language(documents(spark, [prose(2, 1, "bb")]), model), "lang_pred"
    ) == [("bb",)]


def test_model_is_independent_of_row_order(spark):
    forward_model, reversed_model = (
        fit_language_model(
            create_df(spark, "text string, lang string", rows).coalesce(num_partitions),
            sample_rows=30,
        )
        for rows, num_partitions in ((TRAINING_SAMPLES, 1), (TRAINING_SAMPLES[::-1], 3))
    )
    assert (forward_model.field.weights == reversed_model.field.weights).all()


def test_held_out_accuracy(spark, small):
    predictions_df = document_languages(spark, small).join(
        read_table(spark, small, "documents"), "doc_id"
    )
    accuracy = avg((col("lang_pred") == col("lang")).cast("int")).alias("accuracy")
    metrics_by_split = collect_by_key(
        predictions_df.groupBy("held_out").agg(accuracy, count("*").alias("rows")),
        "held_out",
    )
    assert (
        metrics_by_split[True]["accuracy"] > 0.98
        and 280 < metrics_by_split[True]["rows"] < 390
    )
