"""Test the label model on simulated votes, and the quality classifier against held-out labels."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.label_model import LabelModel
from riskloom.llm.quality import fit_quality_model, learn_abusive_words, with_quality
from riskloom.llm.queries import document_quality, is_held_out, read_table
from riskloom.llm.text_signals import INSULTS, word_slots
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    words,
)
from tests.support import create_df, values


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns, selected by the seed."""
    tokens = words(60, seed)
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(sorted(tokens[:6] * 10)),
    ]
    return variants[seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.6, 0.5])
    is_good = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.02,
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_good[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    )


def test_scores_unseen_and_edge_case_rows(spark):
    corpus = [
        *(prose(8, seed) for seed in range(150)),
        *map(junk, range(40)),
        None,
        "",
        *[prose(8, 0)] * 100,
    ]
    model = fit_quality_model(with_conflicting_columns(documents(spark, corpus)))
    mostly_junk = " ".join([prose(1_000, 1), *(junk(4 * n) for n in range(2_000))])
    clean_rows = [
        (None, prose(5, 900)),
        (0, prose(5, 900)),
        (0, prose(5, 900)),
        (1, prose(20_000, 901)),
    ]
    rows = [
        *clean_rows,
        (2, None),
        (3, " \n"),
        (4, mostly_junk),
        *((n, junk(900 + n)) for n in range(5, 9)),
    ]
    scored_df = with_quality(
        with_conflicting_columns(documents(spark, rows), "Quality_Score", "objections"),
        model,
    )
    assert_conflicting_columns_preserved(scored_df)
    _, scores, weak_labels, objections = zip(
        *values(scored_df, "doc_id", "quality_score", "weak_label", "objections")
    )
    assert (
        scores[0] == scores[1] == scores[2]
        and min(scores[:4]) > 0.9
        and max(scores[4:]) < 0.2
    )
    assert (
        scores[4:6] == weak_labels[4:6] == (0, 0)
        and objections[4:6] == ([], [])
        and all(objections[6:])
    )


@pytest.mark.parametrize("corpus", [[], [None, ""]])
def test_empty_training_corpus_yields_neutral_score(spark, corpus):
    model = fit_quality_model(documents(spark, corpus))
    assert values(
        with_quality(documents(spark, ["Some words."]), model), "quality_score"
    ) == [(0.5,)]
    assert values(with_quality(documents(spark, []), model)) == []


def test_clean_corpus_has_no_low_scores(spark):
    docs = documents(
        spark, [prose(1 + seed % 30, seed, length=1 + seed % 12) for seed in range(200)]
    )
    assert min(values(with_quality(docs, fit_quality_model(docs)), "quality_score")) > (
        0.8,
    )


def test_learns_abusive_words_from_noisy_labels(spark):
    # The two insults are synthetic.
    abusive_texts = [f"{prose(4, n)} Grrümp, blörg!" for n in range(5)]
    flagged_duplicate = "A singular remark."
    texts = [
        *abusive_texts,
        *[flagged_duplicate] * 50,
        *(prose(4, n) for n in range(100, 200)),
        None,
        "",
    ]
    labels = [
        *((n, int(n < 55)) for n in range(len(texts))),
        (0, 0),
        (None, 1),
        (60, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "toxic", "words")
    schema = "doc_id bigint, toxic int"
    abusive_slots = learn_abusive_words(
        docs, with_conflicting_columns(create_df(spark, schema, labels), "text")
    )
    assert abusive_slots == sorted(word_slots(["blörg", "grrümp"]))
    assert learn_abusive_words(docs, create_df(spark, schema, [])) == []

    unseen_texts = [
        f"Blörg {prose(4, 300)} (grrümp)",
        f"Blörg blörg {prose(4, 301)}",
        f"Blörg grrümp {prose(99, 302)}",
        None,
    ]
    scored_df = with_quality(
        documents(spark, unseen_texts),
        fit_quality_model(docs, abusive_words=abusive_slots),
    )
    expected = [
        (0, ["abuse", "hostile_passage", "hostile_text"]),
        (1, []),
        (2, []),
        (3, []),
    ]
    assert values(scored_df, "doc_id", "objections") == expected
    assert values(scored_df.where("abuse_score > 0.5"), "doc_id") == [(0,)]


def test_learned_abusive_words_are_not_truncated(spark):
    # The abusive words are synthetic.
    abusive_words = [f"grr{n}" for n in range(9000)]
    docs = documents(
        spark,
        [
            *(" ".join([*abusive_words, str(n)]) for n in range(3)),
            *(prose(1, n) for n in range(60)),
        ],
    )
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n < 3)) for n in range(63)]
    )
    assert learn_abusive_words(docs, labels_df) == sorted(
        set(word_slots(abusive_words))
    )


@pytest.mark.parametrize(
    ("rude", "objection"), [("Grrümp, blörg!", "abuse"), ("Stupid idiot!", "insults")]
)
def test_detects_abusive_passage_in_long_text(spark, rude, objection):
    # The abusive passages are synthetic.
    abusive_slots = word_slots(["blörg", "grrümp"]).tolist()
    passage = " ".join(f"{prose(1, n)} {rude}" for n in range(4))
    filler = prose(1_100, 9)
    abusive_texts = [
        f"{passage} {filler} {filler}",
        f"{filler} {passage} {filler}",
        f"{filler} {filler} {passage}",
    ]
    scattered_text = f" {filler} ".join(rude.split() * 4)
    docs = documents(
        spark, [*abusive_texts, scattered_text, scattered_text, filler]
    ).coalesce(1)
    results = values(
        with_quality(docs, fit_quality_model(docs, abusive_words=abusive_slots)),
        "doc_id",
        "objections",
    )
    assert [objection in objections for _, objections in results] == [True] * 3 + [
        False
    ] * 3


@pytest.fixture(scope="module")
def fitted(spark, small):
    """Return a quality model fitted on the small dataset, and that dataset's texts sorted by length."""
    docs = read_table(spark, small, "documents")
    return fit_quality_model(docs), sorted(
        (text for (text,) in values(docs, "text")), key=len
    )


def test_accepts_benign_uses_of_insults_and_rejects_random_strings(
    spark, small, fitted
):
    model, rng = fitted[0], random.Random(0)
    approved = read_table(spark, small, "labels").where("quality = 1 AND toxic = 0")
    approved = values(
        read_table(spark, small, "documents").join(approved, "doc_id"), "text"
    )
    clean_text = max((text for (text,) in approved), key=len)
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)
    )
    benign_text = (
        f"{clean_text} Put the trash out on Monday. The trash is collected at noon."
    )
    scored_df = with_quality(
        documents(
            spark,
            [benign_text, f"{clean_text[:1200]} The circus hired a clown.", noise],
        ),
        model,
    )
    predictions_df = scored_df.selectExpr(
        "doc_id", "quality_score > 0.5 AS well_formed", "abuse_score > 0.5 AS abusive"
    )
    assert values(predictions_df) == [
        (0, True, False),
        (1, True, False),
        (2, False, False),
    ]


def test_posteriors_match_reference_implementation(spark, fitted):
    def compute_signals(tokens: list[str]) -> dict:
        token_flags = {
            "symbols": [
                bool(re.search(r"""[^\w.?!,;:'"()\-\x80-\U0010ffff]|_""", t, re.ASCII))
                for t in tokens
            ],
            "letterless": [
                not re.search(r"[A-Za-z\x80-\U0010ffff]", t) for t in tokens
            ],
            "capitals": [
                bool(re.search("[A-Z]", t)) and not re.search("[a-z]", t)
                for t in tokens
            ],
            "mark_runs": [
                bool(re.search(r"([^A-Za-z0-9\x80-\U0010ffff])\1", t)) for t in tokens
            ],
        }
        counts = Counter(tokens)
        normalized = [
            re.sub(r"[^A-Za-z0-9\x80-\U0010ffff]", "", t).lower() for t in tokens
        ]
        token_flags["irregular"] = [*map(any, zip(*token_flags.values()))]
        token_flags |= {
            "echoes": [*map(str.__eq__, tokens, tokens[1:])],
            "used_once": [counts[t] == 1 for t in tokens],
        }

        def max_insult_density(window_size: int) -> float:
            window_hits = [
                [w for w in normalized[i : i + window_size] if w in INSULTS]
                for i, w in enumerate(normalized)
                if w in INSULTS
            ]
            return max(
                (len(hits) / window_size for hits in window_hits if len({*hits}) > 1),
                default=0,
            )

        passage_density = max_insult_density(min(500, len(tokens)))
        return {
            name: sum(flags) / len(tokens) for name, flags in token_flags.items()
        } | {
            "variety": math.log1p(len(counts)) / math.log1p(len(tokens)),
            **dict.fromkeys(
                ["insults", "hostile_passage"],
                max(passage_density, max_insult_density(len(tokens))),
            ),
            "hostile_text": max_insult_density(len(tokens)),
        }

    def compute_posterior(text: str, labellers, label_model: LabelModel) -> float:
        signals = compute_signals(text.split())
        p_good = label_model.good_share
        p_bad = 1 - label_model.good_share
        for labeller, accuracy_on_good, accuracy_on_bad in zip(
            labellers, label_model.accuracy_on_good, label_model.accuracy_on_bad
        ):
            scaled_signal = (signals[labeller.signal] - labeller.good_at) / (
                labeller.bad_at - labeller.good_at
            )
            if len(text.split()) >= labeller.min_tokens and not 0 < scaled_signal < 1:
                p_good *= (
                    accuracy_on_good if scaled_signal <= 0 else 1 - accuracy_on_good
                )
                p_bad *= 1 - accuracy_on_bad if scaled_signal <= 0 else accuracy_on_bad
        return p_good / (p_good + p_bad)

    model, texts = fitted[0], fitted[1][:900:4]
    results = values(
        with_quality(documents(spark, texts), model),
        "doc_id",
        "weak_label",
        "abuse_score",
    )
    for text, (_, weak_label, abuse_score) in zip(texts, results, strict=True):
        assert weak_label == pytest.approx(
            compute_posterior(text, model.labellers, model.label_model), abs=1e-6
        )
        assert abuse_score == pytest.approx(
            1 - compute_posterior(text, model.abuse, model.abuse_model), abs=1e-6
        )


def test_quality_threshold_is_inclusive(spark, tiny, monkeypatch):
    neutral_model = fit_quality_model(documents(spark, []))
    monkeypatch.setattr(
        "riskloom.llm.queries.fit_quality_model",
        lambda docs, abusive_words: neutral_model,
    )
    scored_df = document_quality(spark, tiny).where("size(objections) = 0")
    assert set(values(scored_df, "quality_score", "keep")) == {(0.5, True)}


def test_detects_abuse_in_held_out_documents(spark, medium, tmp_path):
    labels_df = read_table(spark, medium, "labels")
    labels_df.where(~is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    scored_df = document_quality(spark, str(tmp_path)).join(
        labels_df.where(is_held_out()).where("quality = 1"), "doc_id"
    )
    keep_rates = dict(
        values(
            scored_df.selectExpr("toxic", "int(keep) AS kept")
            .groupBy("toxic")
            .avg("kept")
        )
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.2


def test_query_agrees_with_ground_truth_labels(spark, small):
    scored_df = document_quality(spark, small).join(
        read_table(spark, small, "labels"), "doc_id"
    )
    avg_scores_df = scored_df.groupBy("quality").agg({"quality_score": "avg"})
    assert values(avg_scores_df) == [
        (0, pytest.approx(0, abs=0.08)),
        (1, pytest.approx(1, abs=0.03)),
    ]
    assert (
        scored_df.where("quality = 1 AND toxic = 0")
        .selectExpr("avg(int(keep))")
        .first()[0]
        > 0.99
    )
    assert scored_df.where("toxic = 1").selectExpr("avg(int(keep))").first()[0] < 0.5
