"""Weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization estimates their
accuracies from the votes across the corpus and converts each document's votes to a probability. These soft
labels train a linear scorer over hashed word and shape features, which also covers documents where the
heuristics abstain. Abuse is scored separately from text quality, with its own labeling functions and label model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from riskloom.llm.frames import with_arrow_columns
from riskloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, sigmoid
from riskloom.llm.text_signals import (
    FEATURE_BITS,
    FEATURES,
    INSULTS,
    SPELLING_FEATURES,
    Tokens,
    normalize_words,
    word_slots,
)
from riskloom.session import checkpoint_to_parquet

_NUM_FEATURE_SLOTS = 1 << FEATURE_BITS
_STEPS = 1500
_BATCH_ROWS = 64
_GARBLED_ROWS = 4
_FIRST_RATE = 1.0
_DAMPING = 1e-4
# Abusive word thresholds: minimum toxic text count, minimum lift over clean texts, and maximum share of clean texts.
_MIN_TOXIC_TEXTS = 3
_MIN_LIFT = 20
_MAX_CLEAN_SHARE = 0.003


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on one of ``Tokens.signals``: votes good at or beyond ``good_at``, bad at or beyond ``bad_at``.

    It abstains between the thresholds and on texts with fewer than ``min_tokens`` tokens. If ``slots`` holds the
    hash slots of a word list, it votes on their ``Tokens.share_of``, and ``signal`` is only the name reported in
    ``objections``.
    """

    signal: str
    good_at: float
    bad_at: float
    min_tokens: int = 3
    slots: tuple[int, ...] = ()
    by_passage: bool = True

    def vote(self, values: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        scaled = (values - self.good_at) / (self.bad_at - self.good_at)
        return np.select(
            [token_counts < self.min_tokens, scaled >= 1, scaled <= 0],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", good_at=0.05, bad_at=0.2),
    LabelingFunction("letterless", good_at=0.1, bad_at=0.25),
    LabelingFunction("capitals", good_at=0.15, bad_at=0.4),
    LabelingFunction("mark_runs", good_at=0.05, bad_at=0.2),
    LabelingFunction("irregular", good_at=0.15, bad_at=0.3),
    LabelingFunction("echoes", good_at=0.08, bad_at=0.25, min_tokens=8),
    LabelingFunction("used_once", good_at=0.25, bad_at=0.1, min_tokens=8),
    LabelingFunction("variety", good_at=0.82, bad_at=0.72, min_tokens=20),
)


def build_abuse_labeling_functions(
    learned_slots: Sequence[int] = (),
) -> tuple[LabelingFunction, ...]:
    """Build overlapping labeling functions from ``INSULTS`` and the hash slots of any learned abusive words."""
    insult_slots = tuple(word_slots(INSULTS).tolist())
    labellers = (
        LabelingFunction(
            "insults", good_at=0.0, bad_at=0.003, min_tokens=1, slots=insult_slots
        ),
        LabelingFunction(
            "abuse", good_at=0.0, bad_at=0.01, min_tokens=1, slots=tuple(learned_slots)
        ),
        LabelingFunction(
            "hostile_passage",
            good_at=0.0,
            bad_at=0.008,
            min_tokens=1,
            slots=(*insult_slots, *learned_slots),
        ),
        LabelingFunction(
            "hostile_text",
            good_at=0.0,
            bad_at=0.008,
            min_tokens=1,
            slots=(*insult_slots, *learned_slots),
            by_passage=False,
        ),
    )
    return tuple(lf for lf in labellers if lf.slots)


def learn_abusive_words(
    docs: DataFrame, reviews: DataFrame, sample_rows: int = 20_000
) -> list[int]:
    """Return the hash slots of words, in any language, overrepresented in texts flagged by ``reviews(doc_id, toxic)``.

    Uses a bounded sample of the ``sample_rows`` reviewed ids with the smallest hashes. Texts are deduplicated, and
    an id or text is toxic if any of its reviews flags it. Rows with a null id, label or text are ignored. Returns
    an empty list if no word meets the thresholds, for example when there are no reviews.
    """
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        reviews.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sample = broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(sample_rows))
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sample, "doc_id")
        .groupBy("text")
        .agg(any_toxic)
    )
    texts = checkpoint_to_parquet(
        texts.select(
            "toxic", array_distinct(normalize_words(col("text"))).alias("words")
        ),
        "reviewed",
    )

    count_exprs = count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias(
        "in_clean"
    )
    (total_toxic, total_clean), in_toxic, in_clean = (
        texts.agg(*count_exprs).first(),
        col("in_toxic"),
        col("in_clean"),
    )
    abusive_words = (
        texts.select("toxic", explode("words").alias("word"))
        # Exclude known insults: two labeling functions firing on the same word would count as independent evidence.
        .where(~col("word").isin(INSULTS))
        .groupBy("word")
        .agg(*count_exprs)
        .where(
            (in_toxic >= _MIN_TOXIC_TEXTS)
            & (in_clean <= _MAX_CLEAN_SHARE * total_clean)
        )
        .where(in_toxic * total_clean >= _MIN_LIFT * (in_clean + 1) * total_toxic)
    )
    slots = with_arrow_columns(
        abusive_words.select("word"),
        ["word"],
        lambda words: {"slot": word_slots(words)},
        "slot long",
    )
    return sorted(slots.select("slot").distinct().toArrow()["slot"].to_pylist())


def _build_vote_matrix(
    tokens: Tokens, labellers: Sequence[LabelingFunction]
) -> np.ndarray:
    word_shares = {
        lf.signal: tokens.share_of(lf.slots, lf.by_passage)
        for lf in labellers
        if lf.slots
    }
    signals = tokens.signals() | word_shares
    return np.stack(
        [lf.vote(signals[lf.signal], tokens.counts) for lf in labellers], axis=1
    ).astype(np.int8)


@dataclass(frozen=True)
class QualityModel:
    """The quality and abuse labeling functions, their fitted label models, and the scorer's hashed feature weights."""

    labellers: Sequence[LabelingFunction]
    label_model: LabelModel
    abuse: Sequence[LabelingFunction]
    abuse_model: LabelModel
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> dict:
        """Compute the ``with_quality`` output columns for a batch of texts."""
        tokens = Tokens(texts)
        all_labellers = [*self.labellers, *self.abuse]
        votes = _build_vote_matrix(tokens, all_labellers)
        has_text = tokens.counts > 0
        quality_votes, abuse_votes = np.hsplit(votes, [len(self.labellers)])
        scores = sigmoid(
            self.bias + tokens.mean(self.weights[tokens.feature_slots()].sum(axis=0))
        )
        return {
            "quality_score": (scores * has_text).round(6),
            "weak_label": (self.label_model.posterior(quality_votes) * has_text).round(
                6
            ),
            "abuse_score": (
                (1 - self.abuse_model.posterior(abuse_votes)) * has_text
            ).round(6),
            "objections": [
                [lf.signal for lf, vote in zip(all_labellers, row) if vote == BAD]
                for row in votes
            ],
        }


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    abusive_words: Sequence[int] = (),
    sample_rows: int = 10_000,
    sample_tokens: int = 128,
) -> QualityModel:
    """Fit a quality model from the ``text`` column and optional ``abusive_words`` from ``learn_abusive_words``.

    Labeling function accuracies are estimated from all rows: Spark counts the distinct vote patterns, of which
    there are at most ``3 ** n`` for ``n`` labeling functions. The scorer is trained on a hash-based sample of at
    most ``sample_rows`` distinct texts. Each is labelled by the votes on its full text and represented by
    ``sample_tokens`` evenly spaced tokens, since the score is a mean over tokens. With no training text, the
    scorer predicts 0.5.
    """
    texts = docs.select("text")
    abuse_labellers = build_abuse_labeling_functions(abusive_words)
    votes_df = with_arrow_columns(
        texts,
        ["text"],
        partial(_compute_votes, labellers=[*labellers, *abuse_labellers]),
        "votes array<tinyint>",
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        len(pattern_counts), len(labellers) + len(abuse_labellers)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    label_model, abuse_model = (
        LabelModel.fit(votes, counts) for votes in np.hsplit(patterns, [len(labellers)])
    )

    sampled_texts = texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11))
    sampled_texts = sampled_texts.where(
        col("draw") < 2.0**53 * sample_rows / max(counts.sum(), 1)
    )
    build_examples = partial(
        _build_training_examples,
        labellers=labellers,
        label_model=label_model,
        size=sample_tokens,
    )
    examples = (
        with_arrow_columns(
            sampled_texts, ["text"], build_examples, "good double, slots binary"
        )
        .drop("text")
        .dropna()
    )
    sample = examples.distinct().orderBy("draw").limit(sample_rows).toArrow()
    slots = np.frombuffer(b"".join(sample["slots"].to_pylist()), np.uint16).reshape(
        -1, sample_tokens, FEATURES
    )
    return QualityModel(
        labellers,
        label_model,
        abuse_labellers,
        abuse_model,
        *_fit_scorer(slots, sample["good"].to_numpy()),
    )


def _compute_votes(texts: pa.Array, labellers: Sequence[LabelingFunction]) -> dict:
    return {"votes": list(_build_vote_matrix(Tokens(texts), labellers))}


def _build_training_examples(
    texts: pa.Array,
    labellers: Sequence[LabelingFunction],
    label_model: LabelModel,
    size: int,
) -> dict:
    tokens = Tokens(texts)
    slots_per_text = np.split(
        tokens.feature_slots().T.astype(np.uint16), np.cumsum(tokens.counts)[:-1]
    )
    return {
        "good": label_model.posterior(_build_vote_matrix(tokens, labellers)),
        "slots": [
            (
                slots[np.arange(size) * len(slots) // size].tobytes()
                if len(slots)
                else None
            )
            for slots in slots_per_text
        ],
    }


def _fit_scorer(slots: np.ndarray, soft_labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimizing cross-entropy against the soft labels with mini-batch AdaGrad.

    No heuristic checks spelling, so a few examples in each batch get random spelling features and serve as
    negative samples. This trains the scorer to estimate word likelihood (noise-contrastive estimation).
    """
    weights = np.zeros(_NUM_FEATURE_SLOTS)
    grad_sq_sum = np.full(_NUM_FEATURE_SLOTS, _DAMPING)
    bias = 0.0
    rng = np.random.default_rng(0)
    for learning_rate in np.linspace(_FIRST_RATE, 0, _STEPS if len(soft_labels) else 0):
        batch_indices = rng.integers(len(soft_labels), size=_BATCH_ROWS)
        batch = slots[batch_indices]
        targets = soft_labels[batch_indices] * (np.arange(_BATCH_ROWS) >= _GARBLED_ROWS)
        noise_features = batch[:_GARBLED_ROWS, :, :SPELLING_FEATURES]
        noise_features[:] = rng.integers(_NUM_FEATURE_SLOTS, size=noise_features.shape)
        errors = (
            targets - sigmoid(bias + weights[batch].sum(axis=2).mean(axis=1))
        ) / _BATCH_ROWS
        gradients = np.bincount(
            batch.ravel(),
            np.repeat(errors / slots.shape[1], slots[0].size),
            _NUM_FEATURE_SLOTS,
        )
        grad_sq_sum += gradients**2
        weights += learning_rate * gradients / np.sqrt(grad_sq_sum)
        bias += learning_rate * errors.sum()
    return weights, bias


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``quality_score``, ``weak_label``, ``abuse_score`` and ``objections`` columns.

    ``quality_score`` (from the scorer) and ``weak_label`` (from the label model) are probabilities that the text is
    well formed, and ``abuse_score`` is the probability that it is abusive. ``objections`` lists the labeling
    functions that voted bad. Rows are scored independently on their full ``text``, so duplicate rows get identical
    results. Null or blank text scores 0 with no objections. Empty input gives empty output, and existing columns
    with the output names are overwritten.
    """
    output_schema = "quality_score double, weak_label double, abuse_score double, objections array<string>"
    return with_arrow_columns(docs, ["text"], model.judge, output_schema)
