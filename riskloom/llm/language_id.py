"""Word-level language identification, with support for code-switched text.

A linear-chain conditional random field (CRF) labels the words of each full text using forward-backward. A word
is a lowercased run of letters and combining marks. Its features are its prefixes, suffixes, character n-grams
and lexicon membership. Documents have only one label each, so the CRF learns its transitions from synthetic
sequences built by concatenating word runs from documents with different labels.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from riskloom.llm.arrays import (
    Words,
    as_binary,
    bounded_slices,
    expand_ranges,
    flatten_to_bytes,
    hash_slots,
    build_struct_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskloom.llm.crf import ChainCrf, SparseFeatures
from riskloom.llm.frames import SLICE_SIZE, with_arrow_columns
from riskloom.operators.versions import first_rows
from riskloom.session import checkpoint_to_parquet

UNDETERMINED = "und"

_HASH_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_MEAN_RUN = 24
_MEAN_SEQUENCE = 48
_BATCH_WORDS = 6000
_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _tokenize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words, encoded as code points, and the code point offset of each text."""
    decoded = [
        text.decode(errors="replace") + " " for text in as_binary(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    occurrences = np.bincount(code_points, minlength=1)
    lowercase_map = np.zeros(len(occurrences), np.uint32)
    is_mark = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        category = unicodedata.category(chr(code_point))[0]
        lowercase_map[code_point], is_mark[code_point] = (
            ord(chr(code_point).lower()[0]) * (category in "LM"),
            category == "M",
        )
    letters = lowercase_map[code_points]
    if is_mark.any():
        base_indices = np.maximum.accumulate(
            np.where(is_mark[code_points], -1, np.arange(len(code_points)))
        )
        letters *= letters[base_indices] != 0
    text_offsets = lengths_to_offsets([len(text) for text in decoded])
    return Words.split(letters, text_offsets), text_offsets


@dataclass(frozen=True)
class Lexicon:
    """Common words of all languages; ``listed[word, language]`` is true if the word is common in that language."""

    words: pa.Array
    listed: np.ndarray

    @property
    def slots(self) -> int:
        """Total feature count: the hashed features, then one per language lexicon and one per common word."""
        return (1 << _HASH_BITS) + sum(self.listed.shape)

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        """Extract the affix, n-gram and lexicon features of each word."""
        data, offsets = flatten_to_bytes(vocabulary)
        letters = data.view(np.uint32).astype(np.uint64)
        offsets = offsets // 4
        word_ids = offsets_to_segment_ids(offsets)
        prefix_lengths = np.arange(1, len(letters) + 1) - offsets[word_ids]
        is_last = prefix_lengths == np.diff(offsets)[word_ids]

        lexicon_ids = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        common_word_ids = np.flatnonzero(lexicon_ids >= 0)
        common_indices, language_ids = np.nonzero(
            self.listed[lexicon_ids[common_word_ids]]
        )
        items = [common_word_ids[common_indices], common_word_ids]
        slots = [
            (1 << _HASH_BITS) + language_ids,
            (1 << _HASH_BITS) + self.listed.shape[1] + lexicon_ids[common_word_ids],
        ]
        ngram_hashes = np.zeros_like(letters)
        for size in range(1, _LONGEST_AFFIX + 1):
            ngram_hashes = np.roll(ngram_hashes, 1) * np.uint64(1_000_003) + letters
            within_word = prefix_lengths >= size
            for feature_type, mask in enumerate(
                [
                    prefix_lengths == size,
                    within_word & is_last,
                    within_word & (size <= _LONGEST_GRAM),
                ]
            ):
                items.append(word_ids[mask])
                slots.append(hash_slots(ngram_hashes[mask], feature_type, _HASH_BITS))
        return SparseFeatures(
            np.concatenate(items), np.concatenate(slots), len(vocabulary)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Model size depends on the number of languages, not on the corpus size."""

    languages: list[str]
    lexicon: Lexicon
    field: ChainCrf

    def predict(self, texts: pa.Array) -> dict:
        """Compute the ``with_language`` output columns for a batch of texts."""
        words, text_offsets = _tokenize_words(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        potentials = self.field.potentials(
            self.lexicon.features(words.vocabulary)
        ).take(words.codes, axis=0)
        marginals = self.field.marginals(potentials, words.offsets)
        text_ids = offsets_to_segment_ids(words.offsets)
        word_counts = np.diff(words.offsets)
        scores = np.stack(
            [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
        ) / np.maximum(word_counts, 1)
        scores = scores.round(6)
        label_names = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=1)
        first_words = np.flatnonzero(
            np.diff(text_ids * len(label_names) + labels, prepend=-1)
        )
        last_words = np.append(first_words, len(labels))[1:] - 1
        word_lengths = pc.binary_length(words.vocabulary).to_numpy() // 4
        spans = {
            "start": words.starts[first_words] - text_offsets[text_ids[first_words]],
            "end": words.starts[last_words]
            + word_lengths[words.codes[last_words]]
            - text_offsets[text_ids[first_words]],
            "lang": label_names.take(labels[first_words]),
        }
        return {
            "lang_pred": label_names.take(
                np.where(word_counts > 0, scores.argmax(axis=0), len(self.languages))
            ),
            "score": scores.max(axis=0),
            "spans": build_struct_lists(
                np.searchsorted(first_words, words.offsets), spans
            ),
        }


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 4000,
    excerpt_chars: int = 400,
    min_word_frequency: float = 2e-4,
    epochs: int = 2,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of the rows that have a language and at least one word.

    A language's lexicon contains the words whose relative frequency in it is at least ``min_word_frequency``, so
    it has at most ``1 / min_word_frequency`` entries. The weights are fitted on a bounded sample: ``sample_rows``
    distinct excerpts of ``excerpt_chars`` characters, split evenly across languages. Rows and excerpt offsets are
    selected by a hash of the text, so the model does not depend on ids, row order or partitioning. If there are
    no usable rows, the model has no languages and always predicts ``und``.
    """
    labelled_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    word_counts = labelled_df.mapInArrow(
        _count_words, "lang string, word binary, occurrences long"
    )
    word_counts = checkpoint_to_parquet(
        word_counts.groupBy("lang", "word").agg(
            F.sum("occurrences").alias("occurrences")
        ),
        "words",
    )
    totals = dict(word_counts.groupBy("lang").sum("occurrences").collect())
    languages = sorted(totals)
    if not languages:
        lexicon = Lexicon(pa.array([], pa.large_binary()), np.zeros((0, 1), bool))
        return LanguageModel([], lexicon, ChainCrf.fit([], 1, lexicon.slots))

    common_words = (
        word_counts.where(
            col("occurrences") >= min_word_frequency * _lookup_by_language(totals)
        )
        .toArrow()
        .sort_by("word")
    )
    encoded = (
        common_words["word"]
        .combine_chunks()
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    membership = np.zeros((len(encoded.dictionary), len(languages)), bool)
    membership[
        encoded.indices.to_numpy(),
        pc.index_in(common_words["lang"], pa.array(languages)).to_numpy(),
    ] = True
    lexicon = Lexicon(encoded.dictionary, membership)

    sample = _sample_excerpts(
        labelled_df.where(col("lang").isin(languages)),
        -(-sample_rows // len(languages)),
        excerpt_chars,
    )
    words, _ = _tokenize_words(sample["excerpt"].combine_chunks())
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[
        offsets_to_segment_ids(words.offsets)
    ]
    batches = _code_switched_batches(
        words, labels, lexicon.features(words.vocabulary), epochs
    )
    return LanguageModel(
        languages, lexicon, ChainCrf.fit(batches, len(languages), lexicon.slots)
    )


def _lookup_by_language(values: dict[str, int]) -> Column:
    return create_map(*(lit(part) for entry in values.items() for part in entry))[
        col("lang")
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), SLICE_SIZE
            ):
                words, _ = _tokenize_words(texts[text_slice])
                columns = {
                    "word": words.vocabulary.cast(pa.binary()),
                    "occurrences": np.bincount(words.codes),
                }
                yield pa.record_batch(
                    {"lang": pa.repeat(language, len(words.vocabulary)), **columns}
                )


def _sample_excerpts(
    labelled_df: DataFrame, rows_per_language: int, excerpt_chars: int
) -> pa.Table:
    """Sample excerpts from each language's lowest-hash texts. A hash threshold prefilters rows before the shuffle."""
    text_count = _lookup_by_language(
        dict(labelled_df.groupBy("lang").agg(approx_count_distinct("text")).collect())
    )
    text_hash = col("draw")
    start = 1 + pmod(
        text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))
    ).cast("int")
    candidates = (
        labelled_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11))
        .where(text_hash < 2.0**53 * 4 * rows_per_language / text_count)
        .select(
            "lang", "draw", substring("text", start, excerpt_chars).alias("excerpt")
        )
        .distinct()
    )
    sampled = first_rows(
        candidates, ["lang"], [text_hash.asc()], rows_per_language, "place"
    )
    return sampled.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _code_switched_batches(
    words: Words, labels: np.ndarray, features: SparseFeatures, epochs: int
) -> Iterator[tuple]:
    """Split the excerpts into word runs, shuffle the runs, and re-split at new boundaries into training sequences."""
    rng = np.random.default_rng(0)
    slots = features.slots[np.argsort(features.items, kind="stable")]
    slot_offsets = lengths_to_offsets(
        np.bincount(features.items, minlength=features.count)
    )

    def sample_boundaries(
        count: int, mean_gap: int, fixed_boundaries: np.ndarray
    ) -> np.ndarray:
        return np.union1d(
            np.flatnonzero(rng.random(count) < 1 / mean_gap), fixed_boundaries
        )

    # Run extra epochs on small samples so that they still get enough weight updates.
    for _ in range(max(epochs, 30 // (1 + len(labels) // _BATCH_WORDS))):
        run_offsets = sample_boundaries(len(labels), _MEAN_RUN, words.offsets)
        order = rng.permutation(len(run_offsets) - 1)
        _, shuffled_indices = expand_ranges(run_offsets[order], run_offsets[order + 1])
        for start in range(0, len(shuffled_indices), _BATCH_WORDS):
            batch_indices = shuffled_indices[start : start + _BATCH_WORDS]
            items, slot_indices = expand_ranges(
                slot_offsets[words.codes[batch_indices]],
                slot_offsets[words.codes[batch_indices] + 1],
            )
            sequence_offsets = sample_boundaries(
                len(batch_indices), _MEAN_SEQUENCE, np.array([0, len(batch_indices)])
            )
            yield SparseFeatures(
                items, slots[slot_indices], len(batch_indices)
            ), labels[batch_indices], sequence_offsets


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, classifying each row independently from its full ``text``.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that fraction;
    ties are broken alphabetically. ``spans`` lists the runs of words that have the same most probable language,
    as half-open code point ranges. Null text or text with no letters gets ``und``, a score of 0 and no spans.
    Each text is processed as one sequence regardless of length, duplicate rows get identical results, and empty
    input gives empty output. Existing columns with the same names are overwritten.
    """
    return with_arrow_columns(
        docs,
        ["text"],
        model.predict,
        _OUTPUT_SCHEMA,
        4 * SLICE_SIZE // max(len(model.languages), 4),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all trained) with at least ``min_score``."""
    predictions = with_language(docs.select(struct("*").alias("row"), "text"), model)
    is_target_language = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.where(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )
