"""Deduplicate passages across and within documents using sliding windows of sentences.

Only a 64-bit hash and a document ID are shuffled per span. Two distinct spans therefore collide with a
probability of about 2 ** -64, which affects about one span in forty million in a corpus of a trillion spans.
"""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from riskloom.llm.arrays import as_binary, lengths_to_offsets, offsets_to_segment_ids
from riskloom.llm.frames import attach, unique_column_name, with_arrow_columns
from riskloom.session import checkpoint_to_parquet

# A sentence ends at a line break, at whitespace after . ! ? and any closing quotes, or at a full-width terminator.
_SENTENCE_PATTERN = re.compile(
    r"""(?=[\s\S]) \s*+
        (?: [^.!?\n。！？]++ | [.!?]++ (?! ["')\]»”’]*+ \s ) )*+
        (?: [.!?。！？]++ ["')\]»”’」]*+ )? \s*+""",
    re.VERBOSE,
)
# Letters of scripts written without spaces. Each starts a new word, which includes any trailing marks and punctuation.
_UNSPACED_SCRIPT_RANGES = (
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Han
    "\u3041-\u3096\u30a1-\u30fa\uff66-\uff9d\u3105-\u312f\ua000-\ua48c"  # Kana, Bopomofo, Yi
    "\u0e01-\u0e2e\u0e81-\u0eae\u0f40-\u0f6c\u1000-\u102a\u1780-\u17b3"  # Thai, Lao, Tibetan, Myanmar, Khmer
)
_UNSPACED_LETTER_PATTERN = re.compile(f"[{_UNSPACED_SCRIPT_RANGES}]")
_WORD_PATTERN = re.compile(rf"\S[^\s{_UNSPACED_SCRIPT_RANGES}]*+")
_SPACED_WORD_PATTERN = re.compile(rf"\s*+{_WORD_PATTERN.pattern}\s*+")
_HASH_BASE = 0x9E3779B97F4A7C15
_OUTPUT_SCHEMA = "text string, n_sentences long, n_removed long, removed array<struct<start: long, end: long>>"


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that joining them reproduces the input."""
    return _SENTENCE_PATTERN.findall(text)


def _words(sentence: str) -> list[str]:
    """Tokenize a sentence into lowercase words, using ``split`` as a fast path for whitespace-delimited scripts."""
    lowered = sentence.lower()
    return (
        lowered.split()
        if lowered.isascii() or not _UNSPACED_LETTER_PATTERN.search(lowered)
        else _WORD_PATTERN.findall(lowered)
    )


@dataclass(frozen=True)
class _Spans:
    """Sorted half-open word ranges and their hashes."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray

    def repeated(self, seen_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the spans already seen in an earlier document or earlier in this one."""
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[np.unique(self.hashes, return_index=True)[1]] = False
        return (
            is_duplicate | np.isin(self.hashes, seen_hashes)
            if len(seen_hashes)
            else is_duplicate
        )

    def cover(self, span_mask: np.ndarray, num_words: int) -> np.ndarray:
        """Return a mask of the words covered by any selected span."""
        start_counts, stop_counts = (
            np.bincount(bounds[span_mask], minlength=num_words + 1)
            for bounds in (self.starts, self.stops)
        )
        return np.cumsum(start_counts - stop_counts)[:-1] > 0


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a run of consecutive sentences as a duplicate.

    A run needs at least ``sentences`` sentences and ``min_words`` words, so short phrases that recur by chance
    are kept. A run of ``long_words`` words qualifies regardless of sentence count. Matching ignores case and
    whitespace. In scripts without spaces, such as Chinese or Japanese, each letter counts as a word.

    A passage pasted mid-sentence, or one without punctuation, may contain no qualifying run. Every window of
    ``sure_words`` words without one falls back to a *bridge*: a span of ``bridge_words`` words that ignores
    sentence boundaries. This guarantees that no exact duplicate of ``sure_words`` words is left intact.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    bridge_words: int = 40
    sure_words: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.bridge_words <= self.sure_words:
            raise ValueError("bridge_words must be between 1 and sure_words")

    def _spans(self, texts: list[list[str]]) -> tuple[np.ndarray, _Spans, _Spans]:
        """Return the sentence word offsets (ending with the total word count), sentence runs and bridges.

        Each text is a list of sentences. Offsets are global to the batch, but spans never cross text boundaries.
        """
        sentence_digests = [
            b"".join(map(xxhash.xxh3_64_digest, _words(sentence)))
            for sentence in chain.from_iterable(texts)
        ]
        word_offsets = lengths_to_offsets(
            [len(digest) // 8 for digest in sentence_digests]
        )
        text_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(text) for text in texts])
        )
        runs = self._runs(
            np.fromiter(map(xxhash.xxh3_64_intdigest, sentence_digests), np.uint64),
            word_offsets,
            text_ids,
        )
        word_hashes = np.frombuffer(b"".join(sentence_digests), ">u8").astype(np.uint64)
        return (
            word_offsets,
            runs,
            self._bridges(
                word_hashes, runs, np.repeat(text_ids, np.diff(word_offsets))
            ),
        )

    def _runs(
        self,
        sentence_hashes: np.ndarray,
        word_offsets: np.ndarray,
        text_ids: np.ndarray,
    ) -> _Spans:
        """Return the shortest qualifying runs that start or end at each sentence.

        Any longer run is covered by the runs it contains, so a duplicate passage is detected up to both boundaries.
        """
        boundaries = np.arange(len(word_offsets))
        thresholds = np.array([[self.min_words], [self.long_words]])
        min_words_bounds, long_words_bounds = np.searchsorted(
            word_offsets, word_offsets + thresholds
        )
        stops = np.minimum(
            np.maximum(boundaries + self.sentences, min_words_bounds), long_words_bounds
        )
        min_words_bounds, long_words_bounds = (
            np.searchsorted(word_offsets, word_offsets - thresholds, "right") - 1
        )
        starts = np.maximum(
            np.minimum(boundaries - self.sentences, min_words_bounds), long_words_bounds
        )

        forward_keys = (boundaries * len(boundaries) + stops)[stops < len(boundaries)]
        backward_keys = (starts * len(boundaries) + boundaries)[starts >= 0]
        run_keys = np.sort(np.concatenate([forward_keys, backward_keys]))
        starts, stops = np.divmod(
            run_keys[np.diff(run_keys, prepend=-1) > 0], len(boundaries)
        )
        in_same_text = text_ids[starts] == text_ids[stops - 1]
        starts = starts[in_same_text]
        stops = stops[in_same_text]
        return _Spans(
            word_offsets[starts],
            word_offsets[stops],
            _range_hashes(sentence_hashes, starts, stops),
        )

    def _bridges(
        self, word_hashes: np.ndarray, runs: _Spans, text_ids: np.ndarray
    ) -> _Spans:
        """Select a bridge span for each window of ``sure_words`` words that does not strictly contain a run.

        As in winnowing, the bridge starts at the minimum-hash word among the positions where it fits. Identical
        windows therefore select the same bridge, and adjacent windows usually share one.
        """
        window_starts = np.arange(len(word_hashes) - self.sure_words + 1)
        next_run_stops = np.append(runs.stops, len(word_hashes))[
            np.searchsorted(runs.starts, window_starts, "right")
        ]
        starts = window_starts[next_run_stops >= window_starts + self.sure_words]
        starts = starts[text_ids[starts] == text_ids[starts + self.sure_words - 1]]
        if len(starts):
            candidate_hashes = sliding_window_view(
                (word_hashes >> 48).astype(np.uint16),
                self.sure_words - self.bridge_words + 1,
            )
            starts = starts + candidate_hashes[starts].argmin(axis=1)
            starts = starts[np.diff(starts, prepend=-1) > 0]
        return _Spans(
            starts,
            starts + self.bridge_words,
            _range_hashes(word_hashes, starts, starts + self.bridge_words),
        )

    def distinct_spans(self, texts: pa.Array) -> dict:
        """Return each text's distinct span hashes and whether any span occurs more than once in it."""
        sentences_by_text = [split_sentences(text) for text in _decode_texts(texts)]
        word_offsets, runs, bridges = self._spans(sentences_by_text)
        text_starts = word_offsets[
            lengths_to_offsets([len(sentences) for sentences in sentences_by_text])
        ]
        text_ids = (
            np.searchsorted(
                text_starts, np.concatenate([runs.starts, bridges.starts]), "right"
            )
            - 1
        )
        hashes = np.concatenate([runs.hashes, bridges.hashes])
        order = np.lexsort((hashes, text_ids))
        text_ids, hashes = text_ids[order], hashes[order]
        is_first = (np.diff(text_ids, prepend=-1) != 0) | (
            np.diff(hashes, prepend=0) != 0
        )
        offsets = pa.array(
            np.searchsorted(text_ids[is_first], np.arange(len(texts) + 1)), pa.int32()
        )
        return {
            "spans": pa.ListArray.from_arrays(offsets, hashes[is_first]),
            "repeats_itself": np.bincount(text_ids[~is_first], minlength=len(texts))
            > 0,
        }

    def cut(self, texts: pa.Array, seen_hashes: pa.ListArray) -> dict:
        """Remove text covered by spans already seen in an earlier document or earlier in the same one.

        A null ``seen_hashes`` entry means the text has no duplicates, so it is not rehashed.
        """
        results = [
            self._cut(text, hashes)
            for text, hashes in zip(_decode_texts(texts), seen_hashes)
        ]
        deduped_texts, sentence_counts, removed_counts, removed_ranges = zip(*results)
        deduped_texts = pa.array(
            deduped_texts,
            pa.string(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        )
        return {
            "text": deduped_texts,
            "n_sentences": sentence_counts,
            "n_removed": removed_counts,
            "removed": removed_ranges,
        }

    def _cut(
        self, text: str, seen_hashes: pa.ListScalar
    ) -> tuple[str, int, int, list[tuple[int, int]]]:
        sentences = split_sentences(text)
        if not seen_hashes.is_valid:
            return text, len(sentences), 0, []
        word_offsets, runs, bridges = self._spans([sentences])
        seen = seen_hashes.values.to_numpy()
        is_duplicate_run = runs.repeated(seen)
        is_duplicate_bridge = bridges.repeated(seen)
        if not (is_duplicate_run.any() or is_duplicate_bridge.any()):
            return text, len(sentences), 0, []

        removal_mask = runs.cover(is_duplicate_run, word_offsets[-1])
        # Skip bridges that overlap removed sentences, since they would only truncate the adjacent ones.
        cumulative_removed = lengths_to_offsets(removal_mask)
        is_duplicate_bridge &= (
            cumulative_removed[bridges.starts] == cumulative_removed[bridges.stops]
        )
        if is_duplicate_bridge.any():
            removal_mask |= bridges.cover(is_duplicate_bridge, word_offsets[-1])
            removed_ranges = _selected_char_ranges(
                [
                    word
                    for sentence in sentences
                    for word in _SPACED_WORD_PATTERN.findall(sentence)
                ],
                removal_mask,
            )
        else:
            removed_ranges = _selected_char_ranges(
                sentences, removal_mask[word_offsets[:-1]]
            )
        is_sentence_affected = np.logical_or.reduceat(removal_mask, word_offsets[:-1])
        return (
            _remove_ranges(text, removed_ranges),
            len(sentences),
            int(is_sentence_affected.sum()),
            removed_ranges,
        )


def _range_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each half-open range of 64-bit values using prefix sums."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), pow(_HASH_BASE, exponent, 1 << 64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.insert(np.cumsum(values * powers), 0, 0)
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _selected_char_ranges(
    segments: list[str], mask: np.ndarray
) -> list[tuple[int, int]]:
    """Convert a mask over consecutive text segments to half-open code point ranges."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    char_offsets = lengths_to_offsets([len(segment) for segment in segments])[
        transitions
    ].tolist()
    return list(zip(char_offsets[::2], char_offsets[1::2]))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_binary(texts).to_pylist()]


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove the given ranges from the text, preserving the line break where a range ended a line."""
    parts, position = [], 0
    for start, end in ranges:
        part = text[position:start]
        needs_newline = (
            "\n" in text[start:end] and part and "\n" not in part[len(part.rstrip()) :]
        )
        parts.append(part.rstrip() + "\n" if needs_newline else part)
        position = end
    return (
        "".join(parts) + text[position:]
        if position < len(text)
        else "".join(parts).rstrip()
    )


def remove_repeated_spans(docs_df: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping only the first occurrence of each.

    Occurrences are ordered by ``doc_id``, then by position in the text. Also adds ``n_sentences``, ``n_removed``
    (sentences fully or partly removed) and ``removed`` (half-open code point ranges in the original text).

    Null, empty and duplicate-free texts are returned unchanged; a fully duplicated text becomes empty. Rows that
    share an ID count as one document and are not deduplicated against each other, so duplicate rows get identical
    results. Non-integer IDs sort after all others, ordered by hash, as do null IDs, which use a hash of the text.
    Texts are never truncated, empty input gives empty output, and existing columns with the same names as the
    output columns are overwritten.
    """
    fallback_key = shiftrightunsigned(
        xxhash64(coalesce(col("doc_id").cast("string"), "text")), 2
    ) + (1 << 62)
    doc_key = coalesce(col("doc_id").try_cast("long"), fallback_key)
    keyed_df = docs_df.select(doc_key.alias("document"), "text")
    hashed_df = with_arrow_columns(
        keyed_df,
        ["text"],
        rule.distinct_spans,
        "spans array<long>, repeats_itself boolean",
    )
    hashed_df = checkpoint_to_parquet(hashed_df.drop("text"), "spans")
    spans_df = hashed_df.select("document", explode("spans").alias("span"))

    first_seen_df = spans_df.groupBy("span").agg(
        F.min("document").alias("first"), count("*").alias("documents")
    )
    shared_spans_df = first_seen_df.where(col("documents") > 1).drop("documents")
    seen_col = unique_column_name(docs_df, "_seen_before")
    # Each collected set is bounded by the document's own span count, and is empty if all its duplicates are internal.
    duplicates_df = (
        attach(spans_df, col("span"), shared_spans_df, "span", "inner")
        .where(col("document") != col("first"))
        .unionByName(
            hashed_df.where("repeats_itself").select("document"),
            allowMissingColumns=True,
        )
        .groupBy("document")
        .agg(collect_set("span").alias(seen_col))
    )
    return with_arrow_columns(
        attach(docs_df, doc_key, duplicates_df, "document"),
        ["text", seen_col],
        rule.cut,
        _OUTPUT_SCHEMA,
    ).drop(seen_col)
