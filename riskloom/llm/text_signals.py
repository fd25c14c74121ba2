"""Compute quality signals for heuristic voting and hashed features for a scoring model from batches of text."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace

from riskloom.llm.arrays import (
    Words,
    flatten_to_bytes,
    hash_slots,
    offsets_to_segment_ids,
)
from riskloom.llm.frames import ascii_lower

FEATURE_BITS = 16
# Number of features per token, and how many of the leading ones are spelling features.
FEATURES, SPELLING_FEATURES = 5, 3
# Word sets are stored as hash slots of this many bits, which bounds their size without dropping any word.
WORD_BITS = 24
# Abuse is measured over a sliding window of this many tokens (about a page), so a long text cannot dilute it.
PASSAGE_TOKENS = 500

# Lexicon of personal insults.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag shit slut stupid trash vermin whore worthless""".split()

_LOWER, _UPPER, _NON_ASCII, _DIGIT, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _NON_ASCII
_ASCII_CHAR_CLASSES = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
    ".?": _STOP,
    "!": _EXCLAMATION,
    ",;:'\"()-": _PUNCTUATION,
}
_CHAR_CLASSES = np.array(
    [
        next(
            (
                char_class
                for chars, char_class in _ASCII_CHAR_CLASSES.items()
                if chr(b) in chars
            ),
            _SYMBOL,
        )
        for b in range(128)
    ]
    + [_NON_ASCII] * 128,
    np.uint8,
)
_NORMALIZED_BYTES = np.array(
    [
        bytes([b]).lower()[0] * bool(_CHAR_CLASSES[b] & (_LETTER | _DIGIT))
        for b in range(256)
    ],
    np.uint64,
)
_POSITION_MULTIPLIERS = np.random.default_rng(0).integers(0, 2**63, 64, np.uint64)


def normalize_words(text: Column) -> Column:
    """Tokenize text for lexicon matching, lowercasing ASCII letters and stripping ASCII punctuation and symbols."""
    return regexp_extract_all(
        regexp_replace(ascii_lower(text), r"[\p{Punct}\x7F]", ""), lit(r"[^\x00- ]+"), 0
    )


def _extract_token_features(vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each token's character classes, repeated punctuation flag, shape, and normalized word and affix hashes."""
    data, offsets = flatten_to_bytes(vocabulary)
    starts = offsets[:-1]
    token_ids = offsets_to_segment_ids(offsets)
    char_classes = _CHAR_CLASSES[data]
    normalized = _NORMALIZED_BYTES[data]
    is_repeated_punct = (data == np.roll(data, 1)) & (normalized == 0)
    is_repeated_punct[starts] = False
    class_masks = np.bitwise_or.reduceat(char_classes, starts)
    has_punct_run = np.logical_or.reduceat(is_repeated_punct, starts)
    shapes = (
        np.stack(
            [
                class_masks,
                char_classes[starts],
                char_classes[offsets[1:] - 1],
                has_punct_run,
            ],
            axis=1,
        )
        .view(np.uint32)
        .ravel()
    )
    alnum_offsets = np.cumsum(normalized > 0) - (normalized > 0)
    pos_from_start = alnum_offsets - alnum_offsets[starts][token_ids]
    pos_from_end = np.maximum(
        np.add.reduceat(normalized > 0, starts, dtype=int)[token_ids]
        - pos_from_start
        - 1,
        0,
    )

    def hash_tokens(chars: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            chars * _POSITION_MULTIPLIERS[positions % len(_POSITION_MULTIPLIERS)],
            starts,
        )

    affix_hashes = [
        hash_tokens(normalized * (positions < 3), positions)
        for positions in (pos_from_start, pos_from_end)
    ]
    return (
        class_masks,
        has_punct_run,
        shapes.astype(np.uint64),
        hash_tokens(normalized, pos_from_start),
        *affix_hashes,
    )


def word_slots(words: Sequence[str] | pa.Array) -> np.ndarray:
    """Return the hash slot that represents each word in a word set."""
    return hash_slots(_extract_token_features(pa.array(words))[3], 0, WORD_BITS)


class Tokens:
    """Whitespace-delimited tokens for a batch of texts. Non-ASCII characters are treated as caseless letters."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        words = Words.split(data * (data > ord(" ")), offsets)
        self.counts = np.diff(words.offsets)
        self.owners = offsets_to_segment_ids(words.offsets)
        self._codes = words.codes
        self._present, self._has_run, self._shapes, self._words, *self._ends = (
            _extract_token_features(words.vocabulary)
        )
        self._follows = np.diff(self.owners, prepend=-1) == 0
        self._echoes = self._follows & (self._codes == np.roll(self._codes, 1))

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-token values within each text, returning 0 for texts with no tokens."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Return per-text signals. All are token fractions except ``variety``, the log type-token ratio."""
        class_masks = self._present
        is_all_caps = class_masks & (_LOWER | _UPPER) == _UPPER
        has_symbol = class_masks & _SYMBOL > 0
        has_letter = class_masks & _LETTER > 0
        token_flags = {
            "symbols": has_symbol,
            "letterless": ~has_letter,
            "capitals": is_all_caps,
            "mark_runs": self._has_run,
            "irregular": has_symbol | ~has_letter | is_all_caps | self._has_run,
        }
        text_token_keys = np.sort(self.owners << 32 | self._codes)
        term_freqs = np.diff(
            np.flatnonzero(np.diff(text_token_keys, prepend=-1, append=-1))
        )
        distinct_counts = self.counts * self.mean(np.repeat(1 / term_freqs, term_freqs))
        return {
            **{
                name: self.mean(flags[self._codes])
                for name, flags in token_flags.items()
            },
            "echoes": self.mean(self._echoes),
            "used_once": self.mean(np.repeat(term_freqs == 1, term_freqs)),
            "variety": np.log1p(distinct_counts) / np.log1p(np.maximum(self.counts, 1)),
        }

    def share_of(self, slots: Sequence[int], by_passage: bool) -> np.ndarray:
        """Return the fraction of tokens in a word set for each text, or for its densest passage if ``by_passage``.

        A text or passage must match at least two distinct words, since any single word can have benign uses.
        """
        positions = np.flatnonzero(
            np.isin(hash_slots(self._words, 0, WORD_BITS), slots)[self._codes]
        )
        text_ids = self.owners[positions]
        matched_hashes = self._words[self._codes[positions]]
        starts = np.arange(len(positions))
        run_ids = np.cumsum(matched_hashes != np.roll(matched_hashes, 1))
        text_stops = np.searchsorted(text_ids, text_ids, "right")
        fractions = np.zeros(len(self.counts))
        text_lengths = self.counts[text_ids]
        for window_sizes in (
            (text_lengths, np.minimum(text_lengths, PASSAGE_TOKENS))
            if by_passage
            else (text_lengths,)
        ):
            stops = np.minimum(
                np.searchsorted(positions, positions + window_sizes), text_stops
            )
            np.maximum.at(
                fractions,
                text_ids,
                (run_ids[stops - 1] > run_ids) * (stops - starts) / window_sizes,
            )
        return fractions

    def feature_slots(self) -> np.ndarray:
        """Return hash slots for all tokens, one row per feature: normalized word, prefix, suffix, shape, shape bigram."""
        shape_slots = hash_slots(self._shapes, 1, FEATURE_BITS)[self._codes]
        shape_bigrams = (
            np.roll(shape_slots, 1) * self._follows << FEATURE_BITS | shape_slots
        ) << 1 | self._echoes
        feature_families = zip((self._words, *self._ends), (0, 3, 4))
        spelling_slots = [
            hash_slots(hashes, family, FEATURE_BITS)[self._codes]
            for hashes, family in feature_families
        ]
        return np.stack(
            [*spelling_slots, shape_slots, hash_slots(shape_bigrams, 2, FEATURE_BITS)]
        )
