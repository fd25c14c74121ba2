"""Exact counts of all frequent phrases, using prefix-free parsing (Boucher et al., 2019).

A trigger is a window of words whose hash meets a condition. A chunk runs from one trigger to the end of the next, so
adjacent chunks overlap by one window and every phrase is fully contained in a chunk. Boundaries are content-defined,
so a repeated passage produces the same chunks wherever it occurs. Chunks are deduplicated into a dictionary with their
occurrence counts. Phrases are counted once per distinct chunk, weighted by that count; a phrase that starts in an
overlap is attributed to the later chunk.

ASCII letters are lowercased. Punctuation and line breaks delimit segments, and no phrase or chunk crosses a delimiter.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count

from riskloom.llm.arrays import (
    Words,
    as_binary,
    binary_array,
    expand_ranges,
    flatten_to_bytes,
    xxhash64_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hashes,
)
from riskloom.session import checkpoint_to_parquet

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
TRIGGER_PERIOD = 16
SIEVE_BYTES = 64 << 20

_SLICE_BYTES = 4 << 20
_SPACE = ord(" ")
_NORMALIZED_BYTES = np.frombuffer(
    bytes(_SPACE if b in SEGMENT_DELIMITERS + b"\t" else b for b in range(256)).lower(),
    np.uint8,
)
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), [*SEGMENT_DELIMITERS])

# Target number of words per hash-counting bucket, and bits per frequent hash in the sieve (a single-hash Bloom filter).
_WORDS_PER_BUCKET = 4 << 20
_BITS_PER_HASH = 16


def _join_word_ranges(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Join the words in each range with spaces."""
    tokens = words.vocabulary.cast(pa.binary()).take(
        words.codes[expand_ranges(starts, stops)[1]]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(stops - starts), pa.int32()), tokens
        ),
        b" ",
    )


def _extend_ngram_hashes(
    hashes: np.ndarray, word_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Extend the hash of the ``length``-word n-gram at each position by one word."""
    return mix_hashes(hashes + np.roll(word_hashes, -length))


def _split_into_chunks(
    window: int, period: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        data, doc_offsets = flatten_to_bytes(docs["text"].combine_chunks())
        words = Words.split(
            _NORMALIZED_BYTES[data],
            np.sort(
                np.append(doc_offsets, np.flatnonzero(_IS_SEGMENT_DELIMITER[data]))
            ),
            _SPACE,
        )
        positions = np.arange(len(words.codes))
        segment_ids = offsets_to_segment_ids(words.offsets)
        word_hashes = xxhash64_array(words.vocabulary)[words.codes]
        hashes = np.uint64(0)
        for length in range(window):
            hashes = _extend_ngram_hashes(hashes, word_hashes, length)

        is_trigger = (hashes % np.uint64(period) == 0) & (
            positions + window < words.offsets[segment_ids + 1]
        )
        starts = np.flatnonzero(is_trigger | (positions == words.offsets[segment_ids]))
        owned_counts = np.diff(starts, append=len(positions))
        stops = np.minimum(
            starts + owned_counts + window, words.offsets[segment_ids[starts] + 1]
        )
        langs = (
            docs["lang"]
            .combine_chunks()
            .take(np.searchsorted(doc_offsets, words.starts[starts], "right") - 1)
        )
        yield pa.record_batch(
            {
                "lang": langs,
                "chunk": _join_word_ranges(words, starts, stops),
                "owned": owned_counts.astype(np.int32),
            }
        )


class _ChunkBatch:
    """A batch of chunk dictionary rows, expanded into per-word arrays."""

    def __init__(self, rows: pa.Table):
        self.words = Words.split(
            *flatten_to_bytes(rows["chunk"].combine_chunks()), _SPACE
        )
        self.langs = rows["lang"].combine_chunks().dictionary_encode()
        chunk_ids = offsets_to_segment_ids(self.words.offsets)
        positions = np.arange(len(self.words.codes))
        self.lang_codes = self.langs.indices.to_numpy()[chunk_ids]
        self.weights = rows["uses"].to_numpy()[chunk_ids]
        self.is_owned = (
            positions < (self.words.offsets[:-1] + rows["owned"].to_numpy())[chunk_ids]
        )
        self.has_next = positions + 1 < self.words.offsets[chunk_ids + 1]
        word_hashes = xxhash64_array(self.words.vocabulary)[self.words.codes]
        self.singles = _extend_ngram_hashes(
            xxhash64_array(as_binary(self.langs.dictionary))[self.lang_codes],
            word_hashes,
            0,
        )
        self.pairs = _extend_ngram_hashes(self.singles, word_hashes, 1)


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total weight of each."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(
        weights[order].astype(np.int64), group_starts
    )


def _count_hashes(
    buckets: int, min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per bucket, the low 32 bits of the unigram and bigram hashes and their counts, capped at ``min_count``."""
    for rows in rebatch_by_bytes(batches, "chunk", _SLICE_BYTES):
        chunks = _ChunkBatch(rows)
        is_bigram = chunks.is_owned & chunks.has_next
        hashes, counts = _sum_by_key(
            np.append(chunks.singles[chunks.is_owned], chunks.pairs[is_bigram]),
            np.append(chunks.weights[chunks.is_owned], chunks.weights[is_bigram]),
        )
        bucket_ids = (
            (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.int64)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        columns = {
            "hashes": hashes.astype("<u4"),
            "counts": counts.clip(0, min_count).astype(_count_dtype(min_count)),
        }
        packed = {
            name: binary_array(values, np.append(bucket_starts, len(bucket_ids)))
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                **{name: packed[name].cast(pa.binary()) for name in packed},
            }
        )


def _count_dtype(min_count: int) -> np.dtype:
    return np.min_scalar_type(min_count).newbyteorder("<")


def _count_phrases(
    sieve: Broadcast, max_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count, by exact text, the words that pass the Bloom filter ``sieve`` and the phrases whose bigrams all pass."""

    def might_be_frequent(hashes: np.ndarray) -> np.ndarray:
        bit_positions = (hashes & np.uint64(8 * len(sieve.value) - 1)).astype(np.int64)
        return (sieve.value[bit_positions >> 3] >> (bit_positions & 7)) & 1 == 1

    for rows in rebatch_by_bytes(batches, "chunk", _SLICE_BYTES):
        chunks = _ChunkBatch(rows)
        words = chunks.words
        can_extend = chunks.has_next & might_be_frequent(chunks.pairs)
        starts = np.flatnonzero(chunks.is_owned & might_be_frequent(chunks.singles))
        phrase_ids = chunks.lang_codes[starts]
        for length in range(1, max_words + 1):
            # Key each phrase by the id of its prefix and the code of its last word.
            phrase_keys = (
                phrase_ids.astype(np.int64) * len(words.vocabulary)
                + words.codes[starts + length - 1]
            )
            encoded = pa.array(phrase_keys).dictionary_encode()
            phrase_ids = encoded.indices.to_numpy()
            example_starts, counts = np.zeros((2, len(encoded.dictionary)), np.int64)
            example_starts[phrase_ids] = starts
            np.add.at(counts, phrase_ids, chunks.weights[starts])
            langs = chunks.langs.dictionary.take(chunks.lang_codes[example_starts])
            yield pa.record_batch(
                {
                    "lang": langs,
                    "phrase": _join_word_ranges(
                        words, example_starts, example_starts + length
                    ),
                    "n": counts,
                }
            )
            extend_mask = can_extend[starts + length - 1]
            starts = starts[extend_mask]
            phrase_ids = phrase_ids[extend_mask]


@dataclass(frozen=True)
class ChunkDictionary:
    """The deduplicated, checkpointed chunks of a corpus.

    Columns are ``lang``, ``chunk``, ``owned`` (word count excluding the trailing overlap) and ``uses`` (occurrences).
    """

    chunks: DataFrame
    max_words: int

    @classmethod
    def parse(
        cls, docs: DataFrame, max_words: int, trigger_period: int = TRIGGER_PERIOD
    ) -> "ChunkDictionary":
        """Chunk each ``text`` per ``lang``, which must be non-null. About 1 in ``trigger_period`` windows is a trigger."""
        if max_words < 2:
            raise ValueError("a phrase has at least two words")
        split_chunks = partial(_split_into_chunks, max_words - 1, trigger_period)
        parsed = docs.select("lang", "text").mapInArrow(
            split_chunks, "lang string, chunk binary, owned int"
        )
        return cls(
            checkpoint_to_parquet(
                parsed.groupBy(*parsed.columns).agg(count("*").alias("uses")), "chunks"
            ),
            max_words,
        )

    def sizes(self) -> DataFrame:
        """Return the total number of ``words`` per ``lang``."""
        return self.chunks.groupBy("lang").agg(
            F.sum(col("owned") * col("uses")).alias("words")
        )

    def frequent(
        self, min_count: int, max_filter_bytes: int = SIEVE_BYTES
    ) -> DataFrame:
        """Return each ``phrase`` (one or more words) seen at least ``min_count`` times in a ``lang``, with its exact ``count``.

        Most phrases are rare, and materializing them all would shuffle many times the corpus size, so a Bloom filter
        of at most ``max_filter_bytes`` is broadcast first. It has no false negatives; saturation only adds false positives.
        """
        sieve = self.chunks.sparkSession.sparkContext.broadcast(
            self._sieve(min_count, max_filter_bytes)
        )
        return (
            self.chunks.mapInArrow(
                partial(_count_phrases, sieve, self.max_words),
                "lang string, phrase binary, n long",
            )
            .groupBy("lang", col("phrase").cast("string").alias("phrase"))
            .agg(F.sum("n").alias("count"))
            .where(col("count") >= min_count)
        )

    def _sieve(self, min_count: int, max_filter_bytes: int) -> np.ndarray:
        """Build a Bloom filter of the unigram and bigram hashes reaching ``min_count``; collisions only add false positives."""

        def find_frequent_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hashes = np.zeros(0, "<u4")
            counts = np.zeros(0, np.int64)
            for rows in rebatch_by_bytes(batches, "hashes", 4 * _WORDS_PER_BUCKET):
                batch_hashes, batch_counts = (
                    flatten_to_bytes(rows[name].combine_chunks())[0]
                    for name in ("hashes", "counts")
                )
                batch_counts = batch_counts.view(_count_dtype(min_count)).astype(
                    np.int64
                )
                hashes, counts = _sum_by_key(
                    np.append(hashes, batch_hashes.view("<u4")),
                    np.append(counts, batch_counts),
                )
            yield pa.record_batch(
                {"hash": hashes[counts >= min_count].astype(np.int64)}
            )

        buckets = math.ceil(
            (self.chunks.agg(F.sum("owned")).first()[0] or 1) / _WORDS_PER_BUCKET
        )
        count_hashes = partial(_count_hashes, buckets, min_count)
        partial_counts = self.chunks.mapInArrow(
            count_hashes, "bucket long, hashes binary, counts binary"
        )
        frequent_hashes = checkpoint_to_parquet(
            partial_counts.groupBy("bucket").applyInArrow(
                find_frequent_hashes, "hash long"
            ),
            "frequent_hashes",
        )

        max_bits = min(
            2 * _BITS_PER_HASH * frequent_hashes.count(), 8 * max_filter_bytes, 1 << 32
        )
        num_bits = 1 << max(max_bits.bit_length() - 1, 6)
        bit_masks = frequent_hashes.selectExpr(
            f"hash % {num_bits} DIV 64 AS word", "shiftleft(1L, int(hash % 64)) AS mask"
        )
        merged_masks = (
            bit_masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
        )
        sieve = np.zeros(num_bits // 64, "<i8")
        sieve[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
        return sieve.view(np.uint8)
