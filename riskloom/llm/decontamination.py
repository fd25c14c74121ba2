"""Benchmark decontamination: find and remove training documents that contain benchmark text.

The benchmark is broadcast to avoid shuffling the much larger corpus. Each task processes its documents shard by
shard, building a suffix array and binary-searching it for the benchmark's suffixes. A suffix is skipped if the hash
of its first window is absent from the shard, so the cost per shard is roughly independent of benchmark size.
ASCII letters are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    desc,
    inline,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    Words,
    expand_ranges,
    flatten_to_bytes,
    build_struct_lists,
    offsets_to_segment_ids,
)
from riskloom.llm.frames import with_arrow_columns
from riskloom.llm.suffix_arrays import SuffixArray
from riskloom.operators.versions import first_rows
from riskloom.session import checkpoint_to_parquet

_MATCHES_SCHEMA = (
    "array<struct<item_id: string, item_word: int, doc_word: int, length: int>>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup table mapping each byte to its lowercase form, or to zero if it is a word separator.
_WORD_BYTES = np.array(
    [bytes([b]).lower()[0] * (b > 127 or bytes([b]).isalnum()) for b in range(256)],
    np.uint8,
)


def _words(texts: pa.Array) -> Words:
    data, offsets = flatten_to_bytes(texts)
    return Words.split(_WORD_BYTES[data], offsets)


def _pad_with_separators(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with a zero separator before and after each text, and the texts' new start offsets."""
    padded = np.zeros(len(word_ids) + len(offsets), np.int32)
    padded[np.arange(len(word_ids)) + offsets_to_segment_ids(offsets) + 1] = word_ids
    return padded, offsets + np.arange(len(offsets)) + 1


def _window_hashes(
    word_ids: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the hashes of the windows of that length starting at every position."""
    hashes = np.zeros(len(word_ids), np.uint64)
    terms = word_ids.astype(np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes[: max(len(word_ids) - length + 1, 0)] += terms[length - 1 :]
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            yield length, (hashes >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class _TestBlock:
    """Benchmark items encoded as word ids. ``windows`` maps each window length to sorted hashes and their starts."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item_starts: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_TestBlock":
        words = _words(items["text"].combine_chunks())
        padded, starts = _pad_with_separators(words.codes + 1, words.offsets)
        word_counts, windows = np.diff(words.offsets), {}
        lengths = np.minimum(word_counts, window)
        for length, hashes in _window_hashes(padded, np.unique(lengths).tolist()):
            item_idx = np.flatnonzero(lengths == length)
            positions = expand_ranges(
                starts[item_idx], starts[item_idx] + word_counts[item_idx] - length + 1
            )[1].astype(np.int32)
            positions = positions[np.argsort(hashes[positions])]
            windows[length] = hashes[positions], positions
        return cls(
            items["item_id"].combine_chunks(), words.vocabulary, padded, starts, windows
        )

    def _possible_in(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each benchmark window whose hash occurs in the shard."""
        starts = [np.zeros(0, np.int64)]
        for length, shard_hashes in _window_hashes(shard, [*self.windows]):
            (hashes, positions), shard_hashes = self.windows[length], np.sort(
                shard_hashes
            )
            shard_hashes = shard_hashes[
                np.append(True, shard_hashes[1:] != shard_hashes[:-1])
            ]
            first_idx = np.searchsorted(hashes, shard_hashes)
            is_match = hashes[np.minimum(first_idx, len(hashes) - 1)] == shard_hashes
            starts.append(
                positions[
                    expand_ranges(
                        first_idx[is_match],
                        np.searchsorted(hashes, shard_hashes[is_match], "right"),
                    )[1]
                ]
            )
        return np.concatenate(starts), np.repeat(
            [0, *self.windows], [*map(len, starts)]
        )

    def search(self, texts: pa.Array, earlier: pa.ListArray) -> dict:
        """Index one shard of documents and merge its matches against this block with those from earlier blocks."""
        words = _words(texts)
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        shard, doc_starts = _pad_with_separators(word_ids[words.codes], words.offsets)
        block_pos, shard_pos, lengths = SuffixArray.build(shard).maximal_matches(
            self.words, *self._possible_in(shard)
        )
        item_idx = np.searchsorted(self.item_starts, block_pos, "right") - 1
        doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
        matches = {
            "item_id": self.item_ids.take(item_idx),
            "item_word": block_pos - self.item_starts[item_idx],
            "doc_word": shard_pos - doc_starts[doc_idx],
            "length": lengths,
        }

        previous = earlier.flatten()
        doc_idx = np.concatenate(
            [offsets_to_segment_ids(earlier.offsets.to_numpy()), doc_idx]
        )
        matches = {
            f.name: pa.concat_arrays(
                [previous.field(f.name), pa.array(matches[f.name], f.type)]
            )
            for f in previous.type
        }
        starts = words.offsets[doc_idx] + matches["doc_word"].to_numpy()
        order = np.argsort(starts, kind="stable")
        doc_idx, starts, matches = (
            doc_idx[order],
            starts[order],
            {name: field.take(order) for name, field in matches.items()},
        )

        max_ends = np.maximum.accumulate(starts + matches["length"].to_numpy())
        newly_covered = max_ends - np.maximum(
            starts, np.concatenate([[0], max_ends])[:-1]
        )
        return {
            "n_words": np.diff(words.offsets),
            "n_hit": np.bincount(doc_idx, newly_covered, len(texts)).astype(np.int64),
            "matches": build_struct_lists(
                np.searchsorted(doc_idx, np.arange(len(texts) + 1)), matches
            ),
        }


def _search_block(block: Broadcast, texts: pa.Array, earlier: pa.ListArray) -> dict:
    return block.value.search(texts, earlier)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[_TestBlock]:
    items_df = benchmark_df.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        yield _TestBlock.of(
            items_df.where(
                pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
            ).toArrow(),
            window,
        )


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 128 << 20,
) -> DataFrame:
    """Add the columns ``n_words``, ``matches`` and ``n_hit`` (the number of words covered by any match).

    ``matches`` lists every maximal exact match with an item of ``benchmark_df(item_id, text)`` that is at least
    ``window`` words long or covers the whole item. Each match has the ``item_id`` as a string, its zero-based word
    offsets in the item (``item_word``) and the document (``doc_word``), and its ``length`` in words.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``. Each additional block requires another
    pass over a checkpoint of the documents. A document longer than ``shard_bytes`` forms its own shard.

    Null and empty texts on either side have no words and match nothing. Benchmark items are deduplicated, and a null
    ``item_id`` is preserved. Documents are processed independently, so no id is required and duplicate rows get
    identical results. Either input may be empty. Existing columns with the output names are overwritten.
    """
    result_df = docs_df.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark_df, window, block_bytes)
    ):
        result_df = (
            checkpoint_to_parquet(result_df, "searched") if block_idx else result_df
        )
        output_schema = f"n_words long, n_hit long, matches {_MATCHES_SCHEMA}"
        search_fn = partial(
            _search_block, docs_df.sparkSession.sparkContext.broadcast(block)
        )
        result_df = with_arrow_columns(
            result_df, ["text", "matches"], search_fn, output_schema, shard_bytes
        )
    return result_df


def longest_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, **size_options
) -> DataFrame:
    """Return the longest match across all shards for each matched benchmark item.

    The output columns are ``item_id``, ``item_word``, ``doc_word``, ``length`` and ``doc_id``.
    Ties are broken by the smallest ``doc_id``, then by the earliest position.
    """
    searched_df = with_benchmark_matches(
        docs_df.select("doc_id", "text"), benchmark_df, window, **size_options
    )
    order_by = [
        desc("length"),
        asc_nulls_last("doc_id"),
        asc("doc_word"),
        asc("item_word"),
    ]
    return first_rows(
        searched_df.select(inline("matches"), "doc_id"),
        ["item_id"],
        order_by,
        1,
        "place",
    ).drop("place")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, **size_options
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the remaining rows unchanged."""
    searched_df = with_benchmark_matches(
        docs_df.select(struct("*").alias("row"), "text"),
        benchmark_df,
        window,
        **size_options,
    )
    return searched_df.where(col("n_hit") == 0).select("row.*")
