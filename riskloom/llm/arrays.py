"""NumPy helpers for representing batches of text as ragged arrays."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The seed used by Spark's ``xxhash64``.
_SPARK_SEED = 42


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into ``(range_ids, values)``, with one entry per integer in each range."""
    offsets = lengths_to_offsets(stops - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def bounded_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split all rows into consecutive slices, each exceeding ``max_size`` by at most its last row."""
    starts = np.unique(lengths_to_offsets(sizes)[:-1] // max_size, return_index=True)[1]
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Split or combine batches into tables with about ``target_bytes`` of text in ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        for row_slice in bounded_slices(sizes, max(target_bytes // 4, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += int(sizes[row_slice].sum())
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_bytes = [], 0
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def group_by_column(table: pa.Table, column: str) -> Iterator[tuple]:
    """Yield ``(value, rows)`` for each distinct value, preserving row order. The column must not contain nulls."""
    encoded = table[column].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sorted_table = table.take(np.argsort(codes, kind="stable"))
    for value, (start, stop) in zip(
        encoded.dictionary.to_pylist(), pairwise(lengths_to_offsets(np.bincount(codes)))
    ):
        yield value, sorted_table[start:stop]


def xxhash64_array(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value, bit-compatible with Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values.to_pylist(), repeat(_SPARK_SEED)),
        np.uint64,
        len(values),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_slots(keys: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Map keys to slots below ``2 ** bits`` with Fibonacci hashing. Each ``salt`` gives a different mapping."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = (keys.astype(np.uint64, copy=False) ^ np.uint64(salt << 56)) * multiplier
    return (
        ((mixed ^ (mixed >> np.uint64(32))) * multiplier) >> np.uint64(64 - bits)
    ).view(np.int64)


def build_struct_lists(offsets: np.ndarray, fields: Mapping) -> pa.ListArray:
    """Build one list of structs per row from list offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def as_binary(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = as_binary(texts)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(code_units: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the segments of ``code_units`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * code_units.itemsize),
        pa.py_buffer(code_units),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``.

    Word ``j`` is ``vocabulary[codes[j]]`` and starts at code unit ``starts[j]`` of the concatenated texts.
    This lets work that depends only on a word's spelling run once per distinct word.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, code_units: np.ndarray, text_offsets: np.ndarray, separator: int = 0
    ) -> "Words":
        """Tokenize the texts delimited by ``text_offsets`` into runs of non-``separator`` bytes or code points."""
        in_word = code_units != separator
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        text_starts = text_offsets[text_offsets < len(code_units)]
        is_start[text_starts] = in_word[text_starts]
        starts = np.flatnonzero(is_start)
        chars = code_units[in_word]
        encoded = binary_array(
            chars, np.append(np.flatnonzero(is_start[in_word]), len(chars))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )
