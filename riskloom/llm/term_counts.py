"""Count term frequencies per language and source in two passes over the corpus.

The first pass computes exact document frequencies and keeps the terms that meet a threshold. These are partitioned
into shards, each with a minimal perfect hash. The second pass uses the hashes to map words to slots and accumulates
counts in one dense array per language and source, so only slots and their totals are shuffled.

A term is a run of ASCII letters, which are lowercased, and any non-ASCII characters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    inline,
    log2,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    Words,
    as_binary,
    group_by_column,
    flatten_to_bytes,
    xxhash64_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskloom.llm.perfect_hash import PerfectHash
from riskloom.operators.lookup import lookup
from riskloom.session import checkpoint_to_parquet

TERMS_PER_SHARD = 1 << 16
BROADCAST_BYTES = 16 << 20

_SLICE_BYTES = 4 << 20
# A task flushes its counters once they exceed this many slots, or before any counter could overflow.
_MOST_SLOTS, _MOST_WORDS = 16 << 20, 1 << 31
_BYTES_PER_SLOT = 9

_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 0 for b in range(256)).lower(), np.uint8
)
_SHARD_SCHEMA = "lang string, shard int, size int, levels array<long>, bits binary, terms array<binary>"
_COUNTS_SCHEMA = "lang string, source string, counts array<struct<shard: int, slot: int, term: binary, count: long>>"


def _tokenize_terms(docs: pa.Table) -> Words:
    data, offsets = flatten_to_bytes(docs["text"].combine_chunks())
    return Words.split(_TERM_BYTES[data], offsets)


def _wrap_in_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        for lang, docs in group_by_column(batch, "lang"):
            words = _tokenize_terms(docs)
            term_doc_keys = np.sort(
                words.codes.astype(np.int64) * len(docs)
                + offsets_to_segment_ids(words.offsets)
            )
            doc_freqs = np.bincount(
                term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(docs)
            )
            terms = pa.StructArray.from_arrays(
                [words.vocabulary.cast(pa.binary()), doc_freqs], ["term", "documents"]
            )
            yield pa.record_batch({"lang": [lang], "terms": _wrap_in_list_array(terms)})


def _build_perfect_hash_shard(key: tuple, rows: pa.Table) -> pa.Table:
    terms = as_binary(rows["term"].combine_chunks())
    perfect_hash = PerfectHash.build(terms, xxhash64_array(terms))
    return pa.table(
        {
            "lang": [key[0]],
            "shard": [key[1]],
            "size": pa.array([len(terms)], pa.int32()),
            "levels": _wrap_in_list_array(pa.array(perfect_hash.levels)),
            "bits": [perfect_hash.bits.tobytes()],
            "terms": _wrap_in_list_array(perfect_hash.keys.cast(pa.binary())),
        }
    )


class _SlotIndex:
    """Term-to-slot index over one language's broadcast shards, with slots numbered contiguously across shards."""

    def __init__(self, shards: pa.Table):
        shards = shards.sort_by("shard")
        self.hashes = [
            PerfectHash(
                levels.values.to_numpy(),
                np.frombuffer(bits.as_py(), "<u8"),
                as_binary(terms.values),
            )
            for levels, bits, terms in zip(
                shards["levels"], shards["bits"], shards["terms"]
            )
        ]
        self.starts = lengths_to_offsets(shards["size"].to_numpy())

    def of(self, terms: pa.LargeBinaryArray) -> np.ndarray:
        """Return each term's slot, or -1 if the term is not in these shards."""
        slots = np.full(len(terms), -1)
        hashes = xxhash64_array(terms)
        shard_ids = hashes.view(np.int64) % max(len(self.hashes), 1)
        for shard_id, perfect_hash in enumerate(self.hashes):
            term_indices = np.flatnonzero(shard_ids == shard_id)
            local_slots = perfect_hash.slots(
                terms.take(term_indices), hashes[term_indices]
            )
            slots[term_indices] = np.where(
                local_slots < 0, -1, local_slots + self.starts[shard_id]
            )
        return slots


def _build_counts_batch(
    lang: str, source: str, counts: np.ndarray, **fields
) -> pa.RecordBatch:
    field_types = {
        "shard": pa.int32(),
        "slot": pa.int32(),
        "term": pa.binary(),
        "count": pa.int64(),
    }
    columns = {
        **dict.fromkeys(field_types, pa.nulls(len(counts))),
        **fields,
        "count": counts,
    }
    entries = pa.StructArray.from_arrays(
        [pa.array(columns[name]).cast(field_types[name]) for name in field_types],
        [*field_types],
    )
    return pa.record_batch(
        {"lang": [lang], "source": [source], "counts": _wrap_in_list_array(entries)}
    )


def _count_terms(
    shards: Broadcast, with_misses: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield non-zero slot counts per language and source, plus counts of unmatched terms if ``with_misses`` is set."""
    index_by_lang = {
        lang: _SlotIndex(lang_shards)
        for lang, lang_shards in group_by_column(shards.value, "lang")
    }
    empty_index = _SlotIndex(shards.value[:0])
    counters = {}
    buffered_slots = 0
    buffered_words = 0

    def flush_counters() -> Iterator[pa.RecordBatch]:
        while counters:
            (lang, source), counts = counters.popitem()
            nonzero_slots = np.flatnonzero(counts)
            shard_starts = index_by_lang.get(lang, empty_index).starts
            shard_ids = np.searchsorted(shard_starts, nonzero_slots, "right") - 1
            yield _build_counts_batch(
                lang,
                source,
                counts[nonzero_slots],
                shard=shard_ids,
                slot=nonzero_slots - shard_starts[shard_ids],
            )

    for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        for lang, docs in group_by_column(batch, "lang"):
            docs_by_source = dict(group_by_column(docs, "source"))
            slot_index = index_by_lang.get(lang, empty_index)
            words = _tokenize_terms(pa.concat_tables(docs_by_source.values()))
            code_to_slot = slot_index.of(words.vocabulary)
            split_points = words.offsets[
                np.cumsum([*map(len, docs_by_source.values())])
            ]
            for source, codes in zip(
                docs_by_source, np.split(words.codes, split_points)
            ):
                if (lang, source) not in counters:
                    counters[lang, source] = np.zeros(slot_index.starts[-1], np.uint32)
                    buffered_slots += slot_index.starts[-1] + 64
                slots = code_to_slot[codes]
                buffered_words = buffered_words + len(codes)
                np.add.at(counters[lang, source], slots[slots >= 0], np.uint32(1))
                if with_misses:
                    unmatched_codes, counts = np.unique(
                        codes[slots < 0], return_counts=True
                    )
                    yield _build_counts_batch(
                        lang,
                        source,
                        counts,
                        term=words.vocabulary.take(unmatched_codes),
                    )
                if buffered_slots > _MOST_SLOTS or buffered_words > _MOST_WORDS:
                    yield from flush_counters()
                    buffered_slots, buffered_words = 0, 0
    yield from flush_counters()


@dataclass(frozen=True)
class Vocabulary:
    """Per-language vocabulary, persisted as minimal perfect hash shards.

    Shards with non-negative IDs hold the terms with the highest document frequency, up to the broadcast size limit.
    Any remaining terms go in shards with negative IDs; words that miss the broadcast shards are shuffle-joined to them.
    """

    shards: DataFrame
    is_all_broadcast: bool

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        min_documents: int,
        shard_terms: int = TERMS_PER_SHARD,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> "Vocabulary":
        """Build a vocabulary of the terms in at least ``min_documents`` rows per ``lang``, which must not be null."""
        doc_freqs_df = docs_df.select("lang", "text").mapInArrow(
            _document_frequencies,
            "lang string, terms array<struct<term: binary, documents: long>>",
        )
        terms_df = (
            doc_freqs_df.select("lang", inline("terms"))
            .groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"))
            .where(col("documents") >= min_documents)
            .select("lang", "term", floor(8 * log2("documents")).alias("band"))
        )
        terms_df = checkpoint_to_parquet(terms_df, "terms")

        # There are at most 512 frequency bands. Broadcast whole bands, most frequent first, up to the size limit.
        term_bytes = octet_length("term") + octet_length("lang") + _BYTES_PER_SLOT
        band_sizes = sorted(
            terms_df.groupBy("band").agg(F.sum(term_bytes)).collect(), reverse=True
        )
        overflow_bands = [
            band
            for (band, _), total in zip(
                band_sizes, np.cumsum([n for _, n in band_sizes])
            )
            if total > broadcast_bytes
        ]
        tiered_df = terms_df.withColumn(
            "is_broadcast", col("band") > max(overflow_bands, default=-1)
        )

        shard_counts_df = tiered_df.groupBy("lang", "is_broadcast").agg(
            ceil(F.count("*") / shard_terms).alias("shards")
        )
        shard_id = pmod(xxhash64("term"), col("shards")).cast("int")
        shards_df = (
            lookup(tiered_df, shard_counts_df, ["lang", "is_broadcast"], "inner")
            .select(
                "lang",
                when(col("is_broadcast"), shard_id)
                .otherwise(-1 - shard_id)
                .alias("shard"),
                "term",
            )
            .groupBy("lang", "shard")
            .applyInArrow(_build_perfect_hash_shard, _SHARD_SCHEMA)
        )
        return cls(checkpoint_to_parquet(shards_df, "shards"), not overflow_bands)

    def terms(self) -> DataFrame:
        """Return the UTF-8 encoded ``term`` for each ``lang``, ``shard`` and ``slot``."""
        return self.shards.select(
            "lang", "shard", posexplode("terms").alias("slot", "term")
        )

    def count(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``count`` of each observed ``shard`` and ``slot`` per ``lang`` and ``source`` (both non-null)."""
        broadcast_shards = docs_df.sparkSession.sparkContext.broadcast(
            self.shards.where("shard >= 0").toArrow()
        )
        count_partition = partial(
            _count_terms, broadcast_shards, not self.is_all_broadcast
        )
        partial_counts_df = docs_df.select("lang", "source", "text").mapInArrow(
            count_partition, _COUNTS_SCHEMA
        )
        counts_df = partial_counts_df.select("lang", "source", inline("counts"))
        if self.is_all_broadcast:
            return counts_df.groupBy("lang", "source", "shard", "slot").agg(
                F.sum("count").alias("count")
            )

        counts_df = counts_df.groupBy("lang", "source", "shard", "slot", "term").agg(
            F.sum("count").alias("count")
        )
        counts_df = checkpoint_to_parquet(counts_df, "partly_slotted")
        unmatched_df = counts_df.where("term IS NOT NULL").drop("shard", "slot")
        rare_counts_df = lookup(
            unmatched_df, self.terms().where("shard < 0"), ["lang", "term"], "inner"
        )
        return counts_df.where("term IS NULL").unionByName(rare_counts_df).drop("term")
