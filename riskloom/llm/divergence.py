"""Source auditing: measure the divergence between sources' term distributions and find their overused terms.

After the second counting pass, each source has one sparse count vector per shard of its language's vocabulary.
Comparisons run on tiles of one shard and at most two blocks of sources, so task size stays bounded regardless of
the number of shards or sources.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from riskloom.functions.numbers import coalesce_zero
from riskloom.llm.term_counts import BROADCAST_BYTES, TERMS_PER_SHARD, Vocabulary
from riskloom.operators.lookup import lookup, union_by_name
from riskloom.operators.versions import first_rows
from riskloom.session import checkpoint_to_parquet

PROBABILITY_SCALE = 10**9
SOURCES_PER_TILE = 32

_GROUP_KEYS = ("lang", "source")
_ITEMS_SCHEMA = "lang string, source string, item string, value long"


def smoothed_probabilities(
    counts: np.ndarray, denominator: np.ndarray | int
) -> np.ndarray:
    """Return add-one smoothed probabilities in integer billionths, incremented by one to avoid division by zero."""
    safe_counts = (
        counts
        if counts.max(initial=0) < 2**63 // PROBABILITY_SCALE
        else counts.astype(object)
    )
    return (
        1
        + (safe_counts + 1)
        * PROBABILITY_SCALE
        // np.maximum(denominator, 1).astype(safe_counts.dtype)
    ).astype(np.int64)


def _to_dense_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert sparse count vectors to a dense matrix with one row per vector and one column per shard slot."""
    counts = np.zeros((len(vectors), vectors["size"][0].as_py()), np.int64)
    for row, entries in zip(counts, vectors["seen"]):
        if entries.is_valid:
            row[entries.values.field("slot").to_numpy()] = entries.values.field(
                "count"
            ).to_numpy()
    return counts


def _sum_source_counts(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _to_dense_matrix(batch[row : row + 1])[0]
        for batch in batches
        for row in range(len(batch))
    )
    yield pa.record_batch({"lang": [key[0]], "shard": [key[1]], "counts": [total]})


def _build_items_table(
    vectors: pa.Table, source_idx: np.ndarray, items: pa.Array, values: np.ndarray
) -> pa.Table:
    return (
        vectors.select(_GROUP_KEYS)
        .take(source_idx)
        .append_column("item", items)
        .append_column("value", pa.array(values))
    )


def _compute_tile_divergence(key: tuple, vectors: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the divergence between sources across two blocks, or within one block."""
    p = smoothed_probabilities(
        _to_dense_matrix(vectors), vectors["mass"].to_numpy()[:, None]
    )
    group_ids = (
        np.arange(len(vectors)) if key[-1] == key[-2] else vectors["block"].to_numpy()
    )
    source_idx, other_idx = np.nonzero(group_ids[:, None] != group_ids)
    values = np.array(
        [((p[a] - p[b]) ** 2 // p[b]).sum() for a, b in zip(source_idx, other_idx)],
        np.int64,
    )
    return _build_items_table(
        vectors, source_idx, vectors["source"].take(other_idx), values
    )


def _overused_terms_in_tile(
    vectors: pa.Table, baseline: pa.Table, top_n: int
) -> pa.Table:
    """Return each source's ``top_n`` overused terms in one shard, by contribution to its divergence from the language."""
    counts = _to_dense_matrix(vectors)
    terms = baseline["terms"][0].values.cast(pa.string())
    q = smoothed_probabilities(
        baseline["counts"][0].values.to_numpy(), baseline["lang_mass"].to_numpy()
    )
    results = []
    for source_idx, (term_counts, p) in enumerate(
        zip(counts, smoothed_probabilities(counts, vectors["mass"].to_numpy()[:, None]))
    ):
        slots = np.flatnonzero((term_counts > 0) & (p > q))
        values = (p - q)[slots] ** 2 // q[slots]
        is_candidate = values >= np.sort(values)[-top_n:].min(initial=2**63 - 1)
        slots = slots[is_candidate]
        values = values[is_candidate]
        items = _build_items_table(
            vectors, np.full(len(slots), source_idx), terms.take(slots), values
        )
        results.append(
            items.sort_by([("value", "descending"), ("item", "ascending")])[:top_n]
        )
    return pa.concat_tables(results)


def _pairwise_divergences(vectors: DataFrame) -> DataFrame:
    """Compute the divergence for every ordered pair of distinct sources within a language."""
    return (
        vectors.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"lower": least("block", "other"), "upper": greatest("block", "other")}
        )
        .groupBy("lang", "shard", "lower", "upper")
        .applyInArrow(_compute_tile_divergence, _ITEMS_SCHEMA)
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _top_overused_terms(
    vectors: DataFrame, baseline_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` overused terms per source and shard. ``baseline_df`` has language-wide counts per tile."""
    tile_keys = ("lang", "shard", "block")
    tiles = (
        vectors.where("size > 0")
        .groupBy(*tile_keys)
        .cogroup(baseline_df.groupBy(*tile_keys))
    )
    return tiles.applyInArrow(
        lambda sources, baseline: _overused_terms_in_tile(sources, baseline, top_n),
        _ITEMS_SCHEMA,
    )


def _build_source_groups(
    docs_df: DataFrame, counts_df: DataFrame, shards_df: DataFrame, tile_sources: int
) -> DataFrame:
    """Return one row per language and source, with its ``block`` and the denominators ``mass`` and ``lang_mass``."""
    totals = union_by_name(
        [counts_df.select(*_GROUP_KEYS, "words"), docs_df.select(*_GROUP_KEYS)]
    ).groupBy(*_GROUP_KEYS)
    totals = checkpoint_to_parquet(
        totals.agg(coalesce_zero(F.sum("words")).alias("words")), "totals"
    )
    vocab_size = coalesce_zero(F.sum("size"))
    by_lang = union_by_name([totals, shards_df.select("lang", "size")]).groupBy("lang")
    lang_stats_df = by_lang.agg(
        vocab_size.alias("terms"),
        (F.sum("words") + vocab_size).alias("lang_mass"),
        ceil(count("source") / tile_sources).alias("blocks"),
    )
    derived_cols = {
        "mass": col("words") + col("terms"),
        "block": pmod(xxhash64("source"), "blocks"),
    }
    return checkpoint_to_parquet(
        lookup(totals, lang_stats_df, ["lang"])
        .withColumns(derived_cols)
        .drop("words", "terms"),
        "groups",
    )


def audit_sources(
    docs_df: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shard_terms: int = TERMS_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
    tile_sources: int = SOURCES_PER_TILE,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by divergence and the terms by overuse.

    A language's vocabulary contains the terms that occur in at least ``min_documents`` of its documents. Each term has
    a smoothed probability per source and for the language as a whole. Probabilities p and q are compared with the
    chi-squared term ``(p - q)^2 div q``, using exact integer arithmetic throughout. The output columns are ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``, where ``part`` is one of:

    - ``pair``: every other source in the language, with the sum over the vocabulary; q is the other source's probability.
    - ``term``: the source's ``top_terms`` highest-ranked terms with p > q; q is the language-wide probability.

    Items are ranked by descending value, with ties broken by UTF-8 byte order. A null text, language or source is
    treated as the empty string. Texts are not truncated and rows are not deduplicated. Sources with no vocabulary terms
    are still compared, and all divergences are 0 if a language's vocabulary is empty. Empty input gives empty output,
    and other columns are ignored. ``shard_terms``, ``broadcast_bytes`` and ``tile_sources`` limit memory use and do not
    affect the result.
    """
    docs_df = docs_df.select(
        *(coalesce(name, lit("")).alias(name) for name in _GROUP_KEYS), "text"
    )
    vocabulary = Vocabulary.fit(docs_df, min_documents, shard_terms, broadcast_bytes)
    shards_df = vocabulary.shards
    by_shard = vocabulary.count(docs_df).groupBy(*_GROUP_KEYS, "shard")
    counts_df = by_shard.agg(
        collect_list(struct("slot", "count")).alias("seen"),
        F.sum("count").alias("words"),
    )
    counts_df = checkpoint_to_parquet(counts_df, "vectors")

    source_shards_df = lookup(
        _build_source_groups(docs_df, counts_df, shards_df, tile_sources),
        shards_df.select("lang", "shard", "size"),
        ["lang"],
    )
    vectors_df = source_shards_df.fillna(0, ["shard", "size"]).join(
        counts_df.drop("words"), [*_GROUP_KEYS, "shard"], "left"
    )
    baseline_df = (
        vectors_df.groupBy("lang", "shard")
        .applyInArrow(_sum_source_counts, "lang string, shard int, counts array<long>")
        .join(shards_df.select("lang", "shard", "terms"), ["lang", "shard"])
        .join(
            source_shards_df.select("lang", "shard", "block", "lang_mass").distinct(),
            ["lang", "shard"],
        )
    )
    order_by = [desc("value"), asc("item")]
    pairs_df = _pairwise_divergences(vectors_df).withColumn(
        "rank", row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order_by))
    )
    terms_df = first_rows(
        _top_overused_terms(
            vectors_df, checkpoint_to_parquet(baseline_df, "usual"), top_terms
        ),
        _GROUP_KEYS,
        order_by,
        top_terms,
        "rank",
    )
    result_df = union_by_name(
        [
            pairs_df.withColumn("part", lit("pair")),
            terms_df.withColumn("part", lit("term")),
        ]
    )
    return result_df.select(*_GROUP_KEYS, "part", "item", "value", "rank")
