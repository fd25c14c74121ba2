"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so a group of exact copies costs the same as one document. Distinct
fingerprints are partitioned into shards of bounded size, each shard is indexed as a BK-tree on an executor,
and the trees are broadcast to the query side. To avoid quadratic work, each fingerprint searches only the
shards that can contain a neighbour: when split into ``max_distance + 2`` blocks, two fingerprints within
``max_distance`` match exactly on at least two blocks. Fingerprints are therefore bucketed by each pair of
blocks and sharded within each bucket, with no loss of recall.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    as_binary,
    bounded_slices,
    build_struct_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskloom.llm.bk_trees import Forest
from riskloom.llm.frames import attach, unique_column_name, with_arrow_columns
from riskloom.operators.graphs import connected_components
from riskloom.session import checkpoint_to_parquet

_SEED = 42
_MAX_COMPARISONS_PER_BATCH = 1 << 21
_TREES_SCHEMA = "bucket long, shard int, nodes array<struct<fingerprint: long, parent: int, distance: int>>"


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text``: the bitwise majority of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle is hashed as the XXH64
    of its words joined by spaces. Repeated shingles count once per occurrence, and ties leave the bit unset.
    Text shorter than ``shingle_words`` words forms a single shingle; null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _simhash(text, shingle_words) for text in as_binary(texts).to_pylist()
            ]
        }

    return with_arrow_columns(docs, ["text"], compute_fingerprints, "fingerprint long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a 64-bit value as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def build_sharded_trees(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Build BK-trees over distinct ``fingerprint`` values, with one ``bucket``, ``shard``, ``nodes`` row per tree.

    Large buckets are hash-partitioned into shards of about ``shard_size`` fingerprints. Singleton buckets
    are skipped because they cannot contain a pair of neighbours.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be between 0 and 62")
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]

    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    shard_counts = (
        bucketed.groupBy("bucket")
        .count()
        .where(col("count") > 1)
        .select("bucket", ceil(col("count") / shard_size).alias("shards"))
    )
    return (
        attach(bucketed, col("bucket"), shard_counts, "bucket", "inner")
        .groupBy(
            "bucket", pmod(xxhash64("fingerprint"), "shards").cast("int").alias("shard")
        )
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .mapInArrow(_build_trees, _TREES_SCHEMA)
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"]
        forest = Forest.build(
            members.flatten().to_numpy(),
            lengths_to_offsets(members.value_lengths().to_numpy()),
        )
        edges = {
            "parent": forest.parents.astype(np.int32),
            "distance": forest.distances.astype(np.int32),
        }
        nodes = build_struct_lists(
            forest.offsets, {"fingerprint": forest.values, **edges}
        )
        yield pa.record_batch(
            {"bucket": batch["bucket"], "shard": batch["shard"], "nodes": nodes}
        )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_size: int = 1024,
    broadcast_nodes: int = 250_000,
) -> DataFrame:
    """Return ``source``, ``target`` edges with the same connected components as all pairs within ``max_distance``.

    Each shard's fingerprints query their own tree and those of all earlier shards in the bucket. Each task
    reduces its matches to a spanning forest, so a dense cluster is never written out as all of its pairs.
    The trees are broadcast if they total at most ``broadcast_nodes`` nodes; otherwise a shuffle join is
    used, with the same result.
    """
    trees = checkpoint_to_parquet(
        build_sharded_trees(fingerprints, max_distance, shard_size), "trees"
    )
    shard_queries = trees.select(
        "bucket",
        col("nodes.fingerprint").alias("queries"),
        explode(sequence(lit(0), "shard")).alias("shard"),
    )
    if (trees.agg(F.sum(size("nodes"))).first()[0] or 0) <= broadcast_nodes:
        trees = broadcast(trees)
    query_tree_pairs = (
        shard_queries.join(trees, ["bucket", "shard"])
        .select("queries", "nodes")
        .hint("rebalance")
    )
    return query_tree_pairs.mapInArrow(
        partial(_search_trees, radius=max_distance), "source long, target long"
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_counts, node_counts = (
            batch[name].value_lengths().to_numpy().astype(np.int64)
            for name in ("queries", "nodes")
        )
        for row_slice in bounded_slices(
            query_counts * node_counts, _MAX_COMPARISONS_PER_BATCH
        ):
            values, parents, distances = (
                field.to_numpy()
                for field in batch["nodes"][row_slice].flatten().flatten()
            )
            forest = Forest(
                values, lengths_to_offsets(node_counts[row_slice]), parents, distances
            )
            queries = batch["queries"][row_slice].flatten().to_numpy()
            query_idx, node_idx = forest.within(
                queries,
                offsets_to_segment_ids(lengths_to_offsets(query_counts[row_slice])),
                radius,
            )
            yield _spanning_edges(queries[query_idx], values[node_idx])


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to a spanning forest, with one edge from each non-root value to its component's minimum."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch(
        {"source": values[is_non_root], "target": values[roots[is_non_root]]}
    )


def _find_component_leaders(
    fingerprints: DataFrame, rank: Column, **search_options
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``leader``, the minimum ``rank`` in its connected component."""
    vertices = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank")), "classes"
    )
    edges = checkpoint_to_parquet(
        find_fingerprint_edges(
            vertices.select("fingerprint"), **search_options
        ).distinct(),
        "links",
    )
    components = attach(
        vertices, col("fingerprint"), connected_components(edges), "node"
    )
    components = components.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leaders = components.groupBy("component").agg(F.min("rank").alias("leader"))
    return attach(components, col("component"), leaders, "component", "inner").select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **search_options
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the component. Null and blank texts form one group. Duplicate rows are preserved. Rows with a
    null id are grouped normally but never supply the component id. Texts are not truncated, and empty input
    gives empty output. ``search_options`` are passed to ``find_fingerprint_edges``.
    """
    fingerprints = with_simhash(docs.select("doc_id", "text"), shingle_words).select(
        "doc_id", "fingerprint"
    )
    fingerprints = checkpoint_to_parquet(fingerprints, "fingerprints")
    leaders = _find_component_leaders(
        fingerprints, col("doc_id"), max_distance=max_distance, **search_options
    )
    return attach(
        fingerprints, col("fingerprint"), leaders, "fingerprint"
    ).withColumnRenamed("leader", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **search_options
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    Exact duplicate rows are reduced to one copy.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    fingerprints = with_simhash(
        docs.select(row_key.alias("identity"), "text"), shingle_words
    ).drop("text")
    leaders = _find_component_leaders(
        fingerprints, col("identity"), max_distance=max_distance, **search_options
    )
    join_key = unique_column_name(docs, "_identity")
    leader_keys = checkpoint_to_parquet(
        leaders.select(col("leader").alias(join_key)).distinct(), "kept"
    )
    # Cast to the checkpointed key's exact type so that dropDuplicates can reuse the join's shuffle.
    keyed_docs = docs.withColumn(
        join_key, row_key.cast(leader_keys.schema[join_key].dataType)
    )
    return (
        keyed_docs.join(leader_keys, join_key).dropDuplicates([join_key]).drop(join_key)
    )
