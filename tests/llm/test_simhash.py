"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm.bk_trees import Forest, hamming_distance
from riskloom.llm.queries import near_duplicates, read_table
from riskloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
    build_sharded_trees,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    words,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_executed_plan,
    create_df,
    settings,
    values,
)


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]), 42)
        for i in range(max(len(tokens) - 2, 1))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if tokens and 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(nodes: set, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = group_by_node[src] | group_by_node[dst]
        group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def find_close_pairs(fingerprints: set[int], radius: int = 3):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    component_ids = {}
    for group in reference_groups(fingerprints, find_close_pairs(fingerprints)):
        component_ids |= dict.fromkeys(
            group,
            min(
                (n for n, fp in doc_fingerprints if fp in group and n is not None),
                default=None,
            ),
        )
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_clustered_fingerprints(
    size: int, n_clusters: int, max_flips: int
) -> list[int]:
    """Generate distinct signed fingerprints, each within `max_flips` bits of a random cluster centre."""
    rng = random.Random(size)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flippable_bits = [*range(0, 64, 5), 63]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, max_flips)))
        for _ in range(size)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in noise_masks})


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    hashes = np.array([0, -1, 0, *make_clustered_fingerprints(300, 4, 6)])
    offsets = np.array([0, 3, 4, len(hashes)])
    forest = Forest.build(hashes, offsets)
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    parents = (forest.parents + offsets[tree_ids])[forest.parents >= 0]
    assert (
        forest.distances[forest.parents >= 0]
        == hamming_distance(hashes[forest.parents >= 0], hashes[parents])
    ).all()
    assert (
        len({*zip(parents, forest.distances[forest.parents >= 0])}) == len(hashes) - 3
    )
    is_match = (hamming_distance(hashes[:, None], hashes[None, :]) <= radius) & (
        tree_ids[:, None] == tree_ids[None, :]
    )
    assert sorted(zip(*forest.within(hashes, tree_ids, radius))) == sorted(
        zip(*np.nonzero(is_match))
    )


@pytest.mark.parametrize(("radius", "broadcast_nodes"), [(3, 10**6), (3, 0), (1, 0)])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, radius, broadcast_nodes
):
    fingerprints = make_clustered_fingerprints(
        600, 40, 7
    ) + make_clustered_fingerprints(400, 1, 4)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges_df = find_fingerprint_edges(
        fingerprints_df, radius, shard_size=8, broadcast_nodes=broadcast_nodes
    )
    assert reference_groups({*fingerprints}, values(edges_df)) == reference_groups(
        {*fingerprints}, find_close_pairs({*fingerprints}, radius)
    )
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(edges_df))
    max_tree_size, max_shard = (
        build_sharded_trees(fingerprints_df, radius, 8)
        .selectExpr("max(size(nodes))", "max(shard)")
        .first()
    )
    assert max_tree_size < 24 and max_shard > 1


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_words = words(900, 1)
    edited_rows = [
        (10 + n, " ".join([*base_words[: 7 * n], "edit", *base_words[7 * n + 1 :]]))
        for n in range(30)
    ]
    edge_cases = [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "One"),
        (4, "one\x0btwo"),
        (5, "É\xa0x"),
        (6, prose(4_000, 2)),
    ]
    rows = [
        *edge_cases,
        *edited_rows,
        (7, "same row"),
        (7, "same row"),
        (7, "other text"),
        (None, "ONE"),
        (None, "no id at all"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )

    expected = reference_components(rows)
    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in values(near_duplicate_groups(docs))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    canonical_ids = sorted(
        {
            component_id
            for doc_id, _, component_id in expected
            if doc_id and doc_id >= 10
        }
    )
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        *canonical_ids,
    ]
    assert len(canonical_ids) < 5


def test_texts_are_shuffled_once(spark, tiny):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_executed_plan(
            drop_near_duplicates(read_table(spark, tiny, "documents"))
        )
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 2


def test_handles_empty_table(spark):
    assert values(near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_brute_force(spark, small):
    expected = reference_components(
        values(read_table(spark, small, "documents"), "doc_id", "text")
    )
    assert values(near_duplicates(spark, small)) == [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
