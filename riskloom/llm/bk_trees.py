"""Burkhard-Keller trees (BK-trees) over 64-bit values under Hamming distance, stored as a forest in flat arrays."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import expand_ranges, offsets_to_segment_ids

_NUM_EDGE_LABELS = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class Forest:
    """A forest of BK-trees. Tree ``t`` has the nodes ``offsets[t]:offsets[t + 1]``, starting with its root.

    For a non-root node, ``parents[node]`` is the index of its parent within the tree, and the edge label
    ``distances[node]`` is its distance to that parent. Edge labels are unique among siblings.
    """

    values: np.ndarray
    offsets: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build the trees by inserting values in input order. All pending values descend one level per iteration."""
        roots = offsets[offsets_to_segment_ids(offsets)]
        parents = np.full(len(values), -1)
        distances = np.zeros(len(values), np.int64)
        pending = np.flatnonzero(np.arange(len(values)) != roots)
        nodes = roots[pending]
        while len(pending):
            labels = hamming_distance(values[pending], values[nodes])
            _, first_idx, edge_idx = np.unique(
                nodes * _NUM_EDGE_LABELS + labels,
                return_index=True,
                return_inverse=True,
            )
            children = pending[first_idx]
            parents[children], distances[children] = (
                nodes[first_idx] - roots[children],
                labels[first_idx],
            )
            is_pending = children[edge_idx] != pending
            pending = pending[is_pending]
            nodes = children[edge_idx][is_pending]
        return cls(values, offsets, parents, distances)

    def within(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all matches within ``radius``, searching each query's own tree.

        By the triangle inequality, an edge can only lead to a match if its label is within ``radius`` of the
        query's distance to the parent node. All other edges are pruned.
        """
        children = np.flatnonzero(self.parents >= 0)
        parents = (
            self.parents[children]
            + self.offsets[offsets_to_segment_ids(self.offsets)][children]
        )
        edge_keys = parents * _NUM_EDGE_LABELS + self.distances[children]
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]

        query_idx = np.arange(len(queries))
        nodes = self.offsets[tree_ids]
        matches = [np.empty((2, 0), np.int64)]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.values[nodes])
            matches.append(
                np.stack([query_idx[distance <= radius], nodes[distance <= radius]])
            )
            starts = np.searchsorted(
                edge_keys, nodes * _NUM_EDGE_LABELS + np.maximum(distance - radius, 0)
            )
            stops = np.searchsorted(
                edge_keys,
                nodes * _NUM_EDGE_LABELS
                + np.minimum(distance + radius + 1, _NUM_EDGE_LABELS),
            )
            frontier_idx, edge_idx = expand_ranges(starts, stops)
            query_idx = query_idx[frontier_idx]
            nodes = children[edge_idx]
        return tuple(np.concatenate(matches, axis=1))
