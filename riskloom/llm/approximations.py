"""Exact top-k search over a vector-approximation file, or VA-file (Weber, Schek and Blott, 1998).

Each dimension is quantized into roughly equal-frequency cells, and a vector is approximated by its cell indices.
Scanning the approximations gives lower and upper bounds on each vector's distance, here the negated inner product.
Exact vectors are then read in ascending order of lower bound, until no remaining vector can enter the top k.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.arrays import expand_ranges, lengths_to_offsets

COLUMNS = {
    "ids": "array<bigint>",
    "copies": "array<bigint>",
    "marks": "array<double>",
    "cells": "binary",
    "exact": "binary",
    "kind": "string",
    "dims": "int",
    "bits": "int",
}

_INT64_INFO = np.iinfo(np.int64)
# Several times the relative rounding error of a single float64 operation.
_ROUNDING_TOLERANCE = 2.0**-50
_MAX_READ_SIZE = 4 << 20


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results are exact and saturate at the int64 limits."""
    if left.dtype.kind == "f":
        return (left * right).sum(axis=1)
    bound = (
        np.abs(left, dtype=float).max(initial=0)
        * np.abs(right, dtype=float).max(initial=0)
        * left.shape[1]
    )
    if bound < 2.0**62:
        return np.einsum("ij,ij->i", left, right, dtype=np.int64)
    return np.clip(
        (left.astype(object) * right.astype(object)).sum(axis=1),
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)


def _downcast(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to the smallest dtype that represents them losslessly."""
    with np.errstate(over="ignore"):
        casts = map(
            vectors.astype,
            ["<f4"] if vectors.dtype.kind == "f" else ["<i1", "<i2", "<i4"],
        )
        return next((cast for cast in casts if np.array_equal(cast, vectors)), vectors)


@dataclass(frozen=True)
class Matches:
    """Top ids and scores per query, best first. Queries are identified by their index in the search batch."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    vectors_read: int = 0

    @classmethod
    def none(cls, dtype: np.dtype) -> "Matches":
        return cls(np.zeros(0, int), np.zeros(0, int), np.zeros(0, dtype))

    def merged(self, others: Sequence["Matches"], k: int) -> "Matches":
        """Merge with ``others`` and keep the top ``k`` per query, breaking ties by ascending id."""
        parts = (self, *others)
        queries, ids, scores = map(
            np.concatenate,
            zip(*((part.queries, part.ids, part.scores) for part in parts)),
        )
        order = np.lexsort(
            (ids, -scores if scores.dtype.kind == "f" else ~scores, queries)
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
        ]
        return Matches(
            queries[top_k],
            ids[top_k],
            scores[top_k],
            sum(part.vectors_read for part in parts),
        )

    def kth_scores(self, num_queries: int, k: int) -> np.ndarray:
        """Return each query's k-th best score, or ``-inf`` if it has fewer than ``k`` matches."""
        counts = np.bincount(self.queries, minlength=num_queries)
        thresholds = np.full(num_queries, -np.inf)
        thresholds[counts == k] = self.scores[np.cumsum(counts)[counts == k] - 1]
        return thresholds


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file of deduplicated vectors with the same dimensionality.

    Each vector has its cell indices in ``cells``, its occurrence count in ``copies`` and an ascending run of ``ids``.
    Cell ``c`` of dimension ``j`` spans ``marks[c, j]`` to ``marks[c + 1, j]``.
    """

    ids: np.ndarray
    copies: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "ApproximationFile":
        """Deduplicate and quantize one or more vectors, using up to ``bits`` bits per component."""
        vectors = _downcast(vectors)
        order = np.lexsort((ids, *vectors.T))
        run_starts = np.flatnonzero(
            np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1))
        )
        exact = vectors[order[run_starts]]
        cells_per_dim = 1 << min(bits, (len(exact) - 1).bit_length())
        marks = np.sort(exact, axis=0)[
            np.linspace(0, len(exact) - 1, cells_per_dim + 1).round().astype(int)
        ]
        cells = np.zeros(exact.shape, np.uint8)
        for boundary in marks[1:-1]:
            cells += exact > boundary
        return cls(
            ids[order],
            np.diff(run_starts, append=len(ids)),
            marks.astype(float),
            cells,
            exact,
        )

    def to_record(self) -> dict:
        """Serialize to a record matching ``COLUMNS``, with the cell indices bit-packed."""
        bits = (len(self.marks) - 2).bit_length()
        cells = np.packbits(
            np.unpackbits(self.cells.reshape(-1, 1), axis=1, bitorder="little")[
                :, :bits
            ]
        )
        values = (
            self.ids,
            self.copies,
            self.marks.ravel(),
            cells.tobytes(),
            self.exact.tobytes(),
        )
        return dict(
            zip(COLUMNS, (*values, self.exact.dtype.str, self.exact.shape[1], bits))
        )

    @classmethod
    def from_record(cls, record: Mapping) -> "ApproximationFile":
        shape = (len(record["copies"]), record["dims"])
        bits = record["bits"]
        cell_bits = np.unpackbits(np.frombuffer(record["cells"], np.uint8))[
            : shape[0] * shape[1] * bits
        ]
        cells = cell_bits.reshape(*shape, bits) @ (1 << np.arange(bits)).astype(
            np.uint8
        )
        marks = np.reshape(record["marks"], ((1 << bits) + 1, shape[1]))
        exact = np.frombuffer(record["exact"], record["kind"]).reshape(shape)
        return cls(
            np.array(record["ids"]), np.array(record["copies"]), marks, cells, exact
        )

    @cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The center and half-width of each vector's cells, padded to cover rounding error."""
        low = self.marks[:-1] / 2
        high = self.marks[1:] / 2
        margin = (
            (np.abs(low) + np.abs(high))
            * (self.marks.shape[1] + 4)
            * _ROUNDING_TOLERANCE
        )
        return tuple(
            np.take_along_axis(table, self.cells, axis=0)
            for table in (low + high, high - low + margin)
        )

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return lengths_to_offsets(self.copies)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """All ids in ascending order, and the vector index for each."""
        order = np.argsort(self.ids)
        return (
            self.ids[order],
            np.repeat(np.arange(len(self.copies)), self.copies)[order],
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for every query-vector pair, using only the approximations."""
        (centers, radii), weights = self._boxes, queries.astype(float)
        estimate = weights @ centers.T
        max_error = np.abs(weights) @ radii.T
        lower = estimate - max_error
        upper = np.add(estimate, max_error, out=estimate)
        if queries.dtype.kind == "i":
            return np.minimum(lower, _INT64_INFO.max, out=lower), np.maximum(
                upper, _INT64_INFO.min, out=upper
            )
        return lower, upper

    def search(
        self,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None = None,
        thresholds: np.ndarray | None = None,
    ) -> Matches:
        """Return the exact top ``k`` for each query, excluding rows whose id equals its entry in ``query_ids``.

        ``thresholds`` holds each query's k-th best score from other files. Vectors that cannot reach it are not read.
        """
        thresholds = (
            np.full(len(queries), -np.inf) if thresholds is None else thresholds
        )
        query_idx, candidates, upper_bounds = self._candidates(
            queries, k, query_ids, thresholds
        )
        ends = np.cumsum(np.bincount(query_idx, minlength=len(queries)))
        cursors = np.append(0, ends[:-1])
        top_k = Matches.none(queries.dtype)
        batch_size = k
        is_active = cursors < ends
        while is_active.any():
            stops = np.where(is_active, np.minimum(cursors + batch_size, ends), cursors)
            batch_query_idx, positions = expand_ranges(cursors, stops)
            top_k = top_k.merged(
                [
                    self._read(
                        queries, batch_query_idx, candidates[positions], k, query_ids
                    )
                ],
                k,
            )
            cursors = stops
            next_bounds = upper_bounds[np.minimum(stops, len(upper_bounds) - 1)]
            is_active = (cursors < ends) & (
                next_bounds >= top_k.kth_scores(len(queries), k)
            )
            batch_size = max(
                min(2 * batch_size, _MAX_READ_SIZE // (queries[is_active].size + 1)), 1
            )
        return top_k

    def _candidates(
        self,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Prune vectors that cannot enter the top ``k``.

        Returns query indices, vector indices and upper score bounds, sorted by query and then by descending bound.
        """
        lower, upper = self.bounds(queries)
        if query_ids is not None:
            ids, vector_idx = self._by_id
            rows, positions = expand_ranges(
                np.searchsorted(ids, query_ids),
                np.searchsorted(ids, query_ids, "right"),
            )
            lower[rows, vector_idx[positions]] = -np.inf
        if len(self.copies) >= k:
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        query_idx, candidates = np.nonzero(upper >= thresholds[:, None])
        upper_bounds = upper[query_idx, candidates]
        order = np.lexsort((-upper_bounds, query_idx))
        return query_idx[order], candidates[order], upper_bounds[order]

    def _read(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        k: int,
        query_ids: np.ndarray | None,
    ) -> Matches:
        """Compute exact scores. Only a vector's first ``k`` ids, excluding the query's own, can enter the top k."""
        scores = inner_products(queries[query_idx], self.exact[vector_idx])
        id_starts = self._first_ids[vector_idx]
        pair_idx, positions = expand_ranges(
            id_starts, id_starts + np.minimum(self.copies[vector_idx], k + 1)
        )
        ids = self.ids[positions]
        not_self = (
            np.ones(len(ids), bool)
            if query_ids is None
            else ids != query_ids[query_idx[pair_idx]]
        )
        return Matches(
            query_idx[pair_idx[not_self]],
            ids[not_self],
            scores[pair_idx[not_self]],
            len(vector_idx),
        )
