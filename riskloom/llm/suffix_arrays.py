"""Suffix arrays over word IDs, with maximal exact match search for a query sequence.

Positive IDs are words. Any other value is a sentinel that never matches; it marks the end of a text or a word
missing from the other sequence. Every sequence must start and end with a sentinel.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import expand_ranges, lengths_to_offsets


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array in which ``order`` holds all word positions, sorted by their suffix up to the first sentinel."""

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray) -> "SuffixArray":
        """Build the suffix array by prefix doubling, sorting only the suffixes that are still tied in each pass."""
        sentinels = np.flatnonzero(words <= 0)
        tied = np.flatnonzero(words > 0)
        # Sentinels get unique ranks below all words, so ties never extend past a sentinel.
        ranks = np.empty(len(words), np.int64)
        ranks[sentinels] = np.arange(len(sentinels))
        order = np.empty(len(tied), np.int64)
        slots = np.arange(len(tied))
        keys = words[tied]
        depth = 1
        while len(tied):
            sort_indices = np.argsort(keys)
            tied = tied[sort_indices]
            keys = keys[sort_indices]
            is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            order[slots] = tied
            ranks[tied] = len(sentinels) + np.maximum.accumulate(
                slots * is_group_start[:-1]
            )
            still_tied = ~(is_group_start[:-1] & is_group_start[1:])
            tied, slots = tied[still_tied], slots[still_tied]
            keys = ranks[tied] * len(words) + ranks[tied + depth]
            depth = depth * 2
        return cls(words, order)

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each window of ``query``, return the range of ``order`` whose suffixes have that window as a prefix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is at least the target."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.words[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position in ``query``, the position in ``words`` and the length of each maximal exact match.

        ``starts`` and ``lengths`` define all windows of the query texts; a match contains at least one. A match is
        identified by its first and last windows, which share a diagonal, so longer matches generate no extra pairs.
        """
        low, high = self.ranges(query, starts, lengths)
        starts, lengths, low, high = (
            values[low < high] for values in (starts, lengths, low, high)
        )

        def find_match_boundaries(
            neighbor_offsets: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            window_ids, positions = self._mismatches(
                low, high, neighbor_offsets, query[starts + neighbor_offsets]
            )
            diagonal_order = np.lexsort((positions, positions - starts[window_ids]))
            return window_ids[diagonal_order], positions[diagonal_order]

        first_windows, first_positions = find_match_boundaries(np.full(len(starts), -1))
        last_windows, last_positions = find_match_boundaries(lengths)
        return (
            starts[first_windows],
            first_positions,
            last_positions + lengths[last_windows] - first_positions,
        )

    def _mismatches(
        self, low: np.ndarray, high: np.ndarray, shift: np.ndarray, expected: np.ndarray
    ) -> tuple:
        """Return the range index and position of each occurrence whose word at offset ``shift`` is not ``expected``.

        Identical lookups are deduplicated, so the cost for a text of one repeated word is bounded by its matches.
        """
        unique_lookups, inverse = np.unique(
            np.stack([low, high, shift, expected]), axis=1, return_inverse=True
        )
        lookup_ids, ranks = expand_ranges(unique_lookups[0], unique_lookups[1])
        positions = self.order[ranks]
        neighbors = self.words[positions + unique_lookups[2][lookup_ids]]
        is_mismatch = (neighbors != unique_lookups[3][lookup_ids]) | (neighbors <= 0)
        result_offsets = lengths_to_offsets(
            np.bincount(lookup_ids[is_mismatch], minlength=unique_lookups.shape[1])
        )
        range_ids, result_indices = expand_ranges(
            result_offsets[inverse], result_offsets[inverse + 1]
        )
        return range_ids, positions[is_mismatch][result_indices]
