"""BPE merge rules expressed as a compatibility check on adjacent pieces.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on ties. The result
is the unique segmentation in which every adjacent pair, when concatenated and re-encoded in isolation, yields the same
two pieces (Berglund and van der Merwe, 2023). This is a pairwise constraint, so Viterbi can enforce it during decoding.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 300_000


class PairCompatibilityCache(dict):
    """Maps a pair of piece ids to whether the second may follow the first. Entries are computed lazily.

    ``id_to_piece`` maps ids to piece strings and ``scores`` maps piece strings to scores. Other ids, such as those of
    raw bytes, never merge.
    """

    def __init__(self, id_to_piece: Mapping[int, str], scores: Mapping[str, float]):
        super().__init__()
        self._spellings = id_to_piece
        self._scores = scores
        self._histories = {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        is_compatible = self[pair] = self._may_follow(*pair)
        return is_compatible

    def _may_follow(self, left: int, right: int) -> bool:
        if right not in self._spellings:
            return True
        _, first_part, _ = self._history(right)[-1]
        return first_part == self._spellings[right] and (
            left not in self._spellings or self._stay_apart(left, right)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether both pieces finish merging without a cross-boundary merge ever taking priority."""
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, head, _ = next(right_states)
            elif left_score > _NO_MERGE_SCORE:
                left_score, _, tail = next(left_states)
            else:
                return True

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return ``(next merge score, first part, last part)`` for each step of merging a piece's characters."""
        if piece_id not in self._histories:
            parts = list(self._spellings[piece_id])
            states = []
            while True:
                merge_scores = [
                    self._scores.get(left + right, _NO_MERGE_SCORE)
                    for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=_NO_MERGE_SCORE)
                states.append((best_score, parts[0], parts[-1]))
                if best_score == _NO_MERGE_SCORE:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece_id] = states
        return self._histories[piece_id]
