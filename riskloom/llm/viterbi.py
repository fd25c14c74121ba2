"""Streaming Viterbi segmentation of an unbounded character stream into scored vocabulary pieces."""

import math
from collections.abc import Iterable, Mapping

import ahocorasick

# Sentinel (length, score, id) node that precedes the first piece of a stream.
_START_NODE = (0, 0.0, -1)


def build_piece_matcher(
    pieces: Iterable[tuple[str, float, int]],
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that yields (length, score, id) for each match, ordered by end position."""
    matcher = ahocorasick.Automaton()
    for piece, score, piece_id in pieces:
        matcher.add_word(piece, (len(piece), score, piece_id))
    matcher.make_automaton()
    return matcher


class StreamingViterbi:
    """Online Viterbi decoder that emits piece ids as soon as later input cannot change them.

    A path survives only if it ends at the start of a partially matched piece. These boundaries are within
    ``longest_piece`` characters of the end of the input, so text and scores are buffered only for that window.
    Once the backpointers of all surviving paths converge on one boundary, the path up to it is emitted and
    discarded. The output does not depend on how the stream is chunked. Ties go to the path whose later
    pieces are longer. Every character in the stream must also be a single-character piece.

    ``successions`` maps a pair of ids to whether the transition from the first to the second is allowed. It must
    let exactly one path reach each boundary, as BPE merges do. If omitted, all transitions are allowed.
    """

    def __init__(
        self,
        matcher: ahocorasick.Automaton,
        longest_piece: int,
        successions: Mapping | None = None,
    ):
        self._matcher = matcher
        self._longest_piece = longest_piece
        self._successions = successions
        self.window = ""
        self._scores = [0.0]
        self._steps = [_START_NODE]
        self._traced = 0

    @property
    def pending(self) -> int:
        """The number of characters whose piece ids have not been emitted yet."""
        return len(self._steps) - 1

    def feed(self, chunk: str) -> list[int]:
        """Consume a chunk of text and return the newly finalized piece ids."""
        text = self.window + chunk
        scores = self._scores + [-math.inf] * len(chunk)
        backpointers = self._steps
        backpointers += [None] * len(chunk)
        offset = len(backpointers) - len(scores)
        transitions = self._successions
        for last_index, node in self._matcher.iter(text):
            end = last_index + 1
            score = scores[end - node[0]] + node[1]
            if score > scores[end] and (
                transitions is None
                or transitions[backpointers[end + offset - node[0]][2], node[2]]
            ):
                scores[end], backpointers[end + offset] = score, node

        candidate_starts = range(max(len(text) - self._longest_piece + 1, 0), len(text))
        prefix_starts = [
            *(start for start in candidate_starts if self._matcher.match(text[start:])),
            len(text),
        ]
        self.window = text[prefix_starts[0] :]
        self._scores = [score - scores[-1] for score in scores[prefix_starts[0] :]]

        # Paths can take a long time to converge on periodic text. To keep the amortized cost linear,
        # trace back beyond this chunk only when the pending length has doubled.
        traceback_limit = 0 if self.pending >= 2 * self._traced else offset
        survivors = {start + offset for start in prefix_starts}
        while len(survivors) > 1 and (furthest := max(survivors)) > traceback_limit:
            survivors.remove(furthest)
            survivors.add(furthest - backpointers[furthest][0])
        return self._commit(survivors.pop()) if len(survivors) == 1 else []

    def finish(self) -> list[int]:
        """Flush the remaining piece ids and reset the decoder for a new stream."""
        ids = self._commit(self.pending)
        self.window, self._scores, self._steps = "", [0.0], [_START_NODE]
        return ids

    def _commit(self, boundary: int) -> list[int]:
        ids = []
        backpointers = self._steps
        position = boundary
        while position:
            length, _, piece_id = backpointers[position]
            ids.append(piece_id)
            position -= length
        del backpointers[:boundary]
        self._traced = self.pending - self._longest_piece
        return ids[::-1]
