"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

In a unigram model the best path maximizes the sum of piece scores. In a BPE model scores are merge
priorities and are not additive, so the lattice is constrained instead: the BPE result is the unique
segmentation in which every adjacent pair, re-encoded in isolation, yields the same two pieces. One
search therefore reproduces the expected ids for both model types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from math import inf

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0
# Transitions and pair checks are cached lazily. The caches are cleared above this many entries.
MAX_CACHE_ENTRIES = 1_500_000


class _MemoCache(dict):
    """Memoizes a single-argument function. A dict lookup is much cheaper than a function call."""

    __slots__ = ("_function",)

    def __init__(self, func: Callable[[str], object]) -> None:
        self._function = func

    def __missing__(self, key: str) -> object:
        self[key] = result = self._function(key)
        return result


class Lattice:
    """A segmentation lattice defined by the pieces of a vocabulary."""

    def __init__(self, scores: Mapping[str, float], *, is_bpe: bool) -> None:
        self.longest = max(map(len, scores))
        self._is_bpe = is_bpe
        self._scores = scores
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._windows, self._edges, self._entries = (
            _MemoCache(self._window),
            _MemoCache(self._edge),
            0,
        )

    def _edge(self, piece: str) -> tuple[str, int, float, _MemoCache]:
        """Return the piece, its negative start offset, its score and a valid-predecessor lookup."""
        can_follow = _MemoCache(partial(self._survive_merging, right=piece))
        return piece, -len(piece), self._scores.get(piece, self._unknown), can_follow

    def _window(self, text: str) -> tuple[int, list[tuple], _MemoCache]:
        """Return the window's length, suffix edges (longest first) and transitions by character."""
        suffixes = (text[start:] for start in range(len(text)))
        edges = [self._edges[s] for s in suffixes if s in self._scores or len(s) == 1]
        return len(text), edges, _MemoCache(partial(self._slide, text))

    def _slide(self, text: str, char: str) -> tuple[int, list[tuple], _MemoCache]:
        self._entries += 1
        text += char
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        return self._windows[text]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as exactly these pieces. `left` may be empty."""
        self._entries += 1
        get_priority = self._scores.get
        symbols = list(left + right)
        priorities = [get_priority(a + b, -inf) for a, b in zip(symbols, symbols[1:])]
        while priorities and (max_priority := max(priorities)) > -inf:
            i = priorities.index(max_priority)
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i > 0:
                priorities[i - 1] = get_priority(symbols[i - 1] + symbols[i], -inf)
            if i < len(priorities):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([left, right] if left else [right])

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces incrementally. An unknown character is its own piece.

        Only a sliding window of text is kept: the longest suffix that is a prefix of some piece.
        Paths can only be extended from boundaries in this window. Everything before the boundary
        where those paths converge is final, so it is yielded and dropped from the buffer.
        """
        if self._entries > MAX_CACHE_ENTRIES:
            self._forget()
        # For each boundary since the last flush: the best path's last piece and its total score.
        backpointers, path_scores = [""], [0.0]
        is_bpe, flush_threshold, (_, _, transitions) = (
            self._is_bpe,
            self.longest,
            self._windows[""],
        )
        for char in chars:
            window_size, edges, transitions = transitions[char]
            if is_bpe:
                for best_piece, offset, _, can_follow in edges:
                    if can_follow[backpointers[offset]]:
                        break
            else:
                best_score = -inf
                for piece, offset, score, _ in edges:
                    if path_scores[offset] + score > best_score:
                        best_score = path_scores[offset] + score
                        best_piece = piece
                path_scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > flush_threshold:
                convergence_point = _find_convergence_point(backpointers, window_size)
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                flush_threshold = len(backpointers) + max(
                    self.longest, len(backpointers)
                )
        yield from _backtrack(backpointers, len(backpointers) - 1)


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the latest boundary shared by the best paths to all boundaries in the window."""
    frontier = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(frontier) > 1:
        boundary = max(frontier)
        frontier.remove(boundary)
        frontier.add(boundary - len(backpointers[boundary]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return pieces[::-1]
