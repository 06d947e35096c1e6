"""A SentencePiece vocabulary as a lattice: the pieces ending at each character and their transition scores."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

NEG_INF = -math.inf
MAX_CACHE_ENTRIES = 1 << 19


class MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: object) -> object:
        self[key] = value = self._compute(key)
        return value


class MatchState(NamedTuple):
    """A state of a lazily built Aho-Corasick automaton, representing the current suffix of the text."""

    # (length, piece, scores keyed by previous piece) for each piece that ends here.
    pieces: tuple[tuple[int, str, Mapping[str, float]], ...]
    # Lengths of the suffixes that are proper prefixes of a piece.
    growing: tuple[int, ...]
    # State transitions, keyed by the next character.
    after: Mapping[str, MatchState]


class PieceModel:
    """Scores segmentations so that the highest-scoring one matches SentencePiece's output.

    In a unigram model, a piece's score is its log-probability. In a BPE model, scores only define merge priority, and
    a segmentation is valid if and only if every adjacent pair is (Berglund and van der Merwe, 2023). A BPE piece
    therefore scores zero if no merge crosses its boundary with the previous piece, and negative infinity otherwise.

    An out-of-vocabulary character is treated as its own piece.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores, self._by_merges = scores, by_merges
        self._prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._unknown_score = min(scores.values(), default=0.0) - 10
        self._merge_steps = MemoDict(self._trace_merges)
        self.longest = max(map(len, scores), default=1)
        self._forget()

    def start(self) -> MatchState:
        if self._remembered > MAX_CACHE_ENTRIES:
            self._forget()
        return self._states[""]

    def _forget(self) -> None:
        self._states = MemoDict(self._state)
        self._chained = MemoDict(lambda piece: MemoDict(partial(self._score, piece)))
        self._remembered = 0

    def _state(self, suffix: str) -> MatchState:
        suffixes = [suffix[start:] for start in range(len(suffix))]
        pieces = tuple(
            (len(s), s, self._chained[s])
            for s in suffixes
            if s in self._scores or len(s) == 1
        )
        prefix_lengths = tuple(len(s) for s in suffixes if s in self._prefixes)
        return MatchState(
            pieces, prefix_lengths, MemoDict(partial(self._advance, suffix))
        )

    def _advance(self, suffix: str, character: str) -> MatchState:
        self._remembered += 1
        suffix += character
        while (
            len(suffix) > 1
            and suffix not in self._scores
            and suffix not in self._prefixes
        ):
            suffix = suffix[1:]
        return self._states[suffix]

    def _score(self, piece: str, previous: str) -> float:
        self._remembered += 1
        if not self._by_merges:
            return self._scores.get(piece, self._unknown_score)
        is_reachable = self._merge_steps[piece][-1][0] == piece
        return (
            0.0
            if is_reachable and (not previous or self._stay_apart(previous, piece))
            else NEG_INF
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and return True if no merge across their boundary takes priority."""
        left_steps = iter(self._merge_steps[left])
        right_steps = iter(self._merge_steps[right])
        (_, last, left_score), (first, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(last + first, NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                first, _, right_score = next(right_steps)
            elif left_score > NEG_INF:
                _, last, left_score = next(left_steps)
            else:
                return True

    def _trace_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of applying BPE to `piece`."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(symbols[i] + symbols[i + 1], NEG_INF)
                for i in range(len(symbols) - 1)
            ]
            best_score = max(scores, default=NEG_INF)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == NEG_INF:
                return steps
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
