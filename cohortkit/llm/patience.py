"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence

Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the (left, right) positions of matched words in ascending order.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is kept. Each gap
    between anchors is aligned the same way after matching its common prefix and suffix, since words that repeat in
    the full sequence are often unique within a gap. If a gap between two matches has no anchors, words with the same
    frequency on both sides are paired in order.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        l_gap, r_gap = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            # The outer ends of the sequences have no adjacent match, so equal words there do not imply alignment.
            while (
                l_gap
                and r_gap
                and left[l_gap[end]] == right[r_gap[end]]
                and l_gap[end] != range(len(left))[end]
            ):
                pairs.append((l_gap[end], r_gap[end]))
                l_gap, r_gap = l_gap[rest], r_gap[rest]
        l_unique, r_unique = _unique_word_positions(
            left, l_gap
        ), _unique_word_positions(right, r_gap)
        anchors = longest_increasing(
            [
                (pos, r_unique[word])
                for word, pos in l_unique.items()
                if word in r_unique
            ]
        )
        if (
            not anchors
            and l_gap
            and r_gap
            and l_gap.start > 0
            and l_gap.stop < len(left)
        ):
            anchors = longest_increasing(
                _match_equal_frequency_words(
                    _positions_by_word(left, l_gap), _positions_by_word(right, r_gap)
                )
            )
        if anchors:
            pairs += anchors
            before = [(l_gap.start - 1, r_gap.start - 1), *anchors]
            after = [*anchors, (l_gap.stop, r_gap.stop)]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(before, after, strict=True)
            ]
    return sorted(pairs)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second position, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _match_equal_frequency_words(
    left: dict[str, list[int]], right: dict[str, list[int]]
) -> list[Pair]:
    shared = [word for word in left if len(left[word]) == len(right.get(word, ()))]
    return sorted(
        pair for word in shared for pair in zip(left[word], right[word], strict=True)
    )


def _positions_by_word(words: Sequence[str], positions: range) -> dict[str, list[int]]:
    word_positions = defaultdict(list)
    for pos in positions:
        word_positions[words[pos]].append(pos)
    return word_positions


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[pos] for pos in positions)
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}
