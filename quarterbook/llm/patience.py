"""Patience alignment of two sequences, as in Bram Cohen's patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching elements, strictly increasing in both sequences.

    Anchors are the longest increasing subsequence of the elements that occur exactly once in each
    sequence. Gaps between anchors are aligned the same way, since more elements are unique within
    a gap. Matches are extended over equal elements adjacent to an anchor, and a gap without
    anchors falls back to matching its endpoints.
    """
    pairs, gaps = [], [(range(len(a)), range(len(b)))]
    while gaps:
        a_range, b_range = gaps.pop()
        while a_range and b_range and a_range.start and a[a_range[0]] == b[b_range[0]]:
            pairs.append((a_range[0], b_range[0]))
            a_range, b_range = a_range[1:], b_range[1:]
        while (
            a_range
            and b_range
            and a_range.stop < len(a)
            and a[a_range[-1]] == b[b_range[-1]]
        ):
            pairs.append((a_range[-1], b_range[-1]))
            a_range, b_range = a_range[:-1], b_range[:-1]
        if not (a_range and b_range):
            continue

        a_unique, b_unique = _unique_element_positions(
            a, a_range
        ), _unique_element_positions(b, b_range)
        unique_pairs = [
            (pos, b_unique[key]) for key, pos in a_unique.items() if key in b_unique
        ]
        end_pairs = [
            (a_range[end], b_range[end])
            for end in (0, -1)
            if a[a_range[end]] == b[b_range[end]]
        ]
        if anchors := longest_increasing_subsequence(unique_pairs) or end_pairs[:1]:
            pairs += anchors
            bounds = [
                (a_range.start - 1, b_range.start - 1),
                *anchors,
                (a_range.stop, b_range.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_element_positions(
    sequence: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    positions = {}
    for pos in indices:
        positions[sequence[pos]] = None if sequence[pos] in positions else pos
    return {key: pos for key, pos in positions.items() if pos is not None}
