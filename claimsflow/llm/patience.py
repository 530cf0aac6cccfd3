"""Patience diff: align two sequences of lines, anchoring on the lines that are unique in both."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import pairwise, takewhile

# A region's index range in each of the two sequences.
_RangePair = tuple[range, range]


class _LineIndex:
    """Index of each line's positions on both sides of a region."""

    def __init__(
        self, sides: tuple[Sequence[Hashable], Sequence[Hashable]], region: _RangePair
    ):
        self._sides, self._stretch = sides, region
        self._places = defaultdict(set), defaultdict(set)
        for lines, span, positions in zip(sides, region, self._places):
            for pos in span:
                positions[lines[pos]].add(pos)
        self._unique = self._once_on_each_side(
            self._places[0].keys() & self._places[1].keys()
        )

    def narrow(self, region: _RangePair) -> None:
        """Restrict the index to a subregion, in time proportional to the lines dropped."""
        affected_lines = set(self._unique)
        for lines, old, new, positions in zip(
            self._sides, self._stretch, region, self._places
        ):
            for pos in (*range(old.start, new.start), *range(new.stop, old.stop)):
                positions[lines[pos]].remove(pos)
                affected_lines.add(lines[pos])
        self._stretch, self._unique = region, self._once_on_each_side(affected_lines)

    def pairings(self) -> list[tuple[int, int]]:
        """Return the position pairs of lines that occur exactly once on each side.

        If there are none, pair the n-th occurrences of each line instead.
        """
        left_positions, right_positions = self._places
        lines = self._unique or {self._sides[0][pos] for pos in self._stretch[0]}
        pairs_per_line = (
            zip(sorted(left_positions[line]), sorted(right_positions[line]))
            for line in lines
        )
        return sorted(pair for pairs in pairs_per_line for pair in pairs)

    def _once_on_each_side(self, lines: set[Hashable]) -> list[Hashable]:
        left_positions, right_positions = self._places
        return [
            line
            for line in lines
            if len(left_positions[line]) == len(right_positions[line]) == 1
        ]


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as (start in ``left``, start in ``right``, length).

    A region's common prefix and suffix are matched first. Among the remaining lines that occur once
    on each side, the longest common subsequence provides anchors, and the gaps between them are
    processed the same way. If a region has no such lines, repeated lines are paired in order.

    The largest subregion reuses its parent's index, so a line is reindexed only when its region has
    halved in size, even if every step finds just one unique line.
    """
    matches = []
    stack: list[tuple[_RangePair, _LineIndex | None]] = []
    stack.append(((range(len(left)), range(len(right))), None))
    while stack:
        (left_span, right_span), index = stack.pop()
        prefix = _take_matching_pairs(left, right, zip(left_span, right_span))
        left_span = left_span[len(prefix) :]
        right_span = right_span[len(prefix) :]
        suffix = _take_matching_pairs(
            left, right, zip(reversed(left_span), reversed(right_span))
        )
        left_span = left_span[: len(left_span) - len(suffix)]
        right_span = right_span[: len(right_span) - len(suffix)]
        matches += prefix + suffix
        if not (left_span and right_span):
            continue
        if index:
            index.narrow((left_span, right_span))
        else:
            index = _LineIndex((left, right), (left_span, right_span))
        if anchors := _longest_increasing_subsequence(index.pairings()):
            matches += anchors
            bounds = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            gaps = (
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in pairwise(bounds)
            )
            subregions = sorted(
                filter(all, gaps), key=lambda gap: len(gap[0]) + len(gap[1])
            )
            stack += [
                (gap, index if gap is subregions[-1] else None) for gap in subregions
            ]

    blocks: list[tuple[int, int, int]] = []
    for left_pos, right_pos in sorted(matches):
        length = blocks[-1][2] if blocks else 0
        if blocks and blocks[-1][:2] == (left_pos - length, right_pos - length):
            blocks[-1] = (left_pos - length, right_pos - length, length + 1)
        else:
            blocks.append((left_pos, right_pos, 1))
    return blocks


def _take_matching_pairs(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    position_pairs: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the position pairs that precede the first mismatch."""
    return list(takewhile(lambda pair: left[pair[0]] == right[pair[1]], position_pairs))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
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
