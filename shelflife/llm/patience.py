"""Patience diff: align two sequences, anchoring on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise

Match = tuple[int, int]


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence of pairs whose second index increases, using patience sorting.

    ``pairs`` must be sorted by first index.
    """
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _places(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[items[position]].append(position)
    return positions


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Match]:
    """Match items that are unique on both sides, falling back to pairing repeated items in order of occurrence."""
    shared = [
        (positions, right[item]) for item, positions in left.items() if item in right
    ]
    unique = [
        (left_pos[0], right_pos[0])
        for left_pos, right_pos in shared
        if len(left_pos) == len(right_pos) == 1
    ]
    return _longest_increasing_subsequence(
        unique
        or sorted(
            pair for left_pos, right_pos in shared for pair in zip(left_pos, right_pos)
        )
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs (i, j) with ``left[i] == right[j]``, increasing in both i and j."""
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i < i_end
            and j < j_end
            and (
                anchors := _find_anchors(
                    _places(left, i, i_end), _places(right, j, j_end)
                )
            )
        ):
            matches += anchors
            for i_next, j_next in [*anchors, (i_end, j_end)]:
                gaps.append((i, i_next, j, j_next))
                i, j = i_next + 1, j_next + 1
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the index range in ``right`` of each run of aligned items that is contiguous in both sequences."""
    blocks: list[range] = []
    previous = None
    for i, j in align(left, right):
        start = blocks.pop().start if previous == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous = (i, j)
    return blocks


def _iter_minimal_windows(
    items: Sequence[Hashable], sizes: Sequence[int], start: int, end: int, min_size: int
) -> Iterator[tuple[tuple, int]]:
    """Yield the shortest window of at least ``min_size`` at each position in ``[start, end)``, with that position."""
    window_size = 0
    for stop in range(start + 1, end + 1):
        window_size += sizes[stop - 1]
        while start < stop and window_size >= min_size:
            yield tuple(items[start:stop]), start
            window_size -= sizes[start]
            start += 1


def find_copied_blocks(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    sizes: Sequence[int],
    min_size: int,
) -> list[range]:
    """Return the index ranges in ``right`` of blocks of at least ``min_size`` that also occur in ``left``.

    ``sizes`` gives the size of each item in ``right``. An alignment preserves order and uses each item once, so it
    misses moved or repeated blocks. These are found in a single pass over the unmatched gaps, since realigning for
    each block would take quadratic time.
    """
    blocks = [
        block
        for block in find_common_blocks(left, right)
        if sum(sizes[block.start : block.stop]) >= min_size
    ]
    item_sizes = dict(zip(right, sizes))
    window_starts = {}
    for window, i in _iter_minimal_windows(
        left, [item_sizes.get(item, min_size) for item in left], 0, len(left), min_size
    ):
        window_starts.setdefault(window, i)
    for prev_block, next_block in pairwise(
        [range(0), *blocks, range(len(right), len(right))]
    ):
        j = prev_block.stop
        for window, start in _iter_minimal_windows(
            right, sizes, prev_block.stop, next_block.start, min_size
        ):
            if start >= j and window in window_starts:
                i, j = window_starts[window], start
                while i < len(left) and j < next_block.start and left[i] == right[j]:
                    i, j = i + 1, j + 1
                blocks.append(range(start, j))
    return sorted(blocks, key=lambda block: block.start)


class PositionIndex:
    """Inverted index of item positions, for aligning a long sequence with many short ones without rescanning it."""

    def __init__(self, items: Sequence[Hashable]):
        self._places = _places(items, 0, len(items))
        self._length = len(items)

    def excerpt(self, other: Sequence[Hashable]) -> list[int]:
        """Return the positions of items shared with ``other``, plus the first position of each gap between them.

        That item is a non-matching placeholder for its gap, so the excerpt aligns exactly like the full sequence.
        """
        shared = [
            position for item in set(other) for position in self._places.get(item, ())
        ]
        return sorted(
            {0, *shared, *(position + 1 for position in shared)} - {self._length}
        )
