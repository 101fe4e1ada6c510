"""Patience diff of two short sequences of line hashes."""

import bisect
from collections import Counter
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def common_blocks(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges in ``target`` that align with contiguous blocks of ``source``."""
    blocks, previous = [], None
    for i, j in patience_matches(source, target):
        start = blocks.pop().start if previous == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous = i, j
    return blocks


def patience_matches(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, increasing in both sequences.

    The common prefix and suffix are matched first. Remaining lines that occur once on each side are
    used as anchors where their order agrees, and the process repeats on the ranges between anchors.
    """
    matches, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        i, a_end, j, b_end = stack.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:a_end], b[j:b_end])
            )
        ]
        if anchors:
            matches += anchors
            for x, y in [*anchors, (a_end, b_end)]:
                if i < x and j < y:
                    stack.append((i, x, j, y))
                i, j = x + 1, y + 1
    return sorted(matches)


def _find_anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the first index on each side of the rarest shared lines (the unique ones, if any)."""
    a_counts, b_counts = Counter(a), Counter(b)
    totals = {
        line: count + b_counts[line]
        for line, count in a_counts.items()
        if line in b_counts
    }
    min_count = min(totals.values(), default=0)
    return [
        (a.index(line), b.index(line)) for line in totals if totals[line] == min_count
    ]


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence increasing in its second index, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
