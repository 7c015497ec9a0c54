"""Find the maximal repeats around one anchor using an enhanced suffix array.

Suffixes that share a prefix form a longest common prefix (LCP) interval of the suffix array. These
intervals form a tree, which is traversed bottom-up in a single pass with a stack. An interval's prefix
cannot be extended to the right. It is a maximal repeat if it is also left-diverse, meaning that the bytes
preceding its suffixes are not all equal (Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with
Enhanced Suffix Arrays", 2004).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

DIVERSE = -1


class AnchorSite(NamedTuple):
    """One occurrence of an anchor, at byte offset ``at`` in a text and offset ``cut`` in its excerpt.

    The anchor owns repeats that start ``min_before`` to ``max_before`` bytes before its offset and end
    ``min_after`` to ``max_after`` bytes after its offset. The excerpt includes one extra byte on each
    side, except at the text boundaries.
    """

    text_id: int
    at: int
    min_before: int
    max_before: int
    min_after: int
    max_after: int
    cut: int
    excerpt: bytes


class Repeats(NamedTuple):
    """Suffix array of the suffixes that start ``before`` bytes to the left of the sites indexed by ``order``.

    Each entry in ``intervals`` is a maximal repeat ``(length, first, end)`` that occurs at
    ``order[first:end]``. Intervals are in post-order: nested intervals precede their parent.
    """

    before: int
    order: list[int]
    intervals: list[tuple[int, int, int]]


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(one), len(other))
    one, other = one[:size], other[:size]
    if one == other:
        return size
    return size - ((int.from_bytes(one) ^ int.from_bytes(other)).bit_length() + 7) // 8


def left_diverse_intervals(
    lcp: Sequence[int], preceding: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals ``(length, first, end)`` whose suffixes are not all preceded by the same byte.

    ``lcp[i]`` is the LCP length of sorted suffixes ``i`` and ``i + 1``. ``preceding[i]`` is
    the byte before suffix ``i``, or ``DIVERSE`` at the start of a text.
    """
    stack = []
    for index, (length, byte) in enumerate(zip([*lcp, -1], preceding)):
        first = index
        while stack and stack[-1][0] >= length:
            open_length, first, open_byte = stack.pop()
            if open_byte != byte:
                byte = DIVERSE
            if open_length > length and byte == DIVERSE:
                yield open_length, first, index + 1
        stack.append((length, first, byte))


def find_maximal_repeats(
    sites: Sequence[AnchorSite], min_bytes: int
) -> Iterator[Repeats]:
    """Yield all maximal repeats of at least ``min_bytes`` owned by an anchor, given all of its ``sites``.

    The suffix array is sparse: a maximal repeat can only start where the sites' left contexts diverge.
    Suffixes starting there are identical up to the anchor, so their right contexts determine the sort order.
    """
    left_contexts = [
        site.excerpt[max(site.cut - site.max_before - 1, 0) : site.cut][::-1]
        for site in sites
    ]
    left_order, left_lcp = _sort_with_lcp(left_contexts)
    right_order, right_lcp = _sort_with_lcp(
        [site.excerpt[site.cut :] for site in sites]
    )
    rank_by_site = dict(zip(right_order, range(len(sites))))
    sparse_table = _build_sparse_table(right_lcp)

    for before, first, end in left_diverse_intervals(left_lcp, [DIVERSE] * len(sites)):
        ranks = sorted(rank_by_site[idx] for idx in left_order[first:end])
        order = [right_order[rank] for rank in ranks]
        lcp = [
            before + _query_range_min(sparse_table, low, high)
            for low, high in zip(ranks, ranks[1:])
        ]
        preceding = [
            left_contexts[idx][before] if before < len(left_contexts[idx]) else DIVERSE
            for idx in order
        ]
        intervals = [
            (length, low, high)
            for length, low, high in left_diverse_intervals(lcp, preceding)
            if length >= min_bytes
            and _anchor_owns_repeat(sites[order[low]], before, length - before)
        ]
        if intervals:
            yield Repeats(before, order, intervals)


def longest_repeats(repeats: Repeats) -> Iterator[tuple[int, int]]:
    """Yield the index of each site covered by ``repeats``, with the length of its longest repeat."""
    pending, next_idx = [], 0
    for length, first, end in repeats.intervals:
        pending.extend(range(next_idx, end))
        next_idx = end
        while pending and pending[-1] >= first:
            yield repeats.order[pending.pop()], length


def _anchor_owns_repeat(site: AnchorSite, before: int, after: int) -> bool:
    return (
        site.min_before <= before <= site.max_before
        and site.min_after <= after <= site.max_after
    )


def _sort_with_lcp(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Return the indices that sort ``strings`` and the LCP lengths of adjacent sorted strings."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    sorted_strings = [strings[index] for index in order]
    return order, list(map(common_prefix, sorted_strings, sorted_strings[1:]))


def _build_sparse_table(values: list[int]) -> list[list[int]]:
    """Build a range-minimum sparse table: level ``k`` holds the minimum of each window of ``2 ** k`` values."""
    levels = [values]
    while len(levels[-1]) > (step := 1 << len(levels) - 1):
        levels.append(list(map(min, levels[-1], levels[-1][step:])))
    return levels


def _query_range_min(sparse_table: list[list[int]], start: int, end: int) -> int:
    level = (end - start).bit_length() - 1
    return min(sparse_table[level][start], sparse_table[level][end - (1 << level)])
