"""Suffix arrays by prefix doubling, in numpy, for many short sequences at once."""

from __future__ import annotations

import numpy as np


def suffix_ranks(codes: np.ndarray, ends: np.ndarray, depth: int | None = None, width: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and their ranks by the first 1, 2, 4, ... symbols.

    ``codes`` holds the symbols of all sequences laid end to end and
    ``ends[i]`` the end of the sequence that holds position ``i``; a suffix
    stops there. Equal ranks at level ``k`` mean equal prefixes of ``2**k``
    symbols, or of equal suffixes that are shorter. Only positions whose prefix
    is not yet unique are sorted again. ``depth`` ends the doubling once
    prefixes of so many symbols are told apart. If every code already stands
    for the ``width`` symbols from its position on, doubling starts there.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(n, np.int64)
    new = np.ones(n, bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels = [rank]
    slots = np.arange(n)
    while depth is None or width < depth:
        heads = rank[order[slots]]
        same = np.zeros(len(slots), bool)
        same[1:] = heads[1:] == heads[:-1]
        same[:-1] |= same[1:]
        slots, heads = slots[same], heads[same]
        if not len(slots):
            break
        at = order[slots]
        after = at + width
        inside = after < ends[at]
        after = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(heads * (n + 1) + after)
        at, after = at[by], after[by]
        order[slots] = at
        new = np.ones(len(slots), bool)
        new[1:] = (heads[1:] != heads[:-1]) | (after[1:] != after[:-1])
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        levels.append(rank)
        width *= 2
    return order, levels


def common_prefixes(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a[i]`` and
    ``b[i]``, two positions of one sequence whose symbols no other sequence has."""
    start, last = a, len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        equal = (a <= last) & (b <= last) & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])
        step = np.where(equal, 1 << level, 0)
        a, b = a + step, b + step
    return a - start
