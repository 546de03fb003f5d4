"""Which lengths to put together so that few sequences hold them all.

A pattern says how many pieces of each length share one sequence. A linear
program over patterns minimises the number of sequences. Its columns are
generated as needed: with the prices of the current solution, a knapsack finds
the pattern worth most, until none is worth more than a sequence. The counts
are then rounded down, and the few pieces left are packed longest first.

The work depends on the number of different lengths only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]  # (length, pieces of that length), longest first


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of ``sizes`` that fits into ``room``."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for free in range(1, room + 1):
        fits = np.searchsorted(sizes, free, "right")
        value[free] = value[free - 1]
        if fits:
            worth = prices[:fits] + value[free - sizes[:fits]]
            best = int(worth.argmax())
            if worth[best] > value[free]:
                value[free], taken[free] = worth[best], best
    counts, free = np.zeros(len(sizes)), room
    while free > 0:
        if taken[free] < 0:
            free -= 1
        else:
            counts[taken[free]] += 1
            free -= sizes[taken[free]]
    return value[room], counts


def _linear_program(sizes: np.ndarray, demand: np.ndarray, room: int,
                    gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, by the revised simplex method."""
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    uses = inverse @ demand
    least = sizes @ demand / room  # sequences if nothing were wasted
    while uses.sum() > (1 + gap) * least:
        worth, column = _best_pattern(sizes, inverse.sum(axis=0), room)
        if worth <= 1 + gap:  # no solution can be better by more than this share
            break
        change = inverse @ column
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, uses


def _longest_first(left: Counter, room: int) -> Counter:
    """Patterns for a few pieces: each sequence takes the longest that still fits."""
    patterns: Counter = Counter()
    lengths = sorted((length for length in left if left[length] > 0), reverse=True)
    while lengths:
        free, chosen = room, []
        for length in lengths:
            if n := min(left[length], free // length):
                chosen.append((length, n))
                free -= n * length
        times = min(left[length] // n for length, n in chosen)
        patterns[tuple(chosen)] += times
        for length, n in chosen:
            left[length] -= n * times
        lengths = [length for length in lengths if left[length] > 0]
    return patterns


def cutting_stock(pieces: Mapping[int, int], room: int, gap: float = 0.002) -> list[tuple[Pattern, int]]:
    """Patterns and their numbers of sequences for ``pieces``, a map from length to count.

    Lengths are from 1 to ``room``. Every piece gets a place, and patterns hold
    no more pieces than there are.
    """
    if not pieces:
        return []
    sizes = np.array(sorted(pieces))
    columns, uses = _linear_program(sizes, np.array([pieces[int(x)] for x in sizes], float), room, gap)
    found: Counter = Counter()
    left = Counter(pieces)
    for column, n in zip(columns.T, np.floor(uses + 1e-6).astype(int)):
        pattern = tuple((int(length), int(k)) for length, k in zip(sizes[::-1], column[::-1]) if k)
        times = min(int(n), *(left[length] // k for length, k in pattern))
        if times > 0:
            found[pattern] += times
            for length, k in pattern:
                left[length] -= k * times
    return list((found + _longest_first(left, room)).items())
