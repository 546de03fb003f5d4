"""Suffix arrays by induced sorting, and the strings they show to be repeated.

Suffixes are sorted by their first ``depth`` bytes at least, which is all that
finding repeats of that length needs. A suffix rises or falls, as it is
smaller or larger than the one after it. Only those that rise after a falling
one are sorted directly. One pass over them induces the order of all falling
suffixes, and a pass back that of all rising ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as a number that sorts like them."""
    found = np.zeros(len(at), np.uint64)
    for k in range(8):
        found = (found << np.uint64(8)) | data[at + k]
    return found


def _sort_directly(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first eight bytes, then, where these are equal, of the next eight."""
    first = np.zeros(len(at), bool)  # whether a place starts a group of equal ones
    first[:1] = True
    for offset in range(0, depth + 8, 8):
        tied = np.flatnonzero(~first | np.r_[~first[1:], False])
        if not len(tied):
            break
        group, words = np.cumsum(first)[tied], _words(data, at[tied] + offset)
        order = np.lexsort((words, group))
        at[tied], words = at[tied][order], words[order]
        first[tied[1:]] |= words[1:] != words[:-1]
    return at


def _induce(text: np.ndarray, follows: np.ndarray, seeds: list[np.ndarray],
            found: list[list[np.ndarray]], order: Iterable[int]) -> list[np.ndarray]:
    """Sorted suffixes of one class for each first byte, from ``seeds``, sorted ones of the other.

    ``follows[i]`` tells whether suffix ``i - 1`` is of the class. Each suffix
    read puts the one before it at the end of that one's byte.
    """
    def read(rows: np.ndarray) -> None:
        rows = rows[follows[rows]] - 1
        if len(rows):
            rows = rows[np.argsort(text[rows], kind="stable")]
            for part in np.split(rows, np.flatnonzero(np.diff(text[rows])) + 1):
                found[text[part[0]]].append(part)

    for byte in order:
        done = 0
        while done < len(found[byte]):
            done, new = len(found[byte]), found[byte][done:]
            read(np.concatenate(new))
        read(seeds[byte])
    return [np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in found]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text``, an array of bytes, sorted by what follows there."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    data = np.concatenate([text, np.zeros(depth + 24, np.uint8)])
    change = np.flatnonzero(text[1:] != text[:-1])  # last places of runs of one byte
    rises = np.repeat(np.r_[text[change + 1] > text[change], False], np.diff(np.r_[-1, change, n - 1]))
    after_rising, after_falling = np.r_[False, rises[:-1]], np.r_[False, ~rises[:-1]]
    turns = _sort_directly(data, np.flatnonzero(rises & after_falling), depth)
    seeds = np.split(turns, np.searchsorted(text[turns], np.arange(1, 256)))
    found: list[list[np.ndarray]] = [[] for _ in range(256)]
    found[text[-1]].append(np.array([n - 1]))
    falling = _induce(text, after_falling, seeds, found, range(256))
    rising = _induce(text, after_rising, [rows[::-1] for rows in falling], [[] for _ in range(256)], range(255, -1, -1))
    return np.concatenate([part for byte in range(256) for part in (falling[byte], rising[byte][::-1])])


def starts_earlier(text: np.ndarray, starts: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether the ``length`` bytes from there also start at an earlier time."""
    time = np.full(len(text), -1)
    time[starts] = times
    order = suffix_array(text, length)
    order = order[time[order] >= 0]
    # Common prefixes are compared in the order of the text, where neighbours lie together.
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    for offset in [*range(0, length - 7, 8), length - 8]:
        at = at[_words(text, at + offset) == _words(text, before[at] + offset)]
    same = np.zeros(len(text), bool)
    same[at] = True
    groups = np.flatnonzero(~same[order])
    first = np.repeat(np.minimum.reduceat(time[order], groups), np.diff(np.r_[groups, len(order)])) if len(order) else order
    found = np.zeros(len(text), bool)
    found[order] = time[order] > first
    return found[starts]
