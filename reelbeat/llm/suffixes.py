"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

A suffix is *smaller* if it sorts before the one that starts one place later. Only the leftmost of
each run of smaller suffixes have to be sorted: the pieces of text between them get names in sorted
order, and the string of names, at most half as long, is sorted the same way. One scan up and one
down then induce the place of every other suffix from its right neighbour.
"""

from __future__ import annotations

import numpy as np

# Up to so many letters, a scan handles all suffixes with one first letter together.
FEW_LETTERS = 1000


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in sorted order.

    ``text`` holds non-negative integers, the last of them 0 and the only 0.
    """
    if len(text) < 2:
        return np.arange(len(text))
    step = np.sign(np.diff(text.astype(np.int64)))
    decided = np.append(np.where(step != 0, np.arange(len(step)), len(step)), len(step))
    smaller = np.append(step > 0, True)[np.minimum.accumulate(decided[::-1])[::-1]]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    induce = _induce_by_letter if text.max() < FEW_LETTERS else _induce_singly
    order = induce(text, smaller, leftmost)
    wanted = np.zeros(len(text), bool)
    wanted[leftmost] = True
    pieces = order[wanted[order]]
    names = _name_pieces(text, leftmost, pieces)
    if names.max() + 1 < len(names):
        pieces = leftmost[suffix_array(names)]
    return induce(text, smaller, pieces)


def _name_pieces(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A number for the piece at each of ``leftmost``; equal pieces share one, and numbers follow ``ordered``."""
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    open_pairs, at = np.flatnonzero(same), 0
    while len(open_pairs):
        differ = text[a[open_pairs] + at] != text[b[open_pairs] + at]
        same[open_pairs[differ]] = False
        at += 1
        open_pairs = open_pairs[~differ & (at < length[a[open_pairs]])]
    names = np.zeros(len(text), np.int64)
    names[ordered] = np.append(0, np.cumsum(~same))
    return names[leftmost]


def _induce_by_letter(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from ``seeds``, the leftmost smaller ones in order; one array step per letter and run."""
    letters = int(text.max()) + 1
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.zeros(len(text), np.int64)

    def place(found: np.ndarray, kind: bool, free: np.ndarray, way: int) -> None:
        left = found[found > 0] - 1
        left = left[smaller[left] == kind]
        if len(left):
            left = left[np.argsort(text[left], kind="stable")]
            first = text[left]
            many = np.bincount(first, minlength=letters)
            nth = np.arange(len(left)) - (np.cumsum(many) - many)[first]
            order[free[first] + way * nth] = left
            free += way * many

    seed_ends = np.append(0, np.cumsum(np.bincount(text[seeds], minlength=letters)))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    free = starts.copy()
    for letter in range(letters):
        at = starts[letter]
        while at < free[letter]:
            at, since = free[letter], at
            place(order[since:at].copy(), False, free, 1)
        place(seeds[seed_ends[letter] : seed_ends[letter + 1]], False, free, 1)
    larger_ends, free = free, ends - 1
    for letter in range(letters - 1, -1, -1):
        at = ends[letter] - 1
        while at > free[letter]:
            at, since = free[letter], at
            place(order[at + 1 : since + 1][::-1].copy(), True, free, -1)
        place(order[starts[letter] : larger_ends[letter]][::-1].copy(), True, free, -1)
    order[0] = len(text) - 1
    return order


def _induce_singly(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The same for strings of many letters, where most letters are rare: one suffix at a time."""
    counts = np.bincount(text)
    ends = np.cumsum(counts).tolist()
    starts = (np.cumsum(counts) - counts).tolist()
    # The letter before each suffix if that makes a larger or a smaller suffix, else -1.
    larger_left = np.append(-1, np.where(smaller, -1, text)[:-1]).tolist()
    smaller_left = np.append(-1, np.where(smaller, text, -1)[:-1]).tolist()
    order = [0] * len(text)
    free = ends.copy()
    for i, letter in zip(seeds[::-1].tolist(), text[seeds[::-1]].tolist(), strict=True):
        free[letter] -= 1
        order[free[letter]] = i
    for i in order:  # sees what it adds further on
        letter = larger_left[i]
        if letter >= 0:
            order[starts[letter]] = i - 1
            starts[letter] += 1
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        letter = smaller_left[i]
        if letter >= 0:
            ends[letter] = place = ends[letter] - 1
            order[place] = i - 1
    order[0] = len(order) - 1
    return np.array(order)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start: the suffix sorted just before it (-1 for the first), and the letters both begin with.

    Where two such suffixes follow the same letter, the suffixes one place earlier are neighbours
    too and share one letter more. So only the others are compared letter by letter.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (before <= 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    padded = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    fours = sum(padded[i : n + i] << np.uint64(16 * i) for i in range(4))
    shared = np.zeros(n, np.int64)
    a = np.flatnonzero(fresh & (before >= 0))
    reached = a
    b = before[a]
    while len(a):
        differ = fours[reached] ^ fours[b]
        equal = sum((differ & np.uint64((1 << 16 * i) - 1)) == 0 for i in range(1, 5))
        shared[a] += equal
        on = equal == 4
        a, reached, b = a[on], reached[on] + 4, b[on] + 4
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return before, np.maximum(shared[last] - (at - last), 0)
