"""Sorting suffixes of byte strings by hashes of what they have in common.

Prefix sums of a polynomial hash give the hash of any part of a text at once, so
a binary search finds how far two suffixes agree in logarithmic time, and the
next byte decides their order.  A merge sort works on many groups of suffixes at
once.  In the end, neighbours are compared byte by byte; if a collision of hashes
misled the sort, it starts again with another base.
"""

from __future__ import annotations

import numpy as np

BASES = range(0x9E3779B97F4A7C15, 2**64, 2 * 0x632BE59BD9B4E)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class PartHashes:
    """Hashes of the parts of one byte array."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        power = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data), b, np.uint64)))
        self.lift = power(base)
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * power(pow(base, -1, 2**64))[:-1]))

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each start."""
        return (self.sums[start + size] - self.sums[start]) * self.lift[start]


def common_length(hashes: PartHashes, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes from each ``a`` and ``b`` agree, up to ``limit``."""
    found = np.zeros(len(a), np.int64)
    for size in (1 << k for k in reversed(range(int(limit.max(initial=0)).bit_length()))):
        fits = np.flatnonzero(found + size <= limit)
        x, y = a[fits] + found[fits], b[fits] + found[fits]
        found[fits[hashes.of(x, size) == hashes.of(y, size)]] += size
    return found


def sort_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes data[start:end] in each group, and how many bytes each
    has in common with the next one; -1 for the last of a group.

    ``groups`` holds ascending numbers.  A suffix that another one continues comes first.
    """
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.searchsorted(groups, groups)
    size = np.searchsorted(groups, groups, side="right") - first
    place = np.arange(n) - first
    closed = np.append(data, np.uint8(0))
    for base in BASES:
        hashes, order, width = PartHashes(data, base), np.arange(n), 1

        def compared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Common length of suffixes a and b, and whether a comes first; equal ones do."""
            lengths = ends[a] - starts[a], ends[b] - starts[b]
            same = common_length(hashes, starts[a], starts[b], np.minimum(*lengths))
            going = (same < lengths[0]) & (same < lengths[1])
            less = np.where(going, closed[starts[a] + same * going] < closed[starts[b] + same * going],
                            lengths[0] <= lengths[1])
            return same, less

        while width < size.max():
            run = place // width
            low = np.minimum((run ^ 1) * width, size)
            high = np.minimum(low + width, size)
            left, start = run % 2 == 0, low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                own, other = order[open_], order[first[open_] + middle]
                before = np.where(left[open_], own, other), np.where(left[open_], other, own)
                # Equal suffixes keep their order: those of the left run come first.
                own_first = compared(*before)[1] == left[open_]
                high[open_[own_first]] = middle[own_first]
                low[open_[~own_first]] = middle[~own_first] + 1
            moved = np.empty_like(order)
            moved[first + (run // 2) * 2 * width + place % width + low - start] = order
            order, width = moved, 2 * width

        a, b = order[:-1], order[1:]
        same, less = compared(a, b)
        inside = groups[a] == groups[b]
        if (less | ~inside).all() and _agree(data, starts[a], starts[b], np.where(inside, same, 0)):
            return order, np.append(np.where(inside, same, -1), -1)
    raise ArithmeticError("no base tells these suffixes apart")


def _agree(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether the bytes from each a and b are equal for the given sizes."""
    for k in range(int(sizes.max(initial=0))):
        on = sizes > k
        if not np.array_equal(data[a[on] + k], data[b[on] + k]):
            return False
    return True
