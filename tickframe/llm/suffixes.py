"""Suffix sorting by hash comparison, for many small groups of suffixes at once.

Two suffixes are compared through their longest common extension, which a binary
search over polynomial prefix hashes finds in a logarithmic number of look-ups. A
bottom-up mergesort puts the suffixes in order; every merge of every group runs in
the same numpy calls. Neighbours that hash alike are compared byte by byte at the end,
and a collision starts the sort again with another base.
"""

from __future__ import annotations

import numpy as np

from tickframe.llm.prefix import BASE, Prefixes


class _Suffixes:
    """Suffixes of one text that are compared in their first ``length`` bytes."""

    def __init__(self, prefixes: Prefixes, at: np.ndarray, length: int):
        self.prefixes, self.at, self.length = prefixes, at, length
        self.whole = prefixes.raw(at, at + length)
        text = prefixes.text
        words = np.lib.stride_tricks.as_strided(text[: max(0, len(text) - 7)].view(np.uint8), (max(0, len(text) - 7), 8), (1, 1))
        self.head = words[at].view(">u8").ravel().astype(np.uint64) if length >= 8 else np.zeros(len(at), np.uint64)

    def before(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix x sorts before suffix y, or beside it where ``or_equal`` says so."""
        head_x, head_y = self.head[x], self.head[y]
        out = head_x < head_y
        alike = np.flatnonzero(head_x == head_y)
        x, y = x[alike], y[alike]
        same = self.whole[x] == self.whole[y]
        out[alike[same]] = or_equal[alike[same]]
        search = ~same
        out[alike[search]] = self._differ(self.at[x[search]], self.at[y[search]])
        return out

    def _differ(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """For suffixes that differ: skip their common extension, found by binary search; compare what follows."""
        prefixes = self.prefixes
        left = np.full(len(x), self.length)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            same = (left > step) & (prefixes.raw(x, np.minimum(x + step, len(prefixes.text))) == prefixes.raw(y, np.minimum(y + step, len(prefixes.text))))
            x, y, left = (x + step * same, y + step * same, left - step * same)
            step >>= 1
        return prefixes.text[x] < prefixes.text[y]


def _merged(suffixes: _Suffixes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order that sorts the suffixes within each group; a group lies from ``start`` to ``end``."""
    order = np.arange(len(start))
    here, width = order.copy(), 1
    while len(here := here[end[here] - start[here] > width]):  # larger groups than the runs so far
        first, after = start[here], end[here]
        run = (here - first) // width
        base = first + (run ^ 1) * width
        use = base < after  # the others have no run beside them
        own, base, after, second = here[use], base[use], after[use], (run[use] & 1).astype(bool)
        lo, hi = base.copy(), np.minimum(base + width, after)
        open_ = np.arange(len(own))
        while len(open_):
            mid = (lo[open_] + hi[open_]) // 2
            less = suffixes.before(order[mid], order[own[open_]], second[open_])
            lo[open_] = np.where(less, mid + 1, lo[open_])
            hi[open_] = np.where(less, hi[open_], mid)
            open_ = open_[lo[open_] < hi[open_]]
        order[np.where(second, own - width, own) + lo - base] = order[own]
        width *= 2
    return order


def equal_pieces(text: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Number the suffixes at ``at`` so that two get the same number exactly if they are
    of one group and agree in their first ``length`` bytes."""
    if not len(at):
        return np.empty(0, np.int64)
    by_group = np.argsort(group, kind="stable")
    at, group = at[by_group], group[by_group]
    edge = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[edge, len(at)])
    start, end = np.repeat(edge, sizes), np.repeat(edge + sizes, sizes)
    bytes_at = np.lib.stride_tricks.sliding_window_view(text, length)
    base = BASE
    while True:
        prefixes = Prefixes(text, base)
        order = _merged(_Suffixes(prefixes, at, length), start, end)
        a, b = at[order[:-1]], at[order[1:]]
        alike = (prefixes.raw(a, a + length) == prefixes.raw(b, b + length)) & (group[1:] == group[:-1])
        check = np.flatnonzero(alike)
        if all((bytes_at[a[c]] == bytes_at[b[c]]).all() for c in np.array_split(check, len(check) // 100_000 + 1)):
            break
        base = (base * 5 + 8) % (1 << 64) | 1
    number = np.empty(len(at), np.int64)
    number[by_group[order]] = np.cumsum(np.r_[True, ~alike]) - 1
    return number
