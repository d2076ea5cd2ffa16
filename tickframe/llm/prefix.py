"""Polynomial prefix hashes: the hash of any piece of a text from two array look-ups.

Each byte stands for a fixed random 64-bit number c(b). With S(i) the sum of
c(b_j) * base**j over j < i, modulo 2**64, the piece from i to i + n hashes to
(S(i + n) - S(i)) * base**-i, wherever in the text it stands.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_POWERS: dict[int, np.ndarray] = {}
_MOST_KEPT = 1 << 20  # an idle Python worker holds on to what is kept


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo 2**64; those for short texts are kept for the next one."""
    if count > _MOST_KEPT:
        out = np.full(count, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, out=out)
    if len(_POWERS.get(base, ())) < count:
        if len(_POWERS) > 8:
            _POWERS.clear()
        out = np.full(max(count, 1 << 16), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:count]


class Prefixes:
    """Prefix hashes of one text."""

    def __init__(self, text: np.ndarray, base: int = BASE):
        self.text = text
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.take(_CODES, text, out=self.sums[1:], mode="clip")
        self.sums[1:] *= powers(base, len(text))
        np.cumsum(self.sums[1:], out=self.sums[1:])
        self.back = powers(pow(base, -1, 1 << 64), len(text) + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the pieces from ``start`` to ``end``, good for comparing only."""
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def piece(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the pieces from ``start`` to ``end``."""
        return scatter(self.raw(start, end))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all pieces of ``length``."""
        n = len(self.text) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        out = self.sums[length:] - self.sums[:n]
        out *= self.back[:n]
        return scatter(out, out)


def scatter(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """One-to-one mixing, after which high and low bits are equally good."""
    out = np.copy(x) if out is None else out
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
