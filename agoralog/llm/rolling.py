"""Hashes of any substring of a byte array, or of any run of words, in constant time, with numpy."""

from __future__ import annotations

import numpy as np

_M64 = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others (a SplitMix64 step)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mix_one(value: int) -> int:
    """:func:`mix` for one number, taken modulo 2**64."""
    value &= _M64
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & _M64
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & _M64
    return value ^ (value >> 31)


class Rolling:
    """Polynomial hashes modulo 2**64 of the substrings of one byte array.

    Each byte stands for a random 64-bit value that ``seed`` fixes, so equal
    substrings have equal hashes wherever and in whichever task they occur.
    An array of 64-bit hashes, such as those of words, is taken as it is.
    """

    def __init__(self, data: np.ndarray, seed: int):
        if data.dtype == np.uint8:
            table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
            data = table[data]
        base = (0xD1342543DE82EF95 + 8 * seed) & _M64
        self.up = _powers(base, len(data) + 1)
        down = _powers(pow(base, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * down[:-1], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        """Hashes of ``data[start:end]``."""
        return (self.sums[ends] - self.sums[starts]) * self.up[starts]


class _Powers(dict):
    """Powers by their base, worked out once in each process: tasks are sent without them."""

    def __reduce__(self):
        return _Powers, ()


_POWERS = _Powers()


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 21:
            _POWERS[base] = known
    return known[:n]
