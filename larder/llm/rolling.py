"""Rolling hashes of all windows of a byte string, from one running sum."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: An odd number, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2 ** 64."""
    return _power_table(base, 1 << max(12, (count - 1).bit_length()))[:count]


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit number for every byte value."""
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


class RollingHash:
    """Hashes of substrings of ``data``: equal strings have equal hashes wherever they stand."""

    def __init__(self, data: bytes, seed: int = 0) -> None:
        self.base = (BASE + 8 * seed) % (1 << 64)
        self.size = len(data)
        terms = byte_values(seed)[np.frombuffer(data, np.uint8)] * powers(self.base, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = powers(pow(self.base, -1, 1 << 64), len(data) + 1)

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each of ``starts``."""
        return (self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]

    def all(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` bytes, in order."""
        count = max(0, self.size - length + 1)
        return (self.sums[length : length + count] - self.sums[:count]) * self.inverse[:count]
