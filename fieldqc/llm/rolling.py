"""Hashes of any stretch of bytes from one running sum, the same in every process."""

from __future__ import annotations

import numpy as np

# An odd multiplier, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _grown(length: int) -> np.ndarray:
    """Powers of BASE and of its inverse for at least this many positions."""
    global _powers
    if _powers.shape[1] < length:
        factors = np.full((2, max(length, 1 << 20)), BASE, np.uint64)
        factors[1] = pow(BASE, -1, 1 << 64)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class Stretches:
    """Hashes of stretches of one byte array. Equal stretches have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.inverse = _grown(len(data) + 1)[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        # Bytes are mixed first, so that no byte counts as nothing and similar ones differ in many bits.
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * _powers[0, :len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
