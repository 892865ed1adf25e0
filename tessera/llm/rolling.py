"""Hashes of any stretches of a byte string, from one pass over it."""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20261101).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * BLOCK_BYTES), _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK_BYTES)


class Stretches:
    """Hashes of stretches of ``data`` that depend on their bytes alone, not on where they lie."""

    def __init__(self, data: bytes):
        n = len(data)
        up, self.down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, dtype=np.uint8)] * up[:n], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash at every position from which ``length`` bytes follow."""
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])
