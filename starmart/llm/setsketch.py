"""SetSketch registers: exponentially spaced, truncated minima of a set's hash values.

Register i holds the smallest of the set's hash values under the i-th hash
function, as a position on an exponential scale: floor(1 - log_b(minimum)). The
register of a union is the larger of the two registers, so sketches merge; equal
registers become likelier the more two sets share. Groups of registers (bands)
therefore find similar sets, and the numbers of larger, smaller and equal
registers give the likelihood of every possible similarity.
"""

from __future__ import annotations

import math

import numpy as np

#: Scale of the registers; neighbouring values are 2 % apart.
BASE = 1.02

#: 56 bands of 5 registers: two sets of similarity 0.8 share no band once in 3 billion.
BANDS, ROWS = 56, 5
REGISTERS = BANDS * ROWS

_RNG = np.random.default_rng(4)
_FACTORS = _RNG.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_SIMILARITIES = np.linspace(0.0, 1.0, 101)


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketches (sets x REGISTERS, int16) of sets given end to end; no set may be empty."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.empty((REGISTERS, len(offsets) - 1), np.uint32)
    for i in range(REGISTERS):
        low[i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], offsets[:-1])
    minimum = -np.log1p(-(low.T.astype(np.float32) + 0.5) / np.float32(2.0 ** 32 + 512))
    return np.floor(1 - np.log(minimum) / math.log(BASE)).astype(np.int16)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of largest likelihood for pairs of sketches of sets with known sizes.

    With shares u and v of the two sizes and similarity J, a register of the first
    set is larger with probability p(u - v J), where p(x) = -log_b(1 - x (b - 1) / b),
    and likewise for the second.
    """
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = p(u - v * _SIMILARITIES), p(v - u * _SIMILARITIES)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    possible = _SIMILARITIES <= np.minimum(u / v, v / u) + 0.01
    return _SIMILARITIES[np.where(possible, fit, -np.inf).argmax(1)]
