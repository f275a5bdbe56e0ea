"""64-bit hashes of many pieces of a text buffer at once, in numpy.

The hash of a piece is a polynomial in its bytes modulo 2**64, taken from one
running sum over the buffer, then mixed.  Every byte has a fixed random 64-bit
value, so pieces that differ share a hash about once in 10**18 pairs.
"""

from __future__ import annotations

import functools

import numpy as np

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
#: The same with A-Z valued like a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes handled in one pass, so temporary arrays stay small.
BLOCK = 1 << 19


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each value; a one-to-one map."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash for each ``data[start:end]``; spans ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[j - 1]
        up, down = _powers(1 << int(max(high - low, BLOCK)).bit_length())
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)
