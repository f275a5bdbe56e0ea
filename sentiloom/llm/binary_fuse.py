"""Static binary-fuse filters: about nine bits a key, one false hit in 256, no false miss.

Each key owns three slots in neighbouring segments of a byte array, and the three
bytes XOR to the key's fingerprint.
"""

from __future__ import annotations

import math

import numpy as np

from sentiloom.llm.span_hash import mix


def _layout(keys: int) -> tuple[int, int]:
    """Segment length and number of segments for so many keys."""
    length = 1 << max(2, int(math.log(max(keys, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(keys, 2)))
    return length, max(1, math.ceil(keys * factor / length))


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, one row for each, and its fingerprint."""
    h = mix(keys ^ mix(np.full(1, seed + 1, np.uint64)))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64) * length
    low = np.uint64(length - 1)
    places = [first + k * length + ((mix(h + np.uint64(k + 1)) & low).astype(np.int64)) for k in range(3)]
    return np.stack(places), (h & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, bytes]:
    """Seed and slots of a filter that holds the distinct 64-bit ``keys``."""
    length, segments = _layout(len(keys))
    size = (segments + 2) * length
    for seed in range(1000):
        slots, prints = _slots(keys, seed, length, segments)
        order = _peel(slots, size)
        if order is not None:
            break
    else:
        raise RuntimeError("no seed found; are the keys distinct?")
    table = np.zeros(size, np.uint8)
    for members, own in reversed(order):
        # The slots set here are read by no other key of the same round.
        table[own] = 0
        table[own] = prints[members] ^ table[slots[0, members]] ^ table[slots[1, members]] ^ table[slots[2, members]]
    return seed, table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that alone hold one of their slots, with that slot; None if some keys stay."""
    keys = slots.shape[1]
    numbers = np.arange(keys)
    count = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    for row in slots:
        np.bitwise_xor.at(owner, row, numbers)
    order, left = [], keys
    single = np.flatnonzero(count == 1)
    while len(single):
        members, at = np.unique(owner[single], return_index=True)
        order.append((members, single[at]))
        left -= len(members)
        touched = slots[:, members].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(members, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else order


def contains(keys: np.ndarray, held: int, seed: int, table: bytes) -> np.ndarray:
    """Whether each key may be among the ``held`` keys of the filter."""
    slots, prints = _slots(keys, seed, *_layout(held))
    data = np.frombuffer(table, np.uint8)
    return (data[slots[0]] ^ data[slots[1]] ^ data[slots[2]]) == prints
