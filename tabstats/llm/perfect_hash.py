"""Minimal perfect hashing of 64-bit keys, in arrays that can be memory-mapped."""

from __future__ import annotations

import numpy as np

#: Bits per key on each level, and levels before the rest is kept as a sorted list.
SPREAD, LEVELS = 2, 24


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level puts the keys: a mix of key and level, spread over ``size`` bits."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that number distinct unsigned 64-bit ``keys`` from 0 without gaps.

    Each level keeps the keys that have a bit of their own and passes the others
    on. A key's number is the count of set bits before its own.
    """
    words, sizes = [], []
    for level in range(LEVELS):
        if not len(keys):
            break
        size = -(-SPREAD * len(keys) // 64) * 64
        slots = _slots(keys, level, size)
        alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        keys = keys[~alone[slots.astype(np.int64)]]
    bits = np.concatenate(words) if words else np.zeros(0, "<u8")
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return {"bits": bits, "before": before, "sizes": np.array(sizes, np.int64), "rest": np.sort(keys)}


def look_up(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Numbers of the keys; any number or -1 for keys that the index wasn't built from."""
    found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        slots = _slots(keys[open_], level, size)
        word, bit = start // 64 + (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
        bits = index["bits"][word]
        hit = (bits >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        found[open_[hit]] = (index["before"][word] + below)[hit]
        open_, start = open_[~hit], start + size
    if len(rest := index["rest"]) and len(open_):
        at = np.minimum(np.searchsorted(rest, keys[open_]), len(rest) - 1)
        hit = rest[at] == keys[open_]
        found[open_[hit]] = index["before"][-1] + at[hit]
    return found
