"""Growing sequences of unsigned 64-bit numbers in few bits each, searched many values at a time."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def build(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold distinct, ascending ``values``: low bits side by side, high bits as gaps in unary."""
    n = len(values)
    width = max(0, int(values[-1]).bit_length() - n.bit_length()) if n else 0
    low, high = values & np.uint64((1 << width) - 1), (values >> np.uint64(width)).astype(np.int64)
    places = np.arange(n, dtype=np.int64) * width
    packed, shift = np.zeros(n * width // 64 + 2, np.uint64), (places & 63).astype(np.uint64)
    np.bitwise_or.at(packed, places >> 6, low << shift)
    over = shift + np.uint64(width) > 64
    np.bitwise_or.at(packed, (places[over] >> 6) + 1, low[over] >> (np.uint64(64) - shift[over]))
    ones = np.zeros(-(-(n + (int(high[-1]) if n else 0) + 1) // 64) * 64, bool)
    ones[high + np.arange(n)] = True
    gaps = np.packbits(ones, bitorder="little").view("<u8")
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(gaps).astype(np.int64))])
    return {"low": packed, "gaps": gaps, "zeros": zeros, "shape": np.array([n, width], np.int64)}


def _gap(sequence: dict[str, np.ndarray], number: np.ndarray) -> np.ndarray:
    """Where the zero of each number, from 0, stands among the high bits."""
    word = np.searchsorted(sequence["zeros"], number, "right") - 1
    left = (number - sequence["zeros"][word]).astype(np.int64)
    bits, at = ~sequence["gaps"][word], np.zeros(len(number), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        up = left >= below
        left, at = left - np.where(up, below, 0), at + np.where(up, half, 0)
        bits = np.where(up, bits >> np.uint64(half), bits)
    return 64 * word + at


def find(sequence: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Place of each value in the sequence, -1 for those not in it."""
    n, width = sequence["shape"].tolist()
    found = np.full(len(values), -1, np.int64)
    high = values >> np.uint64(width)
    open_ = np.flatnonzero(high < np.uint64(max(0, int(sequence["zeros"][-1])))) if n else np.zeros(0, np.int64)
    high, low = high[open_].astype(np.int64), values[open_] & np.uint64((1 << width) - 1)
    last = _gap(sequence, high) - high
    at = np.where(high > 0, _gap(sequence, np.maximum(high - 1, 0)) + 1 - high, 0)
    # The values with equal high bits ascend by their low bits: halve the range until it is empty.
    while (left := at < last).any():
        open_, low, last, at = open_[left], low[left], last[left], at[left]
        middle = (at + last) >> 1
        place = middle * width
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        here = sequence["low"][word] >> shift | np.where(shift > 0, sequence["low"][word + 1] << (np.uint64(64) - np.maximum(shift, _ONE)), np.uint64(0))
        here &= np.uint64((1 << width) - 1)
        hit = here == low
        found[open_[hit]] = middle[hit]
        at, last = np.where(here < low, middle + 1, at), np.where(hit, at, np.where(here > low, middle, last))
    return found
