"""Hashes of all words of many texts at once."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C1D
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers of an odd number, modulo 2^64."""
    powers = np.ones(1, np.uint64)
    for i in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << i, 1 << 64))])
    return powers


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that all their bits count; one to one for each seed."""
    x = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in turn, and where each text's words begin and the last one's end.

    Words are what ASCII white space separates, with A-Z lower-cased. A word's
    hash is a polynomial over its bytes, read off running sums over all texts.
    """
    encoded = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    bits = max(20, (len(data) - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * _powers(_BASE, bits)[: len(data)])])
    inverse = _powers(pow(_BASE, -1, 1 << 64), bits)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    edges = np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))
    return hashes, edges
