"""The words of many texts at once, as numbers into a list of the distinct ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are taken at a time; a longer text is a block of its own.
BLOCK_BYTES = 8_000_000


class CodedWords(NamedTuple):
    """``vocabulary[codes[i]]`` is word i; words ``edges[t]`` to ``edges[t + 1]`` are those of text t.

    ``stretches`` numbers the stretches of text between breaks, so that words
    with one number follow one another without a break.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    edges: np.ndarray
    stretches: np.ndarray


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """For each of the 256 bytes, whether it lies in one of the ranges (both ends included)."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


def coded_words(texts: pa.Array, separators: np.ndarray, breaks: np.ndarray) -> CodedWords:
    """Lower-case A-Z and take what lies between separators; a null text has no words.

    Both tables come from :func:`byte_table`; breaks are separators too, and a
    line feed has to be one of them.
    """
    encoded = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b"\n" + b"\n".join(encoded).lower() + b"\n", np.uint8)
    apart = separators[data]
    change = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~apart])])
    words = words.dictionary_encode()
    edges = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in encoded)]))
    stretches = np.searchsorted(np.flatnonzero(breaks[data]), starts)
    return CodedWords(words.dictionary, words.indices.to_numpy().astype(np.int64), edges, stretches)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``BLOCK_BYTES`` of text each."""
    for batch in batches:
        sizes = np.cumsum([t.as_buffer().size if t.is_valid else 0 for t in batch.column(text).cast(pa.large_binary())])
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end
