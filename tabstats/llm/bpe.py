"""Byte-level BPE encoding and decoding of whole corpora.

The merges of a word follow one another: always the lowest-ranked adjacent
pair, leftmost first. A segment tree over the pairs' ranks has that pair at its
root; a merge changes three leaves and their ancestors. The trees of many words
lie side by side in arrays, so each step merges a pair in every word that has
one left. Long words, of which there are few, have trees of their own.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstats.llm.tokens import PieceCache, byte_characters

#: Byte-level BPE's words: contractions, letters, digits and signs with one space before them, white space.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
_NO_PAIR = np.iinfo(np.int64).max
#: Tree nodes that are worked on at a time, bytes from which a word has a tree of its own, and characters of pieces that a cache keeps.
NODES, LONG_WORD, CACHE_CHARS = 1 << 16, 512, 8_000_000


class BytePairCodec(PieceCache):
    """Encoder and decoder for a saved byte-level BPE vocabulary."""

    def __init__(self, path: str):
        super().__init__(cache_chars=CACHE_CHARS)
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary, of_character = saved["model"]["vocab"], byte_characters()
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self._special = {text: np.array([i], "<i4").tobytes() for text, i in special.items()}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split if special else lambda t: [t]
        self._of_byte = np.zeros(256, np.int64)
        for character, byte in of_character.items():
            self._of_byte[byte] = vocabulary[character]
        self._size = max([*vocabulary.values(), *special.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"]]
        pairs = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in merges], np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._rank = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._rank]
        self._rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        spelled = {i: bytes(of_character[c] for c in token) for token, i in vocabulary.items()} | {i: t.encode() for t, i in special.items()}
        ordered = [spelled.get(i, b"") for i in range(self._size)]
        self._lengths = np.array([len(b) for b in ordered], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Leaf of the pair at ``place``: its rank, then its place, as one number; none for unmergeable pairs."""
        pair = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        known = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self._rank[at] * leaves + place, _NO_PAIR)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge pairs in every row until none is left; -1 marks places without a symbol."""
        rows, leaves = symbols.shape
        places = np.arange(leaves)
        after = np.tile(places + 1, (rows, 1))
        before = np.tile(places - 1, (rows, 1))
        # A last column without a symbol stands for both ends of a word.
        symbols = np.concatenate([symbols, np.full((rows, 1), -1)], axis=1)
        tree = np.empty((rows, 2 * leaves), np.int64)
        tree[:, leaves:] = self._leaf(symbols[:, :-1], symbols[:, 1:], places, leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.arange(rows)
        while (row := row[tree[row, 1] != _NO_PAIR]).size:
            rank, at = np.divmod(tree[row, 1], leaves)
            gone = after[row, at]
            follower, previous = after[row, gone], before[row, at]
            symbols[row, at], symbols[row, gone] = self._merged[rank], -1
            after[row, at] = follower
            inner = follower < leaves
            before[row[inner], follower[inner]] = at[inner]
            self._set(tree, row, gone, np.full(len(row), _NO_PAIR))
            self._set(tree, row, at, self._leaf(symbols[row, at], symbols[row, follower], at, leaves))
            led = previous >= 0
            r, p = row[led], previous[led]
            self._set(tree, r, p, self._leaf(symbols[r, p], symbols[r, at[led]], p, leaves))
        return symbols[:, :-1]

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
        """Set one leaf in each row and renew its ancestors."""
        node = place + tree.shape[1] // 2
        tree[row, node] = value
        for _ in range((tree.shape[1] // 2).bit_length() - 1):
            value = np.minimum(value, tree[row, node ^ 1])
            node >>= 1
            tree[row, node] = value

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge pairs in one word until none is left."""
        n, rank_of, size, merged = len(symbols), self._rank_of, self._size, self._merged
        leaves = 1 << (n - 1).bit_length()
        none = len(rank_of) * leaves
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A leaf is the rank of the pair at its place, then the place, as one number.
        tree = [none] * leaves + [rank_of.get(a * size + b, len(rank_of)) * leaves + i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        tree += [none] * (2 * leaves - len(tree))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, value: int) -> None:
            node = place + leaves
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = value if value < other else other
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            follower, previous = after[gone], before[at]
            symbols[at], symbols[gone] = symbol, _ = int(merged[rank]), -1
            after[at] = follower
            put(gone, none)
            if follower < n:
                before[follower] = at
                put(at, rank_of.get(symbol * size + symbols[follower], len(rank_of)) * leaves + at)
            else:
                put(at, none)
            if previous >= 0:
                put(previous, rank_of.get(symbols[previous] * size + symbol, len(rank_of)) * leaves + previous)
        return [s for s in symbols if s >= 0]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of single words, merged side by side with others of about the same length."""
        groups: dict[int, list[tuple[str, bytes]]] = {}
        found = {}
        for word in words:
            spelled = word.encode()
            if len(spelled) > LONG_WORD:
                found[word] = np.array(self._merge_long(self._of_byte[np.frombuffer(spelled, np.uint8)].tolist()), "<i4").tobytes()
                continue
            groups.setdefault(max(2, 1 << (len(spelled) - 1).bit_length()), []).append((word, spelled))
        for leaves, group in groups.items():
            step = max(1, NODES // leaves)
            for start in range(0, len(group), step):
                block = group[start : start + step]
                lengths = np.array([len(b) for _, b in block])
                symbols = np.full((len(block), leaves), -1, np.int64)
                symbols[np.arange(leaves) < lengths[:, None]] = self._of_byte[np.frombuffer(b"".join(b for _, b in block), np.uint8)]
                symbols = self._merge(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<i4").tobytes()
                ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for (word, _), a, b in zip(block, [0, *ends], ends):
                    found[word] = ids[a:b]
        return found

    def ids_of(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece; special tokens' strings are those tokens."""
        marked = {p: self._split_special(p) for p in pieces if any(map(p.__contains__, self._special))}
        words = [[w for part in marked[p][::2] for w in _WORDS(part)] if p in marked else _WORDS(p) for p in pieces]
        ids = self._words(list(set().union(*words)))
        for piece, own in zip(pieces, words):
            if piece in marked:
                yield b"".join(self._special[p] if i % 2 else b"".join(map(ids.__getitem__, _WORDS(p))) for i, p in enumerate(marked[piece]))
            else:
                yield ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> BytePairCodec:
    """One codec for each Python worker, so that its tasks share the cache."""
    return BytePairCodec(path)


def _as_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_text(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column, as an array of integers; null and empty texts have none."""

    def encode(texts: pa.Array) -> pa.Array:
        return _as_lists(list(codec(vocabulary).encode(texts)))

    # Not collapsed into the columns made from it, which would encode again for each.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def encode_and_decode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column as ``ids``, and as ``text`` what they decode to; both are empty for null."""

    def both(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        ids = list(own.encode(texts))
        decoded = pa.array([own.decode(np.frombuffer(i, "<i4")) for i in ids], pa.string())
        return pa.StructArray.from_arrays([_as_lists(ids), decoded], ["ids", "text"])

    return F.arrow_udf(both, "ids array<int>, text string").asNondeterministic()(text)


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of token ids; null for null."""

    def decode(column: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.array([None if x.values is None else own.decode(x.values.to_numpy()) for x in column], pa.string())

    return F.arrow_udf(decode, "string")(ids)
