"""Token ids of many texts from a saved tokenizer, encoding each word once."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Bytes of texts that are split at a time, and characters of pieces that a cache keeps.
BLOCK, CACHE_CHARS = 8_000_000, 12_000_000
#: White space as tokenizers take it: single bytes, and longer characters by their bytes as one number.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Letters that normalizing leaves as they are, but for their case, with signs behind them.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabularies: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: The same the other way round, for ``str.translate``.
_CHARACTERS = {byte: character for character, byte in byte_characters().items()}


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts start: white space with the word behind it.

    ``data`` holds the texts' UTF-8 one after another and ``edges`` where each one starts, then the end.
    """
    space = _SPACE[data]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    # White space of several bytes may end before a space; no piece starts between the two.
    wide = np.flatnonzero(starts[1:] & (data[:-1] >= 128)) + 1
    last_two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    starts[wide[np.isin(last_two, _WIDE_SPACES) | np.isin(data[wide - 3].astype(np.int64) << 16 | last_two, _WIDE_SPACES)]] = False
    starts[edges[:-1][np.diff(edges) > 0]] = True
    return np.flatnonzero(starts)


class PieceCache:
    """Encodes texts piece by piece: white space with the word behind it.

    No token reaches from a word into the white space behind it, so the pieces'
    ids put together are the text's ids. Each block of texts looks up its
    distinct pieces only. Pieces met before come from a cache.
    When it holds ``cache_chars`` characters it starts afresh, which bounds the
    memory and changes no result.
    """

    def __init__(self, cache_chars: int | None = None):
        self._limit, self._chars, self._cache = CACHE_CHARS if cache_chars is None else cache_chars, 0, {}

    def ids_of(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of each piece."""
        raise NotImplementedError

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """Ids of whole texts (null: none) as little-endian unsigned 32-bit integers."""
        for ids, edges in self.encode_blocks(texts):
            for start, end in zip(edges.tolist(), edges[1:].tolist()):
                yield ids[start:end].tobytes()

    def encode_blocks(self, texts: pa.Array | list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for a block of texts at a time: all their ids, and where each text's ids start, then the end."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        _, edges, data = texts.buffers()
        edges = np.frombuffer(edges, "<i8")[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data, first = np.frombuffer(data or b"", np.uint8), 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + BLOCK, "right")) - 1)
            yield self._block(data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
            first = last

    def _block(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, edges)
        offsets = np.append(starts, len(data)).astype("<i4")
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct, number = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        if self._chars > self._limit:
            self._cache, self._chars = {}, 0
        missing = [p for p in distinct if p not in self._cache]
        self._chars += sum(map(len, missing))
        self._cache.update(zip(missing, self.ids_of(missing)))
        found = list(map(self._cache.__getitem__, distinct))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        lengths = lengths[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(begins[number] - ends[:-1], lengths) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), "<u4")[places], ends[np.searchsorted(starts, edges)]


def _spelled(word: str) -> str:
    """A word as byte-level vocabularies write it."""
    return word.encode().decode("latin-1").translate(_CHARACTERS)


class TextEncoder(PieceCache):
    """Token ids as the tokenizers library gives them, without its special tokens.

    Where the tokenizer cuts plain words from the signs behind them, as
    byte-level ones do, its model gets those words directly, each one once.
    Everything else goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary = self._tokenizer.get_vocab_size()
        # Words come here once, so the model's own cache would only cost time.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        forms = (_spelled, lambda word: _spelled(word.strip().lower()))
        self._form = next((form for form in forms if self._cuts_into(form)), None)
        super().__init__()

    def _cuts_into(self, form: Callable[[str], str]) -> bool:
        """Whether the tokenizer gives its model plain words in this form, and the signs behind them as one word."""
        whole = self._tokenizer
        if not whole.pre_tokenizer or any(_PLAIN("a" + t.content.strip()) for t in whole.get_added_tokens_decoder().values()):
            return False
        for word, signs in ((" École", ".,"), ("straßeAB", "$_)"), (" X", "-"), ("ÿÀÖØöø", "~|`")):
            text = whole.normalizer.normalize_str(word + signs) if whole.normalizer else word + signs
            if [w for w, _ in whole.pre_tokenizer.pre_tokenize_str(text)] != [form(word), signs]:
                return False
        return True

    def ids_of(self, pieces: list[str]) -> Iterator[bytes]:
        plain = [_PLAIN(p) for p in pieces] if self._form else [None] * len(pieces)
        others, known, model = self._whole([p for p, words in zip(pieces, plain) if not words]), {"": b""}, self._tokenizer.model
        for words in plain:
            if not words:
                yield next(others)
                continue
            word, signs = words.groups()
            if word not in known:
                known[word] = array("I", [t.id for t in model.tokenize(self._form(word))]).tobytes()
            if signs not in known:
                known[signs] = array("I", [t.id for t in model.tokenize(signs)]).tobytes()
            yield known[word] + known[signs]

    def _whole(self, pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), 20_000):
            for found in self._tokenizer.encode_batch_fast(pieces[start : start + 20_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, so that its tasks share the cache."""
    return TextEncoder(path)
