"""Passages that recur, exactly or nearly, in other documents.

A passage is compared by its word shingles. Under a hash function, all long
enough passages whose least shingle is the same one form a compact window: that
shingle, and how far the passage may reach to either side before a lesser one
comes. The windows are the nodes of the text's Cartesian tree that are wide
enough, about two for each passage length of text. A passage's key is its least
shingles under two functions, wherever they stand in it, so inserted and deleted
words leave it as it is.

Where documents have a key in common, they are laid over each other there, and the
stretch they share is followed to both ends. Windows within a stretch that
was found need no comparison. First each document is compared with the earliest one
that has the key, then what is left with all others. Only keys and places are
shuffled: shingles stay in files that tasks map into memory.
"""

from __future__ import annotations

import bisect
import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import file_system, load_arrays, memory_mapped, save_arrays, shared_folder, stored
from tabstats.llm.words import mixed, word_hashes

#: Words of a shingle, and characters of text that are worked on at a time.
SHINGLE, BLOCK = 5, 500_000
#: Hash functions, and which two of them make a key.
FUNCTIONS, PAIRS = 4, ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3))
#: Keys of an index shard, on average.
SHARD_KEYS = 1 << 20
#: Windows of one key that are compared with the unmatched ones at a time, and windows that a task gets, on average.
GATHERED, DEALT = 500, 10_000
#: A window: its least shingle's place in a file of shingles and in its text, and what lies around (shingles before it, then all, 16 bits each).
WINDOW = "key bigint, doc_id bigint, file bigint, at bigint, place int, around int"
PART = "doc_id bigint, earlier_id bigint, start bigint, end bigint, alike double"


def shingles_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every shingle of the texts.

    Where one shingle follows itself, as in a word written many times, each one counts by itself.
    """
    words, edges = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(edges))
    n = max(0, len(words) - SHINGLE + 1)
    whole = text[:n] == text[SHINGLE - 1 :] if n else np.zeros(0, bool)
    hashes = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    text, hashes, number = text[:n][whole], hashes[whole], np.arange(whole.sum())
    begins = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(hashes)]
    repeats = number - np.maximum.accumulate(np.where(begins, number, 0))
    return hashes + repeats.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), text, np.flatnonzero(whole) - edges[text]


def least_shingles(values: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Places of the least shingles of all passages of ``width`` shingles, the first of equal ones."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(n.bit_length())
    least = (values >> bits << bits) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    places = (least[text[: n - width + 1] == text[width - 1 :]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # From one passage to the next, the place never goes back.
    return places[np.diff(places, prepend=-1) > 0]


def compact_windows(values: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least shingles of all passages of ``width`` shingles, with the first and last shingle they are least up to.

    A shingle's reach ends at the nearest lesser one on either side. Its
    ancestors in the Cartesian tree have windows at least as wide, so only the
    least shingles themselves need comparing.
    """
    centres, bits = least_shingles(values, text, width), np.uint64(len(values).bit_length())
    start, end = np.searchsorted(text, text[centres]), np.searchsorted(text, text[centres], "right") - 1
    first, last, stack = start.copy(), end.copy(), []
    owner, ranked = text[centres].tolist(), ((values[centres] >> bits << bits) | centres.astype(np.uint64)).tolist()
    for i, (own, value) in enumerate(zip(owner, ranked)):
        while stack and (owner[stack[-1]] != own or ranked[stack[-1]] > value):
            lesser = stack.pop()
            if owner[lesser] == own:
                last[lesser] = centres[i] - 1
        if stack:
            first[i] = centres[stack[-1]] + 1
        stack.append(i)
    return centres, first, last


class _Windows:
    """Least shingles of all passages of some texts, under each hash function."""

    def __init__(self, texts: list[str | None], width: int):
        self.hashes, self.text, self.word = shingles_of(texts)
        self.width, self.functions = width, []
        for function in range(FUNCTIONS):
            centres, first, last = compact_windows(mixed(self.hashes, function), self.text, width)
            keys = mixed(self.hashes[centres], 10 + function)
            # The first shingles of the passages from the first to the last with this least shingle.
            self.functions.append((centres, keys, np.maximum(first, centres - width + 1), np.minimum(last - width + 1, centres)))

    def pairs(self, known: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each pair of functions: keys, first least shingles, and the ends of what passages with both can reach."""
        for number, (one, two) in enumerate(PAIRS):
            (c, k, start, _), (d, m, begin, _) = self.functions[one], self.functions[two]
            starts = np.union1d(start, begin)
            i, j = np.searchsorted(start, starts, "right") - 1, np.searchsorted(begin, starts, "right") - 1
            both = known[one][i] & known[two][j]
            i, j = i[both], j[both]
            low, high = np.minimum(c[i], d[j]), np.maximum(c[i], d[j])
            text = self.text[low]
            first = np.maximum(high - self.width + 1, np.searchsorted(self.text, text))
            last = np.minimum(low + self.width - 1, np.searchsorted(self.text, text, "right") - 1)
            yield mixed(k[i] ^ mixed(m[j], 7), number).view("<i8"), c[i], first, last


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    """A batch's doc_ids and texts, in blocks of limited size."""
    ids, texts, start, size = batch.column(0).to_numpy(), batch.column(1).to_pylist(), 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK or i + 1 == len(texts):
            yield ids[start : i + 1], texts[start : i + 1]
            start, size = i + 1, 0


def _write_index(rows: DataFrame, folder: str) -> int:
    """Write rows of numbers to files in which they are found by their ``key``; returns how many files."""
    rows = stored(rows, "passage-keys")
    columns, shards = rows.columns, max(1, -(-rows.count() // SHARD_KEYS))

    def write(key: tuple, table: pa.Table) -> pa.Table:
        arrays = {c: table[c].to_numpy() for c in columns}
        order = np.argsort(arrays["key"].view("<u8"))
        save_arrays(f"{folder}/{key[0].as_py()}", {c: a[order] for c, a in arrays.items()})
        return pa.table({"shard": [key[0].as_py()]})

    return shards if rows.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard").applyInArrow(write, "shard bigint").count() else 0


@functools.lru_cache(maxsize=1024)
def _shard(path: str) -> dict[str, np.ndarray] | None:
    try:
        return load_arrays(path)
    except FileNotFoundError:
        return None


def _by_shard(folder: str, shards: int, keys: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Each file that holds some of the keys, which ones they are, and their rows there."""
    own = keys.view("<i8") % shards if shards else np.zeros(0, np.int64)
    order = np.argsort(own, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(order) else ():
        if index := _shard(f"{folder}/{own[here[0]]}"):
            listed = index["key"].view("<u8")
            rows = np.minimum(np.searchsorted(listed, keys[here]), len(listed) - 1)
            same = listed[rows] == keys[here]
            yield index, here[same], rows[same]


def _look_up(folder: str, shards: int, keys: np.ndarray) -> np.ndarray:
    """A number of 0 or more for each key that the index holds, and -1 for the others."""
    found = np.full(len(keys), -1)
    for _, here, rows in _by_shard(folder, shards, keys):
        found[here] = rows
    return found


def _rows_of(folder: str, shards: int, keys: np.ndarray, columns: tuple[str, ...]) -> dict[str, np.ndarray]:
    """The columns of each key's row, and whether it has one."""
    rows = {c: np.zeros(len(keys), np.int64) for c in columns} | {"found": np.zeros(len(keys), bool)}
    for index, here, own in _by_shard(folder, shards, keys.view("<u8")):
        rows["found"][here] = True
        for c in columns:
            rows[c][here] = index[c][own]
    return rows


def _repeated_least(texts: DataFrame, width: int, folder: str) -> int:
    """Write an index of the least shingles that more than one text has; returns its number of files."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch):
                hashes, text, _ = shingles_of(block)
                for function in range(FUNCTIONS):
                    places = least_shingles(mixed(hashes, function), text, width)
                    keys = mixed(hashes[places], 10 + function)
                    # Once for each text; texts stay in order among equal keys.
                    order = np.argsort(keys, kind="stable")
                    keys, owner = keys[order], text[places[order]]
                    keys = keys[np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)]]
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view("<i8"))], names=["key"])

    keys = texts.mapInArrow(emit, "key bigint").groupBy("key").agg(F.count("*").alias("n"))
    return _write_index(keys.where("n > 1").select("key"), f"{folder}/least")


def common_part(own: list[int], other: list[int], at: int, at_other: int, most_apart: int) -> tuple[int, int, float]:
    """The part of ``own`` around ``at`` that ``other`` shares, and the similarity of both parts' shingle sets.

    The part ends where more than ``most_apart`` shingles in a row are not shared.
    """

    def reach(values: list[int], known: set[int], centre: int) -> tuple[int, int]:
        first = last = centre
        for i in range(centre - 1, -1, -1):
            if values[i] in known:
                first = i
            elif first - i > most_apart:
                break
        for i in range(centre + 1, len(values)):
            if values[i] in known:
                last = i
            elif i - last > most_apart:
                break
        return first, last

    first, last = reach(own, set(other), at)
    start, end = reach(other, set(own), at_other)
    a, b = set(own[first : last + 1]), set(other[start : end + 1])
    return first, last, len(a & b) / len(a | b)


def _nearest(own: np.ndarray, other: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """For each row's shingles, the place in the other row where the same one stands nearest to ``apart`` places on, or -1.

    Shingle 0 is none.
    """
    span, rows = other.shape[1], np.arange(len(own))[:, None] << 16
    # Row, shingle and place in one number; the places sought lie beside the nearest ones.
    listed = np.sort((rows + other) * span + np.arange(span), axis=1).ravel()
    base = (rows + own) * span
    sought = np.clip(np.arange(own.shape[1]) + apart[:, None], 0, span - 1)
    after = listed.searchsorted(base + sought)
    below, above = listed.take(after - 1, mode="clip") - base, listed.take(after, mode="clip") - base
    # A place of another shingle is out of range.
    upper = (above >= sought) & (above < span) & ((below < 0) | (below >= sought) | (above - sought < sought - below))
    nearest = np.where(upper, above, below)
    return np.where((nearest >= 0) & (nearest < span) & (own > 0), nearest, -1)


def _around(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how long the part around a place is that has no long gaps, and how many shared places it has."""
    places, rows = np.arange(shared.shape[1], dtype=np.int16), np.arange(len(shared))
    shared[rows, at] = True
    latest = np.maximum.accumulate(np.where(shared, places, np.int16(-99)), axis=1)
    begins = shared.copy()
    begins[:, 1:] &= places[1:] - latest[:, :-1] > 2 * SHINGLE + 1
    later = places > at[:, None]
    first = np.where(begins & ~later, places, 0).max(axis=1)
    last = latest[rows, np.where(begins & later, places, len(places)).min(axis=1) - 1]
    return last - first + 1, (shared & (places >= first[:, None]) & (places <= last[:, None])).sum(axis=1)


def may_be_alike(own: np.ndarray, other: np.ndarray, at: np.ndarray, at_other: np.ndarray, width: int, least: float) -> np.ndarray:
    """For each pair of rows, whether :func:`common_part` or :func:`longest_part` can find a long and similar enough part.

    Rows are filled up with zeros. Nothing that they find is ruled out.
    """
    nearest = _nearest(own, other, at_other - at)
    shared = nearest >= 0
    # A part is similar enough if this sum falls by no more than 1 - least from its start to its end.
    sums = (1 + least) * np.cumsum(shared, axis=1) - least * (np.arange(own.shape[1]) + nearest)
    lowest = np.minimum.accumulate(np.where(shared, sums, np.inf), axis=1)[:, : max(0, own.shape[1] - width + 1)]
    may = (shared[:, width - 1 :] & (sums[:, width - 1 :] >= lowest + least - 1 - 1e-6)).any(axis=1)
    rest = np.flatnonzero(~may)
    own, other, at, at_other = own[rest], other[rest], at[rest], at_other[rest]
    length, n = _around(shared[rest], at)
    its_length, its_n = _around(_nearest(other, own, at - at_other) >= 0, at_other)
    ordered, its_ordered = np.sort(own, axis=1), np.sort(other, axis=1)
    recurring = sum(((o[:, 1:] == o[:, :-1]) & (o[:, 1:] > 0)).sum(axis=1) for o in (ordered, its_ordered))
    n = np.minimum(n, its_n)
    may[rest] = (length >= width) & (n >= least * (length + its_length - recurring - n) - 1e-6)
    return may


def longest_part(own: np.ndarray, other: np.ndarray, at: int, at_other: int, width: int, least: float) -> tuple[int, int, float] | None:
    """The longest part of ``own``, of ``width`` shingles or more, that is at least so similar to a part of ``other``.

    Shingles are taken for the same ones where they stand nearest to the places
    that ``at`` and ``at_other`` give them, so an equal part is always found.
    """
    nearest = _nearest(own[None], other[None], np.array([at_other - at]))[0]
    mine = (nearest >= 0).nonzero()[0]
    if len(mine) < least * width:
        return None
    its, number = nearest[mine], np.arange(len(mine))
    shared, length, its_length = (x - x[:, None] + 1 for x in (number, mine, its))
    starts, ends = np.nonzero((length >= width) & (its_length > 0) & (shared >= least * (length + its_length - shared)))
    for i in np.argsort(-length[starts, ends], kind="stable"):
        start, end = starts[i], ends[i]
        x, y = set(own[mine[start] : mine[end] + 1].tolist()), set(other[its[start] : its[end] + 1].tolist())
        if len(x & y) >= least * len(x | y):
            return int(mine[start]), int(mine[end]), len(x & y) / len(x | y)
    return None


class _Texts:
    """The files of shingles, two bytes each; a 0 ends each text."""

    def __init__(self, folder: str):
        self._folder, self._open = folder, {}

    def __call__(self, file: int) -> tuple[np.ndarray, np.ndarray]:
        """A file's shingles, and where its texts end."""
        if file not in self._open:
            if len(self._open) >= 256:
                self._open.clear()
            with memory_mapped(f"{self._folder}/{file}") as data:
                shingles = np.frombuffer(data.read_buffer(), "<u2")
            self._open[file] = shingles, np.flatnonzero(shingles == 0)
        return self._open[file]


class _Comparison:
    """Lays two texts over each other at a place that both have in common."""

    def __init__(self, folder: str, width: int, least: float):
        self.texts, self.width, self.least = _Texts(folder), width, least
        self._laid, self._seen = {}, {}

    def around(self, file: int, at: int, around: int) -> tuple[np.ndarray, int]:
        """The shingles around a window's place, and the place among them."""
        before = around >> 16
        return self.texts(file)[0][at - before : at - before + (around & 0xFFFF)], before

    def promising(self, mine: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> np.ndarray:
        """For each pair of windows, whether they can have a part in common although words were put in or left out."""
        may = np.zeros(len(mine), bool)
        for start in range(0, len(mine), 1000):
            sides = []
            for windows in (mine[start : start + 1000], others[start : start + 1000]):
                around = [self.around(*window) for window in windows]
                rows = np.zeros((len(around), max(len(shingles) for shingles, _ in around)), np.uint16)
                for row, (shingles, _) in zip(rows, around):
                    row[: len(shingles)] = shingles
                sides.append((rows, np.array([before for _, before in around])))
            (own, at), (its, there) = sides
            may[start : start + 1000] = may_be_alike(own, its, at, there, self.width, self.least)
        return may

    def __call__(self, mine: tuple[int, int, int], other: tuple[int, int, int], nearby: bool = True) -> tuple[int, int, float] | None:
        """First and last shingle of the part that both share, from the first window's place, and how alike it is.

        Without ``nearby``, only where no words were put in or left out.
        """
        at, there = mine[1], other[1]
        text, its_text = (int(self.texts(file)[1].searchsorted(place)) for file, place in (mine[:2], other[:2]))
        # Many windows of two texts lay them over each other in the same way.
        laid = mine[0], text, other[0], its_text, at - there
        if laid not in self._laid:
            if len(self._laid) >= 20_000:
                self._laid.clear()
            self._laid[laid] = self._stretches(*laid)
        for starts, stretches in self._laid[laid]:
            number = bisect.bisect_right(starts, at) - 1
            if number >= 0 and at <= stretches[number][1]:
                first, last, alike = stretches[number]
                return first - at, last - at, alike
        return self._nearby(mine, other) if nearby else None

    def _stretches(self, file: int, text: int, its_file: int, its_text: int, apart: int) -> list[tuple[list[int], list[tuple[int, int, float]]]]:
        """Long and similar enough stretches of two texts laid over each other: those without long gaps, then those without any."""
        (own, ends), (its, its_ends) = self.texts(file), self.texts(its_file)
        begin = max(int(ends[text - 1]) + 1 if text else 0, (int(its_ends[its_text - 1]) + 1 if its_text else 0) + apart)
        end = min(int(ends[text]), int(its_ends[its_text]) + apart)
        shared = (own[begin:end] == its[begin - apart : end - apart]).nonzero()[0]
        if len(shared) < self.least * self.width:
            return []
        gaps, found = shared[1:] - shared[:-1], []
        for gap in (2 * SHINGLE + 1, 1):
            breaks = (gaps > gap).nonzero()[0]
            first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(shared) - 1]])
            length, n = shared[last] - shared[first] + 1, last - first + 1
            good = ((length >= self.width) & (n >= self.least * (2 * length - n))).nonzero()[0]
            if len(good):
                starts = (begin + shared[first[good]]).tolist()
                alike = n[good] / (2 * length[good] - n[good])
                found.append((starts, list(zip(starts, (begin + shared[last[good]]).tolist(), alike.tolist()))))
        return found

    def _nearby(self, mine: tuple[int, int, int], other: tuple[int, int, int]) -> tuple[int, int, float] | None:
        """The same for texts with words put in or left out, within the passages that the windows stand for."""
        (own, at), (its, there) = self.around(*mine), self.around(*other)
        key = own.tobytes(), at, its.tobytes(), there
        if key not in self._seen:
            if len(self._seen) >= 20_000:
                self._seen.clear()
            mine, others, part = own.tolist(), its.tolist(), None
            if len(set(mine) & set(others)) >= self.fewest(mine):
                start, end, alike = common_part(mine, others, at, there, 2 * SHINGLE)
                whole = alike >= self.least and end - start + 1 >= self.width
                part = (start, end, alike) if whole else longest_part(own, its, at, there, self.width, self.least)
            self._seen[key] = part and (part[0] - at, part[1] - at, part[2])
        return self._seen[key]

    def fewest(self, own: list[int]) -> float:
        """With fewer shingles in common no part of ``own`` is long and similar enough."""
        return self.least * (self.width - len(own) + len(set(own))) - 1e-6


@functools.lru_cache(maxsize=1)
def _comparison(folder: str, width: int, least: float) -> _Comparison:
    """One for each Python worker, so that its groups share open files and what was compared."""
    return _Comparison(folder, width, least)


def _windows(texts: DataFrame, width: int, folder: str, shards: int) -> DataFrame:
    """All windows whose least shingles other texts have too, in the texts' order; their shingles go to files."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, end = uuid.uuid4().int >> 65, 0
        files, where = file_system(f"{folder}/texts")
        files.create_dir(where, recursive=True)
        with files.open_output_stream(f"{where}/{file}") as out:
            for batch in batches:
                for ids, block in _blocks(batch):
                    found = _Windows(block, width)
                    shingles = np.zeros(len(found.hashes) + len(block), "<u2")
                    shingles[np.arange(len(found.hashes)) + found.text] = np.maximum(mixed(found.hashes, 99) >> np.uint64(48), 1)
                    out.write(shingles.tobytes())
                    known = [_look_up(f"{folder}/least", shards, keys) >= 0 for _, keys, *_ in found.functions]
                    keys, at, first, last = (np.concatenate(c) for c in zip(*found.pairs(known)))
                    order = np.argsort(at, kind="stable")
                    keys, at, first, last = keys[order], at[order], first[order], last[order]
                    text = found.text[at]
                    columns = (keys, ids[text], np.full(len(at), file), end + at + text, found.word[at].astype(np.int32), ((at - first << 16) + last - first + 1).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "file", "at", "place", "around"])
                    end += len(shingles)

    return stored(texts.mapInArrow(emit, WINDOW), "passage-windows")


def _with_earliest(windows: DataFrame, width: int, least: float, folder: str) -> DataFrame:
    """Compare the windows with the earliest document of their key, each text from its start.

    Returns the parts found and, with a null ``start``, the windows that no part covers.
    """
    earliest = windows.groupBy("key").agg(F.min(F.struct("doc_id", "file", "at", "around")).alias("e"), F.max("doc_id").alias("last_id"))
    shards = _write_index(earliest.where("last_id != e.doc_id").select("key", "e.*"), f"{folder}/earliest")

    def follow(windows: list[tuple], alike: _Comparison, apart: set[int] | None) -> tuple[list[tuple], list[int]]:
        """Parts found from the windows that none found before covers, and the rows without one; those ``apart`` (None: all) share straight stretches only."""
        parts, missed, text, first, last = [], [], None, 0, -1
        for row, file, at, around, place, *other in windows:
            if text != (file, at - place):
                text, first, last = (file, at - place), 0, -1
            before, after = around >> 16, (around & 0xFFFF) - (around >> 16) - 1
            if first <= place - min(before, width // 2) and place + min(after, width // 2) <= last:
                continue
            if part := alike((file, at, around), tuple(other[1:]), apart is not None and row not in apart):
                start, end = place + part[0], place + part[1]
                parts.append((row, other[0], start, end, part[2]))
                first, last = (min(first, start), max(last, end)) if start <= last + 1 and end >= first - 1 else (start, end)
            else:
                missed.append(row)
        return parts, missed

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike = _Comparison(f"{folder}/texts", width, least)
        for batch in batches:
            columns = {name: batch.column(name).to_numpy() for name in batch.schema.names}
            others = _rows_of(f"{folder}/earliest", shards, columns["key"], ("doc_id", "file", "at", "around"))
            here = np.flatnonzero((others["found"]) & (others["doc_id"] != columns["doc_id"]))
            own = list(zip(here.tolist(), *(columns[c][here].tolist() for c in ("file", "at", "around", "place")), *(others[c][here].tolist() for c in ("doc_id", "file", "at", "around"))))
            # What straight stretches leave over is looked at in bulk, so that few windows are compared one by one.
            left = set(follow(own, alike, None)[1])
            left = [window for window in own if window[0] in left]
            may = alike.promising([window[1:4] for window in left], [window[6:] for window in left])
            parts, missed = follow(own, alike, {window[0] for window, promising in zip(left, may.tolist()) if not promising})
            yield from _compared(batch, parts, missed, columns)

    return stored(windows.mapInArrow(compare, f"{WINDOW}, earlier_id bigint, start bigint, end bigint, alike double"), "compared-passages")


def _compared(batch: pa.RecordBatch, parts: list[tuple], missed: list[int], columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The parts found in a batch of windows, and the missed windows whose place no part of their text covers."""
    rows, earlier, starts, ends, alike = (np.array(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 5
    at, place, file = columns["at"], columns["place"], columns["file"]
    missed = np.array(missed, np.int64)
    if len(parts) and len(missed):
        # Places in files tell texts apart. The furthest end of the parts that start before a place decides.
        begins, stops = at[rows] - place[rows] + starts, at[rows] - place[rows] + ends
        covered = np.zeros(len(missed), bool)
        for one in np.unique(file[missed]):
            own, order = np.flatnonzero(file[missed] == one), np.flatnonzero(file[rows] == one)
            order = order[np.argsort(begins[order], kind="stable")]
            furthest = np.concatenate([[-1], np.maximum.accumulate(stops[order])]) if len(order) else np.array([-1])
            covered[own] = furthest[np.searchsorted(begins[order], at[missed[own]], "right")] >= at[missed[own]]
        missed = missed[~covered]
    none = len(missed)
    found = [pa.array(np.concatenate([c, np.zeros(none, c.dtype)]), mask=np.arange(len(rows) + none) >= len(rows)) for c in (earlier, starts, ends)]
    found.append(pa.array(np.concatenate([alike.astype(float), np.zeros(none)])))
    kept = batch.take(pa.array(np.concatenate([rows, missed]).astype(np.int64)))
    yield pa.RecordBatch.from_arrays([*kept.columns, *found], names=[*batch.schema.names, "earlier_id", "start", "end", "alike"])


def _with_all(missed: DataFrame, windows: DataFrame, width: int, least: float, folder: str) -> DataFrame:
    """Compare windows with all earlier documents of their key, matched ones too; those of a key are dealt to tasks in portions."""
    shards = _write_index(missed.select("key").distinct(), f"{folder}/missed")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _Comparison(f"{folder}/texts", width, least)
        for batch in batches:
            batch = batch.filter(pa.array(_look_up(f"{folder}/missed", shards, batch.column(0).to_numpy().view("<u8")) >= 0))
            around = (texts.around(*window) for window in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "around"))))
            content = np.array([xxhash.xxh3_64_intdigest(shingles.tobytes(), before) for shingles, before in around], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content.view("<i8"))], names=[*batch.schema.names, "content"])

    # Of windows with the same shingles around them, all but the earliest are settled.
    kinds = stored(windows.mapInArrow(wanted, f"{WINDOW}, content bigint"), "missed-keys").groupBy("key", "content")
    kinds = stored(kinds.agg(F.min(F.struct("doc_id", "file", "at", "around")).alias("e")).select("key", "content", "e.*"), "missed-contents")
    firsts = kinds.select("key", "content", F.col("doc_id").alias("earlier_id"))
    missed = stored(missed.mapInArrow(wanted, f"{WINDOW}, content bigint").join(firsts, ["key", "content"]), "missed-passages")
    start = F.col("place") - F.shiftright("around", 16)
    end = start + F.col("around").bitwiseAND(0xFFFF) - 1
    equal = missed.where("earlier_id < doc_id").select("doc_id", "earlier_id", start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), F.lit(1.0).alias("alike"))

    missed, others = missed.where("earlier_id = doc_id").select(*windows.columns), kinds.drop("content")
    tasks = kinds.count() // DEALT + 1
    # The earliest window of a key was compared before. Beside it and the missed one, there must be a third.
    place = F.struct("doc_id", "file", "at", "around")
    portions = others.groupBy("key").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 2")
    others = others.join(portions.select("key", "earliest"), "key").where(place != F.col("earliest")).drop("earliest")
    portions = portions.select("key", F.ceil(F.col("n") / GATHERED).alias("portions"))
    task = F.pmod(F.xxhash64("key", "portion"), F.lit(tasks).cast("bigint"))
    dealt = others.join(portions, "key").withColumn("portion", F.pmod(F.xxhash64("doc_id", "at"), "portions")).drop("portions").withColumn("task", task)
    everywhere = missed.join(portions, "key").withColumn("portion", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("portions") - 1))).drop("portions").withColumn("task", task)

    def first_alike(pairs: list[tuple], alike: _Comparison) -> Iterator[tuple]:
        """The part that each window shares with the first one that it has such a part with."""
        settled = None
        for (own, other), nearby in zip(pairs, alike.promising([own[2] for own, _ in pairs], [other[1:] for _, other in pairs]).tolist()):
            if own is not settled and (part := alike(own[2], other[1:], nearby)):
                doc_id, place, _ = settled = own
                yield doc_id, other[0], place + part[0], place + part[1], part[2]

    def compare(missed: pa.Table, others: pa.Table) -> pa.Table:
        alike, found, groups = _comparison(f"{folder}/texts", width, least), [], {}
        columns = ("key", "portion", "doc_id", "file", "at", "around")
        for key, portion, *other in sorted(zip(*(others[c].to_pylist() for c in columns))):
            groups.setdefault((key, portion), []).append(tuple(other))
        current, near, alike_ones, waiting = None, [], None, []
        for key, portion, doc_id, file, at, around, place in sorted(zip(*(missed[c].to_pylist() for c in (*columns, "place")))):
            if current != (key, portion):
                current = key, portion
                near, alike_ones = groups.get(current, []), None
            if not near or near[0][0] >= doc_id:
                continue
            alike_ones = alike_ones or _Shared([alike.around(*other[1:])[0] for other in near], width, least)
            window = file, at, around
            others = [near[n] for n in alike_ones(alike.around(*window)[0]).tolist() if near[n][0] < doc_id]
            if others and (part := alike(window, others[0][1:])):
                found.append((doc_id, others[0][0], place + part[0], place + part[1], part[2]))
            else:
                own = doc_id, place, window
                waiting += [(own, other) for other in others[1:]]
            if len(waiting) >= 5000:
                found += first_alike(waiting, alike)
                waiting = []
        found += first_alike(waiting, alike)
        kinds = [pa.int64()] * 4 + [pa.float64()]
        return pa.table([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names=["doc_id", "earlier_id", "start", "end", "alike"])

    return equal.unionByName(everywhere.groupBy("task").cogroup(dealt.groupBy("task")).applyInArrow(compare, PART))


def _dense(shared: np.ndarray, recurs: np.ndarray, width: int, least: float) -> np.ndarray:
    """For each row, whether some part of ``width`` places or more holds the share ``least`` of shared ones.

    Places that are not shared but whose shingle stood there before count for neither side.
    """
    above = np.zeros((len(shared), shared.shape[1] + 1), np.float32)
    above[:, 1:] = np.where(shared, 1 - least, np.where(recurs, 0, -least))
    # The sum must not fall from the part's start to its end.
    sums = np.cumsum(above, axis=1)
    lowest = np.minimum.accumulate(sums[:, : max(0, sums.shape[1] - width)], axis=1)
    return (sums[:, width:] >= lowest - 1e-3).any(axis=1)


def _recurring(window: np.ndarray) -> np.ndarray:
    """Where a shingle stands that stood there before."""
    recurs = np.ones(len(window), bool)
    recurs[np.unique(window, return_index=True)[1]] = False
    return recurs


class _Shared:
    """Which of some windows may have a part that is like one of another window."""

    def __init__(self, windows: list[np.ndarray], width: int, least: float):
        self._width, self._least = width, least
        # Rows of equal length; 0 is no shingle.
        self._windows = np.zeros((len(windows), max(map(len, windows), default=0)), np.uint16)
        for row, window in zip(self._windows, windows):
            row[: len(window)] = window
        order = np.argsort(self._windows, axis=1, kind="stable")
        ordered = np.take_along_axis(self._windows, order, axis=1)
        self._recurs = np.zeros(self._windows.shape, bool)
        np.put_along_axis(self._recurs, order[:, 1:], (ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] > 0), axis=1)
        rows, places = np.nonzero(self._windows)
        order = np.argsort(self._windows[rows, places], kind="stable")
        self._holders, self._shingles = rows[order], self._windows[rows, places][order]

    def __call__(self, window: np.ndarray) -> np.ndarray:
        recurs = _recurring(window)
        first, end = np.searchsorted(self._shingles, window), np.searchsorted(self._shingles, window, "right")
        n = end - first
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        holders = self._holders[places]
        # Most windows have too few shingles in common to be looked at more closely.
        enough = np.bincount(holders, minlength=len(self._windows)) >= self._least * (self._width - recurs.sum()) - 0.01
        rows = np.flatnonzero(enough)
        if not len(rows):
            return rows
        own = np.zeros((len(enough), len(window)), bool)
        own[holders, np.repeat(np.arange(len(window)), n)] = True
        rows = rows[_dense(own[rows], recurs, self._width, self._least)]
        known = np.zeros(1 << 16, bool)
        known[window] = True
        its = known[self._windows[rows]]
        shorter = max(1, int(self._least * (self._width - recurs.sum())))
        dense = _dense(its, self._recurs[rows], shorter, self._least)
        rows, its = rows[dense], its[dense]
        # Of two parts, the smaller one shares even more.
        even = 2 * self._least / (1 + self._least)
        return rows[_dense(own[rows], recurs, self._width, even) | _dense(its, self._recurs[rows], shorter, even)]


def repeated_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    Returns ``doc_id``, ``first_word`` and ``last_word`` (from 0), ``earlier_id``
    (a document with a smaller doc_id that holds it) and ``similarity`` (Jaccard,
    on shingles of five words, of the least similar part). Parts that overlap are
    one passage. The smallest doc_id that holds a passage has no row for it.
    Near passages are found with high probability. Words are
    what white space separates, whatever the case of A-Z. Null, empty and shorter
    texts hold no passages; rows with a null doc_id are left out; rows with one
    doc_id are one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    width = min_words - SHINGLE + 1
    folder = shared_folder(docs.sparkSession, "passage-index")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    windows = _windows(texts, width, folder, _repeated_least(texts, width, folder))
    compared = _with_earliest(windows, width, min_similarity, folder)
    missed = compared.where("start IS NULL").select(*windows.columns)
    parts = compared.where("start IS NOT NULL").select("doc_id", "earlier_id", "start", "end", "alike")
    parts = parts.unionByName(_with_all(missed, windows, width, min_similarity, folder))
    parts = parts.groupBy("doc_id", "start", "end").agg(F.min("earlier_id").alias("earlier_id"), F.min("alike").alias("alike"))
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)) + SHINGLE, F.lit(True))
    runs = parts.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(before))
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("first_word"),
        (F.max("end") + SHINGLE - 1).alias("last_word"),
        F.min("earlier_id").alias("earlier_id"),
        F.min("alike").alias("similarity"),
    ).drop("run")


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, min_similarity: float = 0.8) -> DataFrame:
    """Cut the passages found by :func:`repeated_passages` out of ``text``; their earliest documents keep them.

    Documents stay, even those left empty, and so do other columns. White space
    around a cut passage becomes one line break.
    """
    passages = repeated_passages(docs, min_words, min_similarity)
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word"))).alias("cuts"))
    cuts = cuts.withColumnRenamed("doc_id", "cut_id")

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept = []
        for text, spans in zip(texts.to_pylist(), lists.to_pylist()):
            if text and spans:
                data = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
                space = np.isin(data, [9, 10, 11, 12, 13, 32])
                starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
                encoded, at, rest = text.encode(), 0, []
                for span in spans:
                    rest.append(encoded[at : starts[span["first_word"]]].strip())
                    at = int(ends[span["last_word"]])
                rest.append(encoded[at:].strip())
                text = b"\n".join(r for r in rest if r).decode()
            kept.append(text)
        return pa.array(kept, pa.string())

    joined = docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left")
    shortened = F.arrow_udf(cut, "string")(docs["text"], cuts["cuts"]).alias("text")
    return joined.select(*(shortened if c == "text" else docs[c] for c in docs.columns))
