"""Phrases whose words go together more often than their frequencies suggest.

Frequent words get numbers by frequency, and texts become lists of these
numbers. Two neighbours are a pair; frequent pairs get numbers by frequency in
turn, and the lists go on with those: two neighbouring pairs that share a word
are a phrase of three words, and so on. Pairs are counted in tiles: a tile of two
ranges of numbers that many pairs fall into is a plain array of counts, and the
rest is counted as a sorted list of coordinates. As no part of a frequent phrase is
rarer than the phrase, counting frequent ones only is exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import load_arrays, save_arrays, shared_folder, stored
from tabstats.llm.terms import byte_table, coded_words, text_blocks
from tabstats.llm.words import mixed
from tabstats.operators.numbering import with_row_numbers

#: Numbers to a side of a tile, tiles to a side of the square that can be dense, pairs counted at a time.
TILE, TILES, BLOCK_PAIRS = 256, 256, 1 << 21
#: Entries of an index file on average, and parts that a language's phrases are ranked in at first.
SHARD_ENTRIES, RANKED_PARTS = 1 << 20, 64

_BREAKS = byte_table((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_SEPARATORS = _BREAKS | byte_table((0x09, 0x09), (0x20, 0x20))


def _lang_words(block: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Each word's number among the block's pairs of language and word, those pairs, its stretch of text, and the texts' edges."""
    words = coded_words(block.column("text"), _SEPARATORS, _BREAKS)
    lang = block.column("lang").dictionary_encode()
    size = max(1, len(words.vocabulary))
    keys = np.repeat(lang.indices.to_numpy().astype(np.int64), np.diff(words.edges)) * size + words.codes
    distinct, codes = np.unique(keys, return_inverse=True)
    return codes, lang.dictionary.take(pa.array(distinct // size)), words.vocabulary.take(pa.array(distinct % size)), words.stretches, words.edges


def word_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """How often each word occurs in its language, from ``min_count`` on; a null word has the total of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            codes, langs, words, _, _ = _lang_words(block)
            n = pa.array(np.bincount(codes, minlength=len(words)))
            words = words.cast(pa.binary()).view(pa.string())
            yield pa.RecordBatch.from_arrays([langs, words, n], names=["lang", "word", "n"])
            totals = pa.table({"lang": langs, "n": n}).group_by("lang").aggregate([("n", "sum")]).combine_chunks()
            for total in totals.to_batches():
                yield pa.RecordBatch.from_arrays([total["lang"], pa.nulls(len(total), pa.string()), total["n_sum"]], names=["lang", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("word").isNull() | (F.col("n") >= min_count))


def _word_keys(langs: list[str], words: list[bytes]) -> np.ndarray:
    """A 128-bit hash for each word of a language, as two numbers: its place in an index and a check."""
    # 0xFF occurs in no UTF-8 text.
    digests = b"".join(xxhash.xxh3_128_digest(lang.encode() + b"\xff" + word) for lang, word in zip(langs, words))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place and check of pairs of numbers. Both together tell all pairs apart, as scrambling is one to one."""
    second = second.astype(np.uint64)
    return np.stack([mixed(first.astype(np.uint64) + second * np.uint64(0x9E3779B97F4A7C15)), second], axis=1)


def numbered(counts: DataFrame) -> DataFrame:
    """Give each row a number ``id`` from 1, the highest ``n`` first, and store the table."""
    ranked = with_row_numbers(counts.withColumn("rarity", -F.col("n")), ["rarity"], "id").drop("rarity")
    return stored(ranked, "frequent-phrases")


def build_index(entries: DataFrame, keys) -> tuple[str, int]:
    """Write an index from entries to their ``id``; ``keys`` gives the place and check of an Arrow table's rows.

    Returns the folder of its files, each a sorted array of places, and their number.
    """
    folder = shared_folder(entries.sparkSession, "phrase-index")
    shards = entries.count() // SHARD_ENTRIES + 1

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = keys(batch)
            columns = [pa.array((found[:, 0] % np.uint64(shards)).astype(np.int64)), *(pa.array(found[:, i].copy().view("<i8")) for i in (0, 1)), batch.column("id")]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "place", "check", "id"])

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy().view("<u8")
        order = np.argsort(place)
        place = place[order]
        # Entries with one place, if that ever happens, follow one another; lookups try as many.
        tries = int(np.unique(place, return_counts=True)[1].max())
        arrays = {"place": place, "check": rows["check"].to_numpy().view("<u8")[order], "id": rows["id"].to_numpy()[order], "tries": np.array([tries])}
        save_arrays(f"{folder}/shard-{key[0].as_py()}", arrays)
        return pa.table({"shard": [key[0].as_py()]})

    rows = entries.mapInArrow(with_keys, "shard bigint, place bigint, check bigint, id bigint")
    rows.groupBy("shard").applyInArrow(write, "shard bigint").count()
    return folder, shards


@functools.lru_cache(maxsize=1024)
def _shard(path: str) -> dict[str, np.ndarray] | None:
    try:
        return load_arrays(path)
    except FileNotFoundError:
        return None


def look_up(keys: np.ndarray, index: tuple[str, int]) -> np.ndarray:
    """The ids of keys (place and check), 0 for those that the index doesn't hold."""
    folder, shards = index
    ids = np.zeros(len(keys), np.int64)
    own = (keys[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(order) else []:
        if shard := _shard(f"{folder}/shard-{own[here[0]]}"):
            at = np.searchsorted(shard["place"], keys[here, 0])
            for _ in range(shard["tries"][0]):
                at = np.minimum(at, len(shard["place"]) - 1)
                same = (shard["place"][at] == keys[here, 0]) & (shard["check"][at] == keys[here, 1])
                ids[here[same]] = shard["id"][at[same]]
                at = at + 1
    return ids


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """One list of numbers for each text, of which the ends lie at ``offsets``."""
    buffers = [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(values)]
    return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)], names=["ids"])


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of all lists of a batch in turn, and where each list begins and the last one ends."""
    for batch in batches:
        column = batch.column("ids")
        _, offsets, values = column.buffers()
        offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) // 8
        if offsets[-1] > offsets[0]:
            yield np.frombuffer(values, np.int64, offsets[-1])[offsets[0] :], offsets - offsets[0]


def word_numbers(texts: DataFrame, index: tuple[str, int]) -> DataFrame:
    """Each text as the numbers of its words, with 0 for rare words, at breaks and at its end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            codes, langs, words, stretches, edges = _lang_words(block)
            ids = look_up(_word_keys(langs.to_pylist(), words.to_pylist()), index)[codes]
            breaks = np.flatnonzero(np.diff(stretches, append=-1)) + 1
            yield _lists(np.insert(ids, breaks, 0), edges + np.searchsorted(breaks, edges, "right"))

    return texts.mapInArrow(encode, "ids binary")


def tile_counts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    near = (first < TILE * TILES) & (second < TILE * TILES)
    tile = first[near] // TILE * TILES + second[near] // TILE
    # A tile is dense if it holds half as many pairs as cells.
    dense = np.flatnonzero(np.bincount(tile, minlength=TILES * TILES) >= TILE * TILE // 2)
    slot = np.full(TILES * TILES, -1)
    slot[dense] = np.arange(len(dense))
    slot = slot[tile]
    cells = (slot * TILE + first[near] % TILE) * TILE + second[near] % TILE
    n = np.bincount(cells[slot >= 0], minlength=1)
    found = np.flatnonzero(n)
    tiles = dense[found // (TILE * TILE)] if len(dense) else found[:0]
    counted = (tiles // TILES * TILE + found // TILE % TILE, tiles % TILES * TILE + found % TILE, n[found])

    near[near] = slot >= 0
    first, second = first[~near], second[~near]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[: len(first)])
    coordinates = (first[starts], second[starts], np.diff(starts, append=len(first)))
    return tuple(np.concatenate(both) for both in zip(counted, coordinates))


def pair_counts(lists: DataFrame, min_count: int) -> DataFrame:
    """Neighbours in lists of numbers, 0 left out, that occur at least ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _ in _numbers(batches):
            for start in range(0, len(ids), BLOCK_PAIRS):
                block = ids[start : start + BLOCK_PAIRS + 1]
                both = (block[:-1] > 0) & (block[1:] > 0)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in tile_counts(block[:-1][both], block[1:][both])], names=["first", "second", "n"])

    counts = lists.mapInArrow(count, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def pair_numbers(lists: DataFrame, index: tuple[str, int]) -> DataFrame:
    """Each list with the number of the pair that starts at a place instead of the place's own."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets in _numbers(batches):
            pairs = np.zeros(len(ids), np.int64)
            both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            for start in range(0, len(both), BLOCK_PAIRS // 2):
                here = both[start : start + BLOCK_PAIRS // 2]
                pairs[here] = look_up(_pair_keys(ids[here], ids[here + 1]), index)
            yield _lists(pairs, offsets)

    return lists.mapInArrow(encode, "ids binary")


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words of each language in all, and the frequent phrases of one word, of two and so on.

    Phrases have ``lang``, ``words`` and their count ``n``, the counts of what they begin and end with
    by number of words (``heads``, ``tails``), an ``id``, and the ids of their parts without the last and the first word.
    """
    counts = stored(word_counts(texts, min_count), "word-counts")
    words = numbered(counts.where("word is not null"))
    phrases = [words.select("id", "lang", F.array("word").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"), "n")]
    lists = word_numbers(texts, build_index(words, lambda rows: _word_keys(rows.column("lang").to_pylist(), [w.encode() for w in rows.column("word").to_pylist()])))
    for length in range(2, max_words + 1):
        lists = stored(lists, "phrase-lists")
        pairs = numbered(pair_counts(lists, min_count))
        starts = phrases[-1].select(F.col("id").alias("first"), "lang", "words", "heads")
        ends = phrases[-1].select(F.col("id").alias("second"), F.element_at("words", -1).alias("last"), "tails")
        longer = pairs.join(starts, "first").join(ends, "second")
        longer = longer.withColumn("words", F.concat("words", F.array("last"))).drop("last")
        phrases.append(stored(longer.withColumn("heads", F.concat("heads", F.array("n"))).withColumn("tails", F.concat("tails", F.array("n"))), "phrases"))
        if length < max_words:
            lists = pair_numbers(lists, build_index(pairs, lambda rows: _pair_keys(rows.column("first").to_numpy(), rows.column("second").to_numpy())))
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    return totals, phrases


def _weakest_cut(length: int) -> F.Column:
    """The cut with the lowest score, the earliest of equal ones: ``(score, k, l, r)``."""
    cuts = []
    for k in range(1, length):
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.expr(f"2000000 * cast(n as decimal(19, 0)) div (heads[{k - 1}] + tails[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The phrases of two to ``max_words`` words that hold together best, for each ``lang`` (null: ``und``).

    A phrase occurs at least ``min_count`` times, overlaps included, without a
    punctuation mark or line end inside. Cut in two, it scores two million
    times its count by the sum of its parts' counts; its weakest cut counts.
    Phrases go if a longer one that contains them occurs at least ``covered_percent`` % as
    often. Returns ``(lang, rank, phrase, a, l, r, n, score)`` with the counts of
    the phrase, of its two parts and of all words, for the first ``top`` of each language by
    score, count and UTF-8 bytes.

    Null and empty texts have no words; each row is a text, however often it
    recurs; other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    totals, phrases = frequent_phrases(texts, min_count, max_words)
    scored = []
    for length in range(2, max_words + 1):
        found = phrases[length - 1].withColumn("cut", _weakest_cut(length))
        if length < max_words:
            # What contains a phrase with more words besides contains it with one more, and that is no rarer.
            longer = phrases[length].select("n", F.explode(F.array("first", "second")).alias("id"))
            found = found.join(longer.groupBy("id").agg(F.max("n").alias("longest")), "id", "left")
            found = found.where(F.col("longest").isNull() | (F.col("longest").cast("decimal(19,0)") * 100 < F.col("n").cast("decimal(19,0)") * covered_percent))
        scored.append(found.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    scored = functools.reduce(DataFrame.unionByName, scored)
    # Ranked in parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    first = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
