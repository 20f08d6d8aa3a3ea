"""Score texts with a smoothed bigram model kept as a compact trie.

The trie's first level holds the words, its second what followed each of them.
Both are growing number sequences in Elias-Fano form, in memory-mapped files
split by hash. A successor's number is that of its context in the file followed
by a short code that tells it from the context's other successors. Probabilities
are kept as rounded logarithms.

To keep a very frequent word's successors from filling one file, every context
has ``PARTS`` parts, by the successor's hash. The model first draws the part,
then the successor in it; both are smoothed with the words' own frequencies.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstats.llm import elias_fano
from tabstats.llm.storage import load_arrays, save_arrays, shared_folder
from tabstats.llm.words import mixed, word_hashes

#: Hashes that stand for the end of a text and, as a context, for its start.
END, START = np.uint64(1), np.uint64(2)
#: Parts of a context, bits of a successor's code, and steps of a rounded logarithm (base 10) for each unit.
PARTS, CODE_BITS, STEPS = 16, 28, 20
#: How many words the words' own frequencies count for when a part is drawn.
PRIOR = 2.0
#: Characters of text that are hashed at a time, and words that are counted together.
BLOCK, GATHERED = 2_000_000, 3_000_000
#: Characters of training text for each file of a level, and files that a worker keeps open.
SHARD_TEXT, OPEN_FILES = 16_000_000, 1024


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, each text's followed by its end; the token before each; where each text's tokens begin."""
    words, edges = word_hashes(texts)
    tokens = np.insert(words, edges[1:], END)
    starts = edges + np.arange(len(edges))
    before = np.concatenate([[START], tokens[:-1]])
    before[starts[:-1]] = START
    return tokens, before, starts


def _blocks(column: pa.Array) -> Iterator[list[str | None]]:
    texts, start, size = column.to_pylist(), 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK or i + 1 == len(texts):
            yield texts[start : i + 1]
            start, size = i + 1, 0


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _nodes(context: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The node of a context's part, and the successor's code in it."""
    part = successor >> np.uint64(60)
    return mixed(context ^ (part << np.uint64(3)), 11), successor & np.uint64((1 << CODE_BITS) - 1)


def _rounded(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * np.log10(share)), 0, 255).astype(np.uint8)


def _exact(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (np.arange(256) / -STEPS)[code]


@functools.lru_cache(maxsize=OPEN_FILES)
def _file(path: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, which never changes once written; None if nothing fell to it."""
    try:
        return load_arrays(path)
    except FileNotFoundError:
        return None


class _Level:
    """Files of one level, opened when first needed."""

    def __init__(self, folder: str, name: str, shards: int):
        self.path, self.shards = f"{folder}/{name}", shards

    def look_up(self, keys: np.ndarray, search) -> None:
        """Call ``search`` with each shard's arrays and where the keys that belong to it stand."""
        own = keys % np.uint64(self.shards)
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(self.shards + 1, dtype=np.uint64))
        for shard in np.flatnonzero(np.diff(edges)):
            if arrays := _file(f"{self.path}-{shard}"):
                search(arrays, order[edges[shard] : edges[shard + 1]])


def _sequence(arrays: dict[str, np.ndarray], prefix: str) -> dict[str, np.ndarray]:
    return {k.removeprefix(prefix): v for k, v in arrays.items() if k.startswith(prefix)}


def _word_counts(level: _Level, words: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(words), np.int64)

    def search(arrays: dict[str, np.ndarray], at: np.ndarray) -> None:
        place = elias_fano.find(_sequence(arrays, "words_"), words[at])
        counts[at[place >= 0]] = arrays["counts"][place[place >= 0]]

    level.look_up(words, search)
    return counts


class BigramModel:
    """The files of a trained model, and the totals that smoothing needs."""

    def __init__(self, folder: str, shards: int, tokens: int, distinct: int, in_part: np.ndarray):
        self.folder, self.shards, self.tokens, self.distinct = folder, shards, tokens, distinct
        #: Share of the words' own frequencies in each part.
        self.part_share = (in_part + 1 / PARTS) / (tokens + distinct + 1)

    def levels(self) -> tuple[_Level, _Level]:
        return _Level(self.folder, "words", self.shards), _Level(self.folder, "successors", self.shards)


def _counted(docs: DataFrame, shards: int, pairs: bool) -> DataFrame:
    """Counts of words, or of pairs, gathered by task: a row of packed arrays for each shard."""

    def flush(gathered: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        first, second = (np.concatenate(x) for x in zip(*gathered))
        if pairs:
            # Codes are shorter than hashes, so pairs are sorted by node and code in two steps.
            order = np.lexsort([second, first])
            first, second = first[order], second[order]
            new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
            counts = np.diff(np.append(new, len(first)))
            first, second = first[new], second[new]
        else:
            first, counts = _summed(first, np.ones(len(first), np.int64))
        own = first % np.uint64(shards)
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(shards + 1, dtype=np.uint64))
        for shard in np.flatnonzero(np.diff(edges)):
            at = order[edges[shard] : edges[shard + 1]]
            # A node and its word are written once, with the number of its successors.
            keys, size = np.unique(first[at], return_counts=True)
            packed = [keys.tobytes(), size.astype("<u4").tobytes(), second[at].astype("<u4").tobytes() if pairs else b"", counts[at].astype("<u4").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (int(shard), *packed)], names=["shard", "keys", "sizes", "codes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for texts in _blocks(batch.column(0)):
                tokens, before, _ = tokens_of(texts)
                gathered.append(_nodes(before, tokens) if pairs else (tokens, tokens[:0]))
                size += len(tokens)
                if size >= GATHERED:
                    yield from flush(gathered)
                    gathered, size = [], 0
        if gathered:
            yield from flush(gathered)

    return docs.select("text").mapInArrow(count, "shard bigint, keys binary, sizes binary, codes binary, counts binary")


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table[column].to_pylist()])


def train(docs: DataFrame, shards: int) -> BigramModel:
    """Count the words and pairs of all texts, and write the model's files.

    The driver gets a row of totals for each shard.
    """
    folder = shared_folder(docs.sparkSession, "language-model")

    def write_words(table: pa.Table) -> pa.Table:
        words, counts = _summed(_joined(table, "keys", "<u8"), _joined(table, "counts", "<u4").astype(np.int64))
        arrays = {f"words_{k}": v for k, v in elias_fano.build(words).items()}
        save_arrays(f"{folder}/words-{table['shard'][0]}", arrays | {"counts": counts.astype(np.min_scalar_type(int(counts.max())))})
        parts = np.bincount((words >> np.uint64(60)).astype(np.int64), counts + 1.0, PARTS)
        return pa.table({"tokens": [int(counts.sum())], "distinct": [len(words)], "parts": [parts]})

    totals = _counted(docs, shards, False).groupBy("shard").applyInArrow(write_words, "tokens bigint, distinct bigint, parts array<double>").collect()
    in_part = np.sum([np.zeros(PARTS), *(r.parts for r in totals)], axis=0)
    model = BigramModel(folder, shards, sum(r.tokens for r in totals), sum(r.distinct for r in totals), in_part)

    def write_successors(table: pa.Table) -> pa.Table:
        nodes = np.repeat(_joined(table, "keys", "<u8"), _joined(table, "sizes", "<u4"))
        keys, node = np.unique(nodes, return_inverse=True)
        pairs, counts = _summed(node.astype(np.uint64) << np.uint64(CODE_BITS) | _joined(table, "codes", "<u4"), _joined(table, "counts", "<u4").astype(np.int64))
        owner = (pairs >> np.uint64(CODE_BITS)).astype(np.int64)
        total, kinds = np.bincount(owner, counts, len(keys)), np.bincount(owner, minlength=len(keys))
        arrays = {f"nodes_{k}": v for k, v in elias_fano.build(keys).items()} | {f"pairs_{k}": v for k, v in elias_fano.build(pairs).items()}
        arrays |= {"own": _rounded(counts / (total + kinds)[owner]), "rest": _rounded(kinds / (total + kinds)), "total": total.astype("<u4")}
        save_arrays(f"{folder}/successors-{table['shard'][0]}", arrays)
        return table.slice(0, 1).select(["shard"])

    _counted(docs, shards, True).groupBy("shard").applyInArrow(write_successors, "shard bigint").count()
    return model


def _scores(model: BigramModel, levels: tuple[_Level, _Level], texts: list[str | None]) -> list[np.ndarray]:
    """For each text: tokens, known tokens, log10 probability by frequency alone, and by the model."""
    tokens, before, starts = tokens_of(texts)
    words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    counts = _word_counts(levels[0], words)
    # The start of a text is followed by a word as often as texts end.
    counts[words == START] = counts[words == END].sum()
    known, seen = counts[place[: len(tokens)]], counts[place[len(tokens) :]]
    single = (known + 1) / (model.tokens + model.distinct + 1)
    node, code = _nodes(before, tokens)
    own, rest, total = np.zeros(len(tokens)), np.ones(len(tokens)), np.zeros(len(tokens))

    def search(arrays: dict[str, np.ndarray], at: np.ndarray) -> None:
        keys, inverse = np.unique(node[at], return_inverse=True)
        context = elias_fano.find(_sequence(arrays, "nodes_"), keys)[inverse]
        at, context = at[context >= 0], context[context >= 0]
        pair = elias_fano.find(_sequence(arrays, "pairs_"), context.astype(np.uint64) << np.uint64(CODE_BITS) | code[at])
        rest[at], total[at] = _exact(arrays["rest"][context]), arrays["total"][context]
        own[at[pair >= 0]] = _exact(arrays["own"][pair[pair >= 0]])

    levels[1].look_up(node, search)
    share = model.part_share[(tokens >> np.uint64(60)).astype(np.int64)]
    part = (total + PRIOR * share) / (seen + PRIOR)
    both = part * (own + rest * single / share)
    sums = [np.add.reduceat(x, starts[:-1]) for x in ((known > 0).astype(np.int64), np.log10(single), np.log10(both))]
    return [np.diff(starts), *sums]


def score_texts(docs: DataFrame, training: Column, shards: int = 0) -> DataFrame:
    """Add a column ``model`` with each text's log10 probability under a model of the ``training`` rows.

    Tokens are the words between white space, with A-Z lower-cased, and the end
    of the text. ``model`` holds ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (by the words' frequencies alone,
    plus one) and ``score`` (by the bigram model). A null or empty text is its
    end alone. Rows for which ``training`` is null don't train. Repeated rows
    count again; other columns stay as they are; an empty table gives an empty
    result. ``shards`` is the number of files of a level; by default it
    grows with the training text, so that the counts joined by one task don't.
    """
    known = docs.where(training)
    shards = shards or (known.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0) // SHARD_TEXT + 1
    model = train(known, shards)

    def score(column: pa.Array) -> pa.Array:
        levels = model.levels()
        parts = [_scores(model, levels, texts) for texts in _blocks(column)] or [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2]
        n, known, base, own = (np.concatenate(x) for x in zip(*parts))
        arrays = [n, known, np.full(len(n), model.tokens), base, own]
        return pa.StructArray.from_arrays([pa.array(a) for a in arrays], names=["n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.withColumn("model", F.arrow_udf(score, kind).asNondeterministic()("text"))
