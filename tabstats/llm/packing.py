"""Pack documents into training sequences of a fixed length with little padding.

Documents are cut into pieces no longer than a sequence. How many pieces there
are of each length is a small histogram, whatever the corpus holds. A linear
program over it says how often to use each configuration (a set of lengths that
fit one sequence). Its dual prices come from multiplicative weights and its
configurations from a knapsack. Rounded down, the configurations take most
pieces; the rest fills sequences longest piece first. Pieces then find their places by their number
within their length, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import stored
from tabstats.llm.tokens import text_encoder

#: Rounds of the weights, the part of a length's pieces that one round may take,
#: and how far below the best a configuration's worth may lie.
ROUNDS, STEP, RATE, SLACK = 25, 0.5, 0.03, 0.05
#: How often the program is solved for what rounding down has left.
PASSES = 4
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"


def best_configurations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """For each length, the configuration with it that is worth most; those worth nearly as much as the best.

    A configuration tells how many pieces it holds of each length's index. One
    knapsack table over all room sizes serves all of them.
    """
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        values = best[room - lengths[: fits[room]]] + prices[: fits[room]]
        top = values.argmax()
        if values[top] > best[room - 1]:
            best[room], taken[room] = values[top], top
        else:
            best[room] = best[room - 1]
    # Room that stays empty leads to the next smaller one that a piece fills.
    filled = np.maximum.accumulate(np.where(taken >= 0, np.arange(capacity + 1), 0))
    found = {}
    for first in np.flatnonzero(prices + best[capacity - lengths] >= (1 - SLACK) * best[capacity]).tolist():
        counts, room = {first: 1}, int(filled[capacity - lengths[first]])
        while room:
            item = int(taken[room])
            counts[item] = counts.get(item, 0) + 1
            room = int(filled[room - lengths[item]])
        found[tuple(sorted(counts.items()))] = counts
    return list(found.values())


def fractional_configurations(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, float]:
    """Solve the configuration program nearly: how often to use each configuration.

    Each round buys the configurations that are worth most at the current
    prices, each length up to a part of its demand, then lowers the prices of
    what they hold. At the end all is scaled so that no length is used beyond
    its demand.
    """
    used, bought, prices = np.zeros(len(lengths)), {}, lengths / capacity
    for _ in range(ROUNDS):
        chosen = best_configurations(lengths, prices, capacity)
        times = np.array([min(demand[i] / n for i, n in c.items()) for c in chosen])
        wanted = np.zeros(len(lengths))
        for c, t in zip(chosen, times):
            for i, n in c.items():
                wanted[i] += t * n
        taken = np.zeros(len(lengths))
        for c, t in zip(chosen, times):
            t *= STEP * min(demand[i] / wanted[i] for i in c)
            key = tuple(sorted(c.items()))
            bought[key] = bought.get(key, 0.0) + t
            for i, n in c.items():
                taken[i] += t * n
        used += taken
        prices = prices * np.exp(-RATE * taken / demand)
        if (used >= demand).all():
            break
    return {key: times / max(1.0, max(used[i] / demand[i] for i, _ in key)) for key, times in bought.items()}


def fill_greedily(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> dict[tuple, int]:
    """Fill a sequence with the longest piece that fits, again and again, and use it as often as pieces last.

    Each turn uses up a length, so the time depends on the number of lengths and
    not on that of the pieces.
    """
    left, plan = dict(sorted(zip(range(len(lengths)), demand.tolist()), reverse=True)), {}
    while left := {i: n for i, n in left.items() if n}:
        room, counts = capacity, {}
        for i, n in left.items():
            if fit := min(n, room // int(lengths[i])):
                counts[i] = fit
                room -= fit * int(lengths[i])
        times = min(left[i] // n for i, n in counts.items())
        plan[tuple(counts.items())] = times
        for i, n in counts.items():
            left[i] -= n * times
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (pieces of each length) and how many sequences use each; every piece has one place."""
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    lengths = np.array(sorted(n for n, pieces in histogram.items() if n < capacity and pieces), np.int64)
    demand = np.array([histogram[int(n)] for n in lengths], np.int64)

    def add(configurations: dict[tuple, int]) -> None:
        plan.extend(({int(lengths[i]): n for i, n in key}, times) for key, times in configurations.items())

    for _ in range(PASSES):
        left, chosen = np.flatnonzero(demand), {}
        if not left.size:
            break
        for key, times in fractional_configurations(lengths[left], demand[left], capacity).items():
            key = tuple((int(left[i]), n) for i, n in key)
            if whole := min(int(times), *(int(demand[i]) // n for i, n in key)):
                chosen[key] = whole
                for i, n in key:
                    demand[i] -= n * whole
        add(chosen)
        if not chosen:
            break
    add(fill_greedily(lengths, demand, capacity))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first piece number, first sequence, pieces in a sequence, offset of the first."""
    places: dict[int, list] = {}
    sequence = 0
    for configuration, times in plan:
        offset = 0
        for length, pieces in configuration.items():
            rows = places.setdefault(length, [(0, 0, 1, 0, 0)])
            rows.append((rows[-1][4], sequence, pieces, offset, rows[-1][4] + times * pieces))
            offset += length * pieces
        sequence += times
    return {length: np.array(rows[1:], np.int64) for length, rows in places.items()}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place all documents (null text: empty) in sequences of at most ``capacity`` tokens.

    A document's tokens end with ``end_id``. Only longer documents are cut, into
    pieces of ``capacity`` tokens after a first one that may be shorter. Returns
    per piece ``doc_id``, ``piece`` (from 0), ``start`` in its document,
    ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset`` in the sequence, where pieces lie gapless from
    0. Rows with null or repeated doc_ids are packed like others; other columns
    are ignored; an empty table gives an empty result. The driver gets the
    histogram only, at most ``capacity`` rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids += end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = [column.split()[0] for column in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names=names)

    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, PIECE), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select("length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "piece-counts")
    histogram = {r.length: r.n for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, capacity))

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size in length.unique():
            rows, here = places[size], (length == size).to_numpy()
            n = number.to_numpy()[here]
            first, sequence, per_sequence, offset, _ = rows[np.searchsorted(rows[:, 0], n, "right") - 1].T
            nth = n - first
            out[here] = np.stack([sequence + nth // per_sequence, offset + nth % per_sequence * size], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint")("length", F.col("nth") + F.col("first"))
    numbered = pieces.join(firsts.drop("n"), ["length", "task"]).withColumn("place", placed)
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
