"""Approximate nearest neighbours by largest inner product, scanning few dimensions.

Vectors get one more coordinate that makes them equally long, so that the
largest inner product is the smallest distance. They are rotated at random,
which spreads a distance evenly over all dimensions, and put into lists around
centres. A query probes the lists nearest to it. Within a list, distances add up
a block of columns at a time; a candidate goes as soon as its partial distance is
too large for it to be among the nearest, by a test that errs rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import stored
from tabstats.llm.vectors import matrix, usable

#: Vectors that the centres are fitted to, at most, and the most centres.
SAMPLE, MOST_LISTS = 20_000, 4096
#: Columns of a block, and standard deviations that a partial distance may be too large by.
COLUMNS, TOLERANCE = 16, 2.5
#: Vectors, and queries, that one task compares at a time, on average.
PART = 4096


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of the vectors, by k-means."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), lists, replace=False)]
    for _ in range(rounds):
        own = nearest_centres(vectors, centres, 1)[:, 0]
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector, nearest first."""
    distances = (centres * centres).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(distances, axis=1, kind="stable")[:, :n]


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to the query, their distances added up block by block."""
    rows, width = len(blocks[0]), sum(b.shape[1] for b in blocks)
    starts = np.cumsum([0, *(b.shape[1] for b in blocks)])
    first = slice(0, 4 * k)
    known = sum(((b[first] - query[a : a + b.shape[1]]) ** 2).sum(axis=1) for a, b in zip(starts, blocks))
    if rows <= k:
        return np.arange(rows)
    limit = np.partition(known, k - 1)[k - 1] * (1 + 1e-9)
    alive, partial = np.arange(rows), np.zeros(rows)
    for a, block in zip(starts, blocks):
        seen = a + block.shape[1]
        partial = partial + ((block[alive] - query[a:seen]) ** 2).sum(axis=1)
        allowed = limit if seen == width else limit * seen / width * (1 + TOLERANCE / np.sqrt(seen)) ** 2
        near = partial <= allowed
        alive, partial = alive[near], partial[near]
    return alive


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, probed: float = 0.3) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product, itself excluded.

    ``queries`` and ``embeddings`` hold ``vec_id`` and ``embedding``; a vector is
    no candidate for a query of the same vec_id. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product of the original vectors
    in double precision; equal scores are ordered by vec_id. With fewer than
    ``k`` candidates all are returned. Every vector is indexed; the centres are
    fitted to at most ``SAMPLE`` of them. A query probes the nearest lists that
    hold the share ``probed`` of all vectors. Vectors that are null, empty or zero, hold
    null or non-finite numbers or have another length than most take no part, nor
    do rows without a vec_id. Other columns are ignored; empty tables give an
    empty result.
    """
    named = [df.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding") for df in (embeddings, queries)]
    lengths = named[0].groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("top"))
    most = lengths.orderBy(F.desc("n"), "size").first()
    if most is None:
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, total, longest = most.size, most.n, most.top
    base, asked = (df.where(F.size("embedding") == size) for df in named)
    rotation = np.linalg.qr(np.random.default_rng(size).standard_normal((size + 1, size + 1)))[0]

    def rotated(vectors: np.ndarray, stored_ones: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest - (vectors * vectors).sum(axis=1))) if stored_ones else np.zeros(len(vectors))
        return np.column_stack([vectors, rest]) @ rotation

    sampled = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    sample = rotated(matrix(sampled), True)
    centres = fit_centres(sample, min(len(sample), MOST_LISTS, max(1, round(total**0.5 / 4))))

    def assign(embedding: pa.Array) -> pa.Array:
        return pa.array(nearest_centres(rotated(matrix(embedding), True), centres, 1)[:, 0] if len(embedding) else [], pa.int32())

    listed = stored(base.withColumn("list", F.arrow_udf(assign, "int")("embedding")), "vector-lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    needed = max(k + 1, int(np.ceil(probed * total)))

    def probe(embedding: pa.Array) -> pa.Array:
        if not len(embedding):
            return pa.array([], pa.list_(pa.int32()))
        order = nearest_centres(rotated(matrix(embedding), False), centres, len(centres))
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        return pa.array([own[b < needed].astype(np.int32) for own, b in zip(order, before)], pa.list_(pa.int32()))

    probes = stored(asked.withColumn("list", F.explode(F.arrow_udf(probe, "array<int>")("embedding"))), "vector-probes")
    wanted = np.zeros(len(centres), np.int64)
    for row in probes.groupBy("list").count().collect():
        wanted[row["list"]] = row["count"]

    def parts(counts: np.ndarray):
        split = F.array(*(F.lit(int(-(-c // PART) or 1)) for c in counts))
        return F.get(split, F.col("list"))

    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    columns = ["vec_id", "embedding", "list"]
    vectors = listed.select(*columns, mine(parts(sizes)).alias("part"), every(parts(wanted)).alias("turn"))
    searches = probes.select(*columns, mine(parts(wanted)).alias("turn"), every(parts(sizes)).alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            ids = left["vec_id"].to_numpy()
            original, asking = (matrix(t["embedding"].combine_chunks()) for t in (left, right))
            turned = rotated(original, True)
            blocks = [np.ascontiguousarray(turned[:, a : a + COLUMNS]) for a in range(0, size + 1, COLUMNS)]
            for query_id, query, at in zip(right["vec_id"].to_pylist(), asking, rotated(asking, False)):
                rows = scan(at, blocks, k + 1)
                rows = rows[ids[rows] != query_id]
                scores = (original[rows] * query).sum(axis=1)
                best = np.lexsort([ids[rows], -scores])[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[rows][best])
                found["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kind), *found[c]]) for c, kind in kinds.items()})

    keys = ["list", "part", "turn"]
    found = vectors.groupBy(*keys).cogroup(searches.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
