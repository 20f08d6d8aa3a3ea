"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the sphere; a vector belongs to those whose inner
product with it exceeds a threshold, set a little below its largest one. Near
vectors share filters, far ones hardly ever do.
Each direction puts together one code word from each block of dimensions, so a
few hundred words make many thousand directions, and a vector's own are found
from its inner products with the words alone.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstats.llm.components import connected_components
from tabstats.llm.storage import stored
from tabstats.llm.vectors import matrix, usable

#: Blocks of dimensions, and filters for each vector that the number of code words is chosen for.
BLOCKS, FILTERS = 4, 32
#: How far below the largest inner product the threshold lies, in standard
#: deviations of what an inner product differs by between vectors just near enough.
MARGIN = 1.5


@functools.cache
def _code(dimensions: int, words: int) -> np.ndarray:
    """Random code words for each block, with zeros in the other blocks; a sum of one from each has length 1."""
    code = np.zeros((BLOCKS, words, dimensions))
    for block, own in enumerate(np.array_split(np.arange(dimensions), BLOCKS)):
        part = np.random.default_rng([block, words, dimensions]).standard_normal((words, len(own)))
        norm = np.linalg.norm(part, axis=1, keepdims=True)
        code[block][:, own] = part / np.where(norm == 0, 1, norm) * math.sqrt(len(own) / dimensions)
    return code


def filters_of(vectors: np.ndarray, words: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All ``(row, filter)`` pairs whose inner product exceeds the row's threshold.

    The first two blocks and the last two are put together first. Of the first
    halves, only those go on that can reach the threshold with the best other half.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.einsum("nd,bwd->bnw", unit, _code(vectors.shape[1], words))
    halves = [(scores[i][:, :, None] + scores[i + 1][:, None, :]).reshape(len(unit), -1) for i in (0, 2)]
    best = [half.max(axis=1) for half in halves]
    least = best[0] + best[1] - MARGIN * math.sqrt((2 - 2 * min_cosine) / vectors.shape[1])
    row, first = np.nonzero(halves[0] >= (least - best[1])[:, None])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(row), 4096):
        r, f = row[start : start + 4096], first[start : start + 4096]
        at, second = np.nonzero(halves[1][r] >= (least[r] - halves[0][r, f])[:, None])
        found.append((r[at], f[at] * words**2 + second))
    return tuple(np.concatenate(part) for part in zip(*found))


def _filter_column(words: int, min_cosine: float):
    def decode(embeddings: pa.Array) -> pa.Array:
        rows, filters, at = [], [], 0
        for start in range(0, len(embeddings), 512):
            block = embeddings.slice(start, 512)
            sizes = block.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                row, found = filters_of(matrix(block.take(pa.array(own))), words, min_cosine)
                rows.append(own[row] + start)
                filters.append(found)
        row, found = np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *filters])
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(len(embeddings) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[order]))

    return F.arrow_udf(decode, "array<bigint>")


def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = matrix(left), matrix(right)
    return pa.array((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))


def near_vectors(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of numbered vectors with one label and a cosine of at least ``min_cosine``.

    ``distinct`` holds ``number``, ``label`` and ``embedding``, no vector twice.
    """
    words = max(8, math.ceil((distinct.count() * FILTERS) ** (1 / BLOCKS)))
    listed = distinct.select("number", "label", F.size("embedding").alias("size"), _filter_column(words, min_cosine)("embedding").alias("filters"))
    rows = stored(listed.select("number", "label", "size", F.explode("filters").alias("filter")), "vector-filters")
    keys = ["label", "size", "filter"]
    pairs = rows.withColumnRenamed("number", "a").join(rows.withColumnRenamed("number", "b"), keys).where("a < b").select("a", "b").distinct()
    left = distinct.select(F.col("number").alias("a"), F.col("embedding").alias("left"))
    right = distinct.select(F.col("number").alias("b"), F.col("embedding").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("cosine", F.arrow_udf(_cosine, "double")("left", "right"))
    return compared.where(F.col("cosine") >= min_cosine).select("a", "b")


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``, and group what is linked.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable, itself included)
    and ``kept`` (whether it is that one). Equal vectors are compared once and
    counted as often as they occur. Rows with a null label, and vectors that are
    null, empty or zero or hold null or non-finite numbers, link with nothing, as
    do vectors of different lengths. Other columns are ignored; an empty table
    gives an empty result. The filters are random: of pairs just at
    ``min_cosine`` = 0.98, fewer than one in a thousand share none.
    """
    rows = embeddings.select("vec_id", "embedding", "label")
    able = F.col("label").isNotNull() & usable("embedding")
    groups = rows.where(able).groupBy("label", "embedding").agg(F.min("vec_id").alias("number"), F.count("*").alias("copies"))
    groups = stored(groups.where("number IS NOT NULL"), "distinct-vectors")
    pairs = stored(near_vectors(groups, min_cosine), "vector-pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = both.join(groups.select(F.col("number").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    named = (
        groups.join(links.withColumnRenamed("a", "number"), "number", "left")
        .join(connected_components(pairs).withColumnRenamed("node", "number"), "number", "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n"), F.coalesce("component", "number").alias("first"))
    )
    linked = rows.where(able).join(named, ["label", "embedding"], "left").select("vec_id", "n", "first")
    alone = rows.where(~able).select("vec_id", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("first"))
    found = linked.unionByName(alone).select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
