"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint condenses the word shingles of a text into 64 bits; similar
texts differ in few of them. Two fingerprints that differ in at most ``d`` of
64 bits, cut into ``d + 1`` segments laid out as a ring, have a segment from
which every chain of ``n`` consecutive segments differs in fewer than ``n``
bits. So the first segment of such a chain is equal, and the second differs in
one bit at most: the pair agrees on the first segment and on all but one of
four parts of the second. Those bits are the join key, the longer chains are
checked before the full distance, and no pair is missed.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstats.llm.components import connected_components
from tabstats.llm.storage import stored

PARTS = 4
_shingle_hash = functools.partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as a signed number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = [b" ".join(words)] if len(words) < shingle_words else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(_shingle_hash, joined), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(of, "bigint")


def _mask(low: int, high: int) -> int:
    """Bits ``low`` to ``high`` - 1 as a signed 64-bit number."""
    value = (1 << high) - (1 << low)
    return value - (1 << 64) if value >> 63 else value


def _ring(max_distance: int) -> list[int]:
    """Segment masks, in ring order."""
    bounds = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [_mask(a, b) for a, b in zip(bounds, bounds[1:])]


def _chain_keys(max_distance: int) -> Column:
    """For each start on the ring and each part of the second segment: the start and the bits that must agree."""
    bounds = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    ring, keys = _ring(max_distance), []
    for start, first in enumerate(ring):
        follower = (start + 1) % len(ring)
        low, high = bounds[follower], bounds[follower + 1]
        cuts = [low + (high - low) * i // PARTS for i in range(PARTS + 1)]
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            agree = first | (ring[follower] & ~_mask(a, b))
            keys.append(
                F.struct(
                    F.lit(start * PARTS + part).alias("place"),
                    F.col("bits").bitwiseAND(F.lit(agree)).alias("key"),
                )
            )
    return F.array(*keys)


def _chain_holds(max_distance: int) -> Column:
    """Whether all chains from the pair's start keep their budgets; the whole ring is the distance itself."""
    ring, differing = _ring(max_distance), F.col("a").bitwiseXOR(F.col("b"))
    holds = F.lit(False)
    for start in range(len(ring)):
        chain, budgets = 0, F.lit(True)
        for n in range(len(ring)):
            chain |= ring[(start + n) % len(ring)]
            budgets &= F.bit_count(differing.bitwiseAND(F.lit(chain))) <= n
        holds |= (F.floor(F.col("place") / PARTS) == start) & budgets
    return holds


def near_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` holds distinct ``bits`` and the number of ``copies``. In
    each bucket of equal keys the most copied fingerprint is the centre: what is
    near it is linked to it alone, so that a dense group gives one edge per
    member and not one per pair. All other pairs are compared.
    """
    if not 1 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 1 and 7")
    rows = fingerprints.select("bits", "copies", F.inline(_chain_keys(max_distance)))
    buckets = (
        rows.groupBy("place", "key")
        .agg(F.count("*").alias("n"), F.max(F.struct("copies", "bits")).alias("top"))
        .where("n > 1")
        .select("place", "key", F.col("top.bits").alias("b"))
    )
    holds = _chain_holds(max_distance)
    shared = rows.drop("copies").withColumnRenamed("bits", "a").join(buckets, ["place", "key"]).withColumn("central", holds)
    shared = stored(shared, "fingerprint-buckets")
    spokes = shared.where("central AND a != b").select("a", "b")
    left = shared.select("place", "key", "a", F.col("central").alias("left_central"))
    right = shared.select("place", "key", F.col("a").alias("b"), F.col("central").alias("right_central"))
    apart = ~(F.col("left_central") & F.col("right_central"))
    others = left.join(right, ["place", "key"]).where((F.col("a") < F.col("b")) & apart & holds).select("a", "b")
    return spokes.unionByName(others)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id that can be
    reached. Null, empty and blank texts all have fingerprint zero and are
    linked like any others. Texts shorter than a shingle count as one. Rows with
    a null doc_id take part; their group is named by its other members, or null.
    Other columns are ignored, and an empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", _fingerprints(shingle_words)("text").alias("bits")), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(distinct, max_distance)).withColumnRenamed("node", "bits")
    labelled = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.select("bits", "component").join(names, "component").drop("component")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
