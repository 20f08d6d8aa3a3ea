"""Allow or block pages by lists of sites and of paths on them.

A listed entry is a host with the start of a path. A page can match entries for
its host and each domain above it, and for each start of its path, so most of what
it could match isn't listed. A blocked Bloom filter over the entries, small enough to
send to every task, lets only possible hits through; a hash join with the list
then keeps the true ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstats.llm.storage import stored

#: Bits of the filter for each entry, and its highest number of blocks of 64 bytes (32 MB in all). Longer lists let more false hits through to the join.
BITS_PER_ENTRY, MAX_BLOCKS = 16, 1 << 19
BLOCK_BITS, PROBES = 512, 6


def _lower(text: F.Column) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: F.Column | str) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: F.Column | str) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(keys: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block and its bits in there (one row a key)."""
    hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k.encode()) for k in keys), "<u8").reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64) * np.uint64(9)
    return (hashes[:, 0] % np.uint64(blocks)).astype(np.int64), (hashes[:, 1:] >> steps).astype(np.int64) % BLOCK_BITS


def build_filter(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of a one-column table of texts: ``blocks`` rows of 64 bytes, put together by the tasks."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column(0).to_pylist(), blocks)
            words = np.unique(np.repeat(block, PROBES) * BLOCK_BITS + bits.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(words // 64), pa.array((np.uint64(1) << (words % 64).astype(np.uint64)).view(np.int64))], names=["word", "bits"])

    words = keys.mapInArrow(fill, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(blocks * BLOCK_BITS // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def may_hold(found: np.ndarray, keys: list[str]) -> np.ndarray:
    """Whether the filter may hold each key; false is certain."""
    block, bits = _bits(keys, len(found) * 64 // BLOCK_BITS)
    at = block[:, None] * BLOCK_BITS + bits
    return (found[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).all(1)


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Judge every page's ``url`` by ``rules`` with ``host``, ``path`` and ``verdict``.

    A rule fits a page on its host or a subdomain of it whose path starts with the rule's;
    the longest rule that fits (host and path together, then host) gives the verdict. Adds a column
    ``judged`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (then ``unlisted``).

    A null url, or one without ``://``, has an empty host and path, which no rule fits. Rules
    count once, however often they are listed; with two verdicts, ``block`` wins;
    those with a null or an empty host are ignored. Each page keeps its row and its other columns.
    """
    rules = rules.where("host != ''").select(_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url-rules")
    # Hosts are in the filter by themselves too, so that paths are tried on listed hosts only.
    keys = rules.select(F.explode(F.array(F.concat("host", F.lit(" ")), F.concat_ws(" ", F.lit(""), "host", "path"))).alias("key")).distinct()
    lengths = sorted(r.chars for r in rules.select(F.length("path").alias("chars")).distinct().collect())
    blocks = min(MAX_BLOCKS, keys.count() * BITS_PER_ENTRY // BLOCK_BITS + 1)
    sent = pages.sparkSession.sparkContext.broadcast(build_filter(keys, blocks))

    def possible(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        domains = [(i, d) for i, host in enumerate(hosts) for d in _domains(host)]
        listed = may_hold(sent.value, [f"{d} " for _, d in domains])
        tried = [(i, d, paths[i][:n]) for (i, d), hit in zip(domains, listed) if hit for n in lengths if n <= len(paths[i])]
        hits = [[] for _ in hosts]
        for (i, host, path), hit in zip(tried, may_hold(sent.value, [f" {h} {p}" for _, h, p in tried])):
            if hit:
                hits[i].append({"host": host, "path": path})
        return pa.array(hits, pa.list_(pa.struct([("host", pa.string()), ("path", pa.string())])))

    find = F.arrow_udf(possible, "array<struct<host: string, path: string>>").asNondeterministic()
    page = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page")
    probed = pages.select(page, url_host("url").alias("host"), url_path("url").alias("path")).withColumn("hits", find("host", "path"))
    # Pages without a hit, most of them as a rule, stay where they are.
    none = F.lit(None).cast("string").alias("rule")
    missed = probed.where(F.size("hits") == 0).select("page", F.struct("host", "path", none, F.lit(unlisted).alias("verdict")).alias("judged"))
    hits = probed.where(F.size("hits") > 0).withColumn("row", F.monotonically_increasing_id()).withColumn("hit", F.explode("hits"))
    listed = rules.select(F.struct("host", "path").alias("hit"), "verdict")
    length = F.when(F.col("verdict").isNotNull(), F.length("hit.host") + F.length("hit.path"))
    fit = F.struct(length.alias("chars"), F.length("hit.host").alias("host_chars"), F.concat("hit.host", "hit.path").alias("rule"), "verdict")
    best = hits.join(listed, "hit", "left").groupBy("row").agg(*(F.first(c).alias(c) for c in ("page", "host", "path")), F.max(fit).alias("fit"))
    rule = F.when(F.col("fit.chars").isNotNull(), F.col("fit.rule")).alias("rule")
    judged = best.select("page", F.struct("host", "path", rule, F.coalesce("fit.verdict", F.lit(unlisted)).alias("verdict")).alias("judged"))
    return missed.unionByName(judged).select(*(F.col(f"page.`{c}`").alias(c) for c in pages.columns), "judged")


def _domains(host: str) -> Iterator[str]:
    """A host and all domains above it."""
    while host:
        yield host
        host = host.partition(".")[2]
