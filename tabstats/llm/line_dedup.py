"""Drop lines that recur in many documents: menus, licences, notices.

Lines are counted by hash. The repeated ones go into an index of shards, each a
minimal perfect hash over line hashes that leads into an array of fingerprints
and one of document counts. Documents look their lines up there, a batch at a
time and shard by shard, so that no line text is shuffled or joined.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstats.llm import perfect_hash
from tabstats.llm.storage import load_arrays, save_arrays, shared_folder, stored

#: Lines of a shard, on average.
SHARD_LINES = 1 << 18


def _keys(text: str | None) -> list[bytes]:
    """Each line without white space at its ends and with A-Z lower-cased."""
    return [line.strip().lower() for line in (text or "").encode().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit hashes for each key: its place and its fingerprint."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def line_counts(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """In how many documents each line of at least ``min_chars`` characters occurs, by hash."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashes([k for k in set(_keys(t.as_py())) if len(k) >= min_chars and len(k.decode()) >= min_chars]) for t in batch.column(0)]
            hashes = np.concatenate([np.zeros((0, 2), "<u8"), *found]).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, i].copy()) for i in (0, 1)], names=["place", "fingerprint"])

    rows = docs.select("text").mapInArrow(distinct, "place bigint, fingerprint bigint")
    return rows.groupBy("place", "fingerprint").agg(F.count("*").alias("documents"))


def build_line_index(counts: DataFrame, folder: str) -> int:
    """Write the shards of an index over counted lines to ``folder``; returns how many there are."""
    counts = stored(counts, "line-counts")
    shards = max(1, -(-counts.count() // SHARD_LINES))

    def write(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        places = lines["place"].to_numpy().view("<u8")
        # Two lines with one place, if that ever happens, stay in the sorted list of equal places.
        first = ~lines["place"].duplicated().to_numpy()
        index = perfect_hash.build(places[first])
        numbers = perfect_hash.look_up(index, places[first])
        fingerprints, documents = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        fingerprints[numbers], documents[numbers] = lines["fingerprint"][first], lines["documents"][first]
        twins = lines[~first]
        index |= {"fingerprints": fingerprints, "documents": documents.astype(np.min_scalar_type(int(documents.max())))}
        index |= {"twins": twins["fingerprint"].to_numpy(), "twin_documents": twins["documents"].to_numpy()}
        save_arrays(f"{folder}/shard-{key[0]}", index)
        return pd.DataFrame({"shard": [key[0]]})

    sharded = counts.withColumn("shard", F.pmod("fingerprint", F.lit(shards)))
    return shards if sharded.groupBy("shard").applyInPandas(write, "shard bigint").count() else 0


@functools.lru_cache(maxsize=64)
def _shard(path: str) -> dict[str, np.ndarray] | None:
    try:
        return load_arrays(path)
    except FileNotFoundError:
        return None


def documents_with(hashes: np.ndarray, folder: str, shards: int) -> np.ndarray:
    """For each line's hashes, the documents it occurs in; 0 for lines that the index doesn't hold."""
    counts = np.zeros(len(hashes), np.int64)
    own = hashes[:, 1].view("<i8") % shards if shards else np.full(len(hashes), -1)
    for shard in np.unique(own[own >= 0]):
        if index := _shard(f"{folder}/shard-{shard}"):
            here = np.flatnonzero(own == shard)
            numbers = perfect_hash.look_up(index, hashes[here, 0])
            prints = hashes[here, 1].view("<i8")
            same = (numbers >= 0) & (index["fingerprints"][numbers] == prints)
            counts[here[same]] = index["documents"][numbers[same]]
            for twin, documents in zip(index["twins"], index["twin_documents"]):
                counts[here[prints == twin]] = documents
    return counts


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line that occurs in at least ``min_documents`` documents, from all of them.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; those of fewer than ``min_chars`` characters then always
    stay. Adds a column ``lines`` with the kept ``text`` and the numbers
    ``n_lines`` and ``n_dropped``. A null or empty text is one empty line. Each
    row is a document, whatever its doc_id; other columns stay as they are; an
    empty table gives an empty result.
    """
    folder = shared_folder(docs.sparkSession, "line-index")
    shards = build_line_index(line_counts(docs, min_chars).where(F.col("documents") >= min_documents), folder)
    return docs.withColumn("lines", _kept_lines(folder, shards, min_documents)("text"))


def _kept_lines(folder: str, shards: int, min_documents: int):
    def keep(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 1000):
            block = [t or "" for t in texts[start : start + 1000].to_pylist()]
            keys = [_keys(t) for t in block]
            repeated = (documents_with(_hashes([k for own in keys for k in own]), folder, shards) >= min_documents).tolist()
            at = 0
            for text, own in zip(block, keys):
                drop = repeated[at : at + len(own)]
                at += len(own)
                n = sum(drop)
                kept = "\n".join(line for line, gone in zip(text.split("\n"), drop) if not gone) if n else text
                rows.append({"text": kept, "n_lines": len(own), "n_dropped": n})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    # Not collapsed into the columns made from it, which would look the lines up again for each.
    return F.arrow_udf(keep, "text string, n_lines bigint, n_dropped bigint").asNondeterministic()
