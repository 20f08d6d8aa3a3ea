"""Keep clean documents: a text classifier combined with what its site is like.

A logistic regression on the words and the look of a text gives each document's
own evidence. Sites (hosts, and paths within them) get a share of clean
documents from grouped sums over that evidence. A site with few documents is
drawn towards the level above it, as strongly as sites of that level resemble
each other. A document is judged by its evidence and its site's share together.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import stored

#: Labelled documents that the classifier is fitted to, at most.
SAMPLE = 20_000
#: Hash buckets for features, labelled documents that a feature must occur in, and
#: standard deviations by which its share of clean ones must differ from chance.
BUCKETS, LEAST, SIGNIFICANT = 1 << 18, 4, 4
#: Steps of the fit, their size, and the weight of its penalty.
STEPS, RATE, PENALTY = 120, 0.1, 3e-5

_WORDS = re.compile(r"[^\W_]+|_|[^\w\s]+").findall


def features(text: str | None) -> np.ndarray:
    """Hashed features: which words and signs occur, and in tenths how much is upper case, signs or repeated."""
    text = text or ""
    words = _WORDS(text)
    n = max(1, len(words))
    found = {w.lower() for w in words}
    look = (
        f"\nupper {10 * sum(map(str.isupper, words)) // n}",
        f"\nsigns {10 * (n - sum(map(str.isalnum, words))) // n}",
        f"\ndistinct {10 * len(found) // n}",
        f"\nlength {n.bit_length()}",
    )
    return np.unique(np.array([zlib.crc32(w.encode()) % BUCKETS for w in (*found, *look)], np.int32))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int32()))


def fit(lists: list[np.ndarray], clean: np.ndarray, even: bool = False) -> np.ndarray:
    """Weights of a logistic regression on feature lists; the last one is the constant.

    With ``even``, clean documents and others count equally as groups, however many there are of each.
    """
    weights = np.zeros(BUCKETS + 1, np.float32)
    if not len(clean) or clean.all() or not clean.any():
        weights[-1] = 0 if not len(clean) else 8 if clean.all() else -8
        return weights
    flat = np.concatenate(lists)
    documents, overall = np.bincount(flat, minlength=BUCKETS), clean.mean()
    surprise = np.bincount(flat, np.repeat(clean, [len(x) for x in lists]), BUCKETS) - overall * documents
    known = (documents >= LEAST) & (surprise**2 >= SIGNIFICANT**2 * overall * (1 - overall) * documents)
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])[known[flat]]
    _, column = np.unique(flat[known[flat]], return_inverse=True)
    width = int(known.sum())
    count = np.where(clean, 0.5 / overall, 0.5 / (1 - overall)) if even else 1.0
    w, mean, square = (np.zeros(width + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        z = np.bincount(row, w[column], len(lists)) + w[-1]
        error = count * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - clean)
        slope = np.append(np.bincount(column, error[row], width), error.sum()) / len(lists) + PENALTY * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[:-1][known], weights[-1] = w[:-1], w[-1]
    return weights


def _sample(docs: DataFrame, chosen: DataFrame) -> pa.Table:
    """Features of the chosen documents, beside the columns that ``chosen`` has for them."""
    lists = F.arrow_udf(_feature_lists, "array<int>")("text").alias("features")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", lists, *(c for c in chosen.columns if c != "doc_id")).toArrow().sort_by("doc_id")


def _fitted(table: pa.Table, even: bool = False) -> np.ndarray:
    return fit([np.asarray(x) for x in table["features"].combine_chunks().to_pandas()], table["clean"].to_numpy().astype(float), even)


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the weights to labelled documents, at most ``SAMPLE`` of them, chosen by a hash of doc_id.

    ``labels`` holds ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: toxic).
    Clean documents are good and not toxic; rows with a null label are left out.
    """
    known = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("clean")).where("clean IS NOT NULL")
    return _fitted(_sample(docs, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)))


def _evidence(weights: np.ndarray):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights[features(t.as_py())].sum() + weights[-1]) for t in texts], pa.float64())

    # Not collapsed into the columns made from it, which would score again for each.
    return F.arrow_udf(score, "double").asNondeterministic()


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_sums(scored: DataFrame, levels: list[str]) -> tuple[DataFrame, list[float], float]:
    """What is known of the sites of the lowest level, how much each level above counts, and the share of clean documents overall.

    ``scored`` holds the level columns, from hosts down, and each document's
    probability ``p``. For each site and the sites above it, the result has the sum of ``p``
    and the number of documents (``clean_1`` and ``n_1`` for hosts, and so on). A level's
    variance beyond what its sites' sizes explain tells how many documents the level above counts for.
    """
    sites = scored.groupBy(*levels).agg(F.sum("p").alias("clean"), F.count("*").alias("n"))
    total = sites.agg(F.sum("clean"), F.sum("n")).first()
    overall = min(0.999, max(0.001, (total[0] or 0.0) / (total[1] or 1)))
    shares, strengths, sums = None, [], []
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        level = sites.groupBy(*own).agg(F.sum("clean").alias("clean"), F.sum("n").alias("n"))
        if shares is None:
            level = level.withColumn("above", F.lit(overall))
        else:
            same = [level[c].eqNullSafe(shares[c]) for c in own[:-1]]
            level = level.join(shares, same).select(*(level[c] for c in own), "clean", "n", *sums, F.col("share").alias("above"))
        spread = F.sum(F.col("n") * (F.col("clean") / F.col("n") - F.col("above")) ** 2) / F.sum("n")
        found = level.agg(spread.alias("v"), F.count("*").alias("sites"), F.sum("n").alias("n")).first()
        noise = overall * (1 - overall)
        between = max((found.v or 0.0) - noise * found.sites / max(1, found.n or 0), noise / 10_000)
        strengths.append(max(1.0, noise / between - 1))
        share = (F.col("clean") + strengths[-1] * F.col("above")) / (F.col("n") + strengths[-1])
        new = F.col("clean").alias(f"clean_{depth}"), F.col("n").alias(f"n_{depth}")
        shares = level.select(*own, *sums, *new, share.alias("share"))
        sums += [f"clean_{depth}", f"n_{depth}"]
    return shares.drop("share"), strengths, overall


def judge_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"), columns: list[str] | None = None) -> DataFrame:
    """Add a column ``quality`` with ``evidence``, ``site_share``, ``p_clean`` and ``kept`` to every document.

    ``levels`` are the columns that name a document's host and, below it, its
    path. ``evidence`` is the classifier's log-odds for clean, ``site_share``
    the share of clean documents among the others of its site, ``p_clean`` both together; kept
    documents reach one half. A document alone at its site is judged by what the level above
    is like. Null and empty texts are scored by their look. Nulls
    in the levels are a site of their own. Without usable labels all are kept.
    Each row counts, repeated ones too; other columns stay as they are; an
    empty table gives an empty result. ``columns`` are those of the documents that
    the result has, by default all: they are stored with the evidence, so that texts are scored once.
    """
    levels = list(levels)
    columns = [c for c in (docs.columns if columns is None else columns) if c.lower() != "quality"]
    named = [F.col(c).alias(f"site_level_{i}") for i, c in enumerate(levels)]
    own = F.struct(*columns).alias("document") if columns else F.lit(None).cast("int").alias("document")
    scored = stored(docs.select(own, *named, _evidence(train(docs, labels))("text").alias("evidence")), "document-evidence")
    p = 1 / (1 + F.exp(-scored["evidence"]))
    names = [f"site_level_{i}" for i in range(len(levels))]
    sums, strengths, overall = site_sums(scored.select(*names, p.alias("p")), names)
    sites = stored(sums, "site-sums")
    found = scored.join(sites, [scored[c].eqNullSafe(sites[c]) for c in names], "left")
    share = F.lit(overall)
    for depth, strength in enumerate(strengths, 1):
        others = F.greatest(F.lit(0.0), sites[f"clean_{depth}"] - p)
        share = (others + strength * share) / (sites[f"n_{depth}"] - 1 + strength)
    odds = scored["evidence"] + _log_odds(F.least(F.lit(0.999), F.greatest(F.lit(0.001), share))) - _log_odds(F.lit(overall))
    clean = 1 / (1 + F.exp(-odds))
    verdict = F.struct(scored["evidence"].alias("evidence"), share.alias("site_share"), clean.alias("p_clean"), (clean >= 0.5).alias("kept"))
    return found.select(*(scored["document"][c].alias(c) for c in columns), verdict.alias("quality"))


def judge_labels(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Each document's verdict by text alone beside its label: ``(doc_id, score, clean, label)``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good, 0: not); null counts as no label, and the
    largest of several labels counts. Texts are dealt to ``folds`` parts by their hash, and each
    part is scored by a classifier that learned from the others (at most ``SAMPLE`` documents in all). So
    neither a document's own label nor that of an equal text has a say in its score, and
    labels that their verdict contradicts are worth a look. ``clean`` means a score of at least one
    half. Null texts and those of white space alone score 0. Every row gets a verdict; an empty table
    gives an empty result; without labels every text scores one half.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    part = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds)).cast("int")
    by_hash = Window.partitionBy("part").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.select("doc_id", part.alias("part")).join(known, "doc_id").withColumn("number", F.row_number().over(by_hash))
    chosen = labelled.where(F.col("number") <= SAMPLE // folds).select("doc_id", "part", (F.col("label") == 1).alias("clean")).distinct()
    sample = _sample(docs, chosen)
    parts = sample["part"].to_numpy()
    weights = np.stack([_fitted(sample.filter(pa.array(parts != i)), even=True) for i in range(folds)])

    def score(texts: pa.Array, own: pa.Array) -> pa.Array:
        sums = (weights[i][features(t)].sum() + weights[i][-1] for t, i in zip(texts.to_pylist(), own.to_pylist()))
        return pa.array([float(x) for x in sums], pa.float64())

    written = F.coalesce(F.col("text").rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(False))
    odds = F.arrow_udf(score, "double").asNondeterministic()("text", part)
    scored = docs.select("doc_id", written.alias("written"), odds.alias("odds"))
    scored = scored.select("doc_id", F.when(F.col("written"), 1 / (1 + F.exp(-F.col("odds")))).otherwise(0.0).alias("score"))
    return scored.join(known, "doc_id", "left").select("doc_id", "score", (F.col("score") >= 0.5).alias("clean"), "label")
