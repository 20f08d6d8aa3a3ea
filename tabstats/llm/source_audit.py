"""How the sources of a corpus differ in the words they use.

Terms are counted once, task by task. From the counts come two reports: how far
each source's use of words lies from every other source of its language, and
which terms set a source apart from its language. The second one needs only
the first few terms of each source. Every part of the counts keeps its skyband:
the terms that fewer than k others beat in all of higher count in the source,
lower count in the language and earlier spelling. No term outside it can be among
the first k, whatever the totals are, so only skybands are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstats.llm.storage import stored
from tabstats.llm.terms import byte_table, coded_words, text_blocks

#: Counts that one task compares at a time, and cells of its table of terms by sources.
PART_ROWS, TABLE_CELLS = 1 << 17, 1 << 20

_NO_LETTERS = byte_table((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_COUNTS = "lang string, source string, term string, n bigint, documents bigint"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each ``lang`` and ``source``, and the documents that hold it.

    Terms are runs of letters (all characters outside ASCII count as letters),
    with A-Z lower-cased. Each pair of lang and source also has a row with a null term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = coded_words(block.column("text"), _NO_LETTERS, _NO_LETTERS)
            lang, source = (block.column(c).dictionary_encode() for c in ("lang", "source"))
            sources = len(source.dictionary)
            groups, group = np.unique(lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy(), return_inverse=True)
            size = max(1, len(words.vocabulary))
            # Each document's terms, then the same terms put together by group.
            held, n = np.unique(np.repeat(np.arange(len(block)), np.diff(words.edges)) * size + words.codes, return_counts=True)
            keys, place = np.unique(group[held // size] * size + held % size, return_inverse=True)
            occurrences = np.zeros(len(keys), np.int64)
            np.add.at(occurrences, place, n)
            # Behind the terms, one row for each group.
            own = np.concatenate([groups[keys // size], groups])
            nothing = np.zeros(len(groups), np.int64)
            terms = words.vocabulary.take(pa.array(keys % size)).cast(pa.binary()).view(pa.string())
            columns = [
                lang.dictionary.take(pa.array(own // sources)),
                source.dictionary.take(pa.array(own % sources)),
                pa.concat_arrays([terms, pa.nulls(len(groups), pa.string())]),
                pa.array(np.concatenate([occurrences, nothing])),
                pa.array(np.concatenate([np.bincount(place, minlength=len(keys)), nothing])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])

    texts = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def skyband(source_counts: np.ndarray, lang_counts: np.ndarray, spelling: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    A term dominates another one if its count in the source is no lower, its
    count in the language no higher and its spelling earlier.
    """
    order = np.lexsort((spelling, lang_counts, -source_counts))
    n, all_n, name = source_counts[order], lang_counts[order], spelling[order]
    # Of equal counts only the first k can stay, which leaves few to compare.
    first = np.flatnonzero(np.concatenate([[True], (n[1:] != n[:-1]) | (all_n[1:] != all_n[:-1])])) if len(n) else np.zeros(0, int)
    near = np.arange(len(n)) - np.repeat(first, np.diff([*first, len(n)])) < k
    order, all_n, name = order[near], all_n[near], name[near]
    kept = np.zeros(0, int)
    for start in range(0, len(order), 1000):
        # Those before it in this order have no lower count in the source. One that k others dominate is dominated by k kept ones.
        here = np.arange(start, min(start + 1000, len(order)))
        rivals = np.concatenate([kept, here])
        beaten = (all_n[rivals] <= all_n[here, None]) & (name[rivals] < name[here, None]) & (rivals < here[:, None])
        kept = np.concatenate([kept, here[beaten.sum(1) < k]])
    return order[kept]


def _share(count: str) -> F.Column:
    """A term's smoothed share of all kept terms, in billionths; decimals keep it exact."""
    return F.expr(f"1 + cast(1000000000 * cast({count} + 1 as decimal(28, 0)) div greatest(total + terms, 1) as bigint)")


def _divergence(shares: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (shares - others) ** 2 // others


def _pair_sums(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of each source from each other one, over one part of the terms of a language."""
    lang, part = (k.as_py() for k in key)
    names, absent = sources["source"].combine_chunks(), sources["absent"].to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    term = counts["term"].combine_chunks().dictionary_encode()
    term, own = term.indices.to_numpy(), pc.index_in(counts["source"], names).to_numpy()
    order = np.argsort(term, kind="stable")
    term, own, shares = term[order], own[order], counts["share"].to_numpy()[order]
    rows = max(1, TABLE_CELLS // max(1, len(names)))
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, rows):
        here = slice(*np.searchsorted(term, [start, start + rows]))
        table = np.tile(absent, (int(min(term[-1] + 1 - start, rows)), 1))
        table[term[here] - start, own[here]] = shares[here]
        for other in range(len(names)):
            sums[:, other] += _divergence(table, table[:, other : other + 1]).sum(0)
    one, other = np.nonzero((sums > 0) | ((part == 0) & ~np.eye(len(names), dtype=bool)))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``min_documents`` of its documents hold.

    Returns ``(lang, source, part, item, value, rank)``. In part ``pair`` the item
    is another source of the language and the value adds up, over all terms,
    how far the source's share departs from the other's: the squared difference
    by the other's share, in billionths, rounded down. In part ``term`` the item
    is a term that the source uses more than its language does, with its own
    departure from the language; only the first ``top_terms`` are listed. Ranks
    go by value, then by the item's UTF-8 bytes.

    Null text, lang and source count as empty. A source without terms is compared
    too; a language with one source has no pairs. Each row is a document, and
    other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    terms = stored(terms.where(F.col("documents") >= min_documents).drop("documents"), "lang-terms")
    kept = stored(counts.drop("documents").join(terms, ["lang", "term"]), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(sources.na.fill(0, ["total", "terms", "lang_total"]), "sources")
    parts = kept.count() // PART_ROWS + 1
    part = F.pmod(F.xxhash64("term"), F.lit(parts).cast("bigint")).alias("part")

    absent = _share("0").alias("absent")
    everywhere = sources.select("lang", "source", absent, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"))
    shares = kept.join(sources, ["lang", "source"]).select("lang", "source", "term", _share("n").alias("share"), part)
    sums = shares.groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part")).applyInArrow(_pair_sums, "lang string, source string, item string, value bigint")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def band(counts: pa.Table) -> pa.Table:
        spelling = np.empty(len(counts), np.int64)
        spelling[pc.sort_indices(counts["term"].cast(pa.binary())).to_numpy()] = np.arange(len(counts))
        return counts.take(pa.array(skyband(counts["n"].to_numpy(), counts["lang_n"].to_numpy(), spelling, top_terms)))

    columns = "lang string, source string, term string, n bigint, lang_n bigint"
    bands = kept.select("lang", "source", "term", "n", "lang_n").groupBy("lang", "source", part).applyInArrow(band, columns)
    ranked = bands.join(sources, ["lang", "source"]).withColumn("share", _share("n")).withColumn("total", F.col("lang_total")).withColumn("other", _share("lang_n"))
    departure = F.expr("cast(cast(share - other as decimal(19, 0)) * (share - other) div other as bigint)")
    special = ranked.where("share > other").select("lang", "source", F.col("term").alias("item"), departure.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(columns)
    special = special.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns)
    return pairs.unionByName(special)
