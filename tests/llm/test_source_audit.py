from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tabstats.llm import source_audit

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_documents, top):
    """Both reports from plain counts of each term."""
    held, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    found = set()
    for lang, sources in counts.items():
        kept = sorted(t for t, n in held[lang].items() if n >= min_documents)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        everywhere = sum(sources.values(), Counter())
        own = {s: shares(count) for s, count in sources.items()}
        overall = shares(everywhere)
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-((p[t] - overall[t]) ** 2 // overall[t]), t) for t in kept if sources[source][t] and p[t] > overall[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergence_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PART_ROWS", 60)
    monkeypatch.setattr(source_audit, "TABLE_CELLS", 20)
    rng = random.Random(3)
    words = [c * n for c in "abcdefghijÉé日K" for n in (1, 2, 3)]
    texts = [None, "", "12 34 _", "A\x00a\x7fA", "x" * 50_000]
    texts += ["".join(rng.choice(words) + rng.choice(" 1-\n") for _ in range(rng.randrange(40))) for _ in range(120)]
    rows = [(1, t, rng.choice(["en", "en", "en", None, "fr", ""]), rng.choice(["web", "web", "news", None, "é"]), "t", 4) for t in texts]
    rows += [(2, "a b", "lone", "only", None, None), (3, "", "blank", "one", None, None), (4, "7", "blank", "two", None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top in (4, 200):
        got = [tuple(r) for r in source_audit.source_divergence(table, top_terms=top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(rows, 3, top)


def test_skyband_keeps_what_few_others_dominate():
    rng = np.random.default_rng(4)
    for size, k in ((0, 3), (1, 1), (2500, 5), (400, 50)):
        n, total, name = rng.integers(1, 40, size), rng.integers(1, 40, size), rng.permutation(size)
        above = (n >= n[:, None]) & (total <= total[:, None]) & (name < name[:, None])
        assert sorted(source_audit.skyband(n, total, name, k)) == list(np.flatnonzero(above.sum(1) < k))


def test_no_rows(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
