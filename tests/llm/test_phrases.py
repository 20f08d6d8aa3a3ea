from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabstats.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, max_words, top):
    """Every phrase counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = Counter()
        for longer, a in frequent.items():
            for part in {longer[i:j] for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)} - {longer}:
                covered[part] = max(covered[part], a)
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                scored.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase, -a, left, right, totals[lang], -score))
    return found


def made_up_rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "ÉTÉ", "été", "new", "york", "city", "a", "b", "<x>", "it's", "日本", "\x1c", "-"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ", ",.;", "a " * 3000, "new york city, New York City! new york\ncity", "a\x0bb\x0cc\rd\te", "x" * 100_000]
    for _ in range(150):
        texts.append("".join(rng.choices(words, weights)[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(1, 80))))
        if rng.random() < 0.3:
            texts[-1] += " new york city of the a"
    return [(i % 7, t, rng.choice(["en", "en", None, "und", "de", ""]), None, "w") for i, t in enumerate(texts)]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "SHARD_ENTRIES", 5)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in phrases.collocations(table, min_count=5, top=top).collect()]
    want = expected(rows, 5, 4, top)
    assert len(got) == len(set(got)) and len(want) > 20
    assert set(got) == want


def test_tiles_count_like_a_plain_counter(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "TILES", 3)
    rng = np.random.default_rng(1)
    for size in (0, 1, 2000):
        first, second = rng.geometric(0.2, size), rng.geometric(0.1, size)
        got = {(a, b): n for a, b, n in zip(*phrases.tile_counts(first, second))}
        assert got == Counter(zip(first, second))


def test_no_rows_and_no_frequent_words(spark):
    table = spark.createDataFrame([(1, "a b c", "en", 1, "")], SCHEMA)
    assert phrases.collocations(table).collect() == []
    assert phrases.collocations(table.where("doc_id > 1")).collect() == []
