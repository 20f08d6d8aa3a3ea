from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tabstats.llm import line_dedup, perfect_hash

SCHEMA = "doc_id bigint, text string, lines int, place string"
SPACES = " \t\n\r\x0b\x0c"


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 50_000, np.uint64) * np.uint64(2)
    keys = np.unique(keys)
    for own in (keys, keys[:1], keys[:0]):
        index = perfect_hash.build(own)
        assert sorted(perfect_hash.look_up(index, own)) == list(range(len(own)))
    assert len(perfect_hash.look_up(perfect_hash.build(keys), keys + np.uint64(1))) == len(keys)


def test_repeated_lines_go_everywhere(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    rng = random.Random(4)
    pool = [f"Line {i} é" for i in range(120)] + ["", " ", "ß", " x"]
    texts = [None, "", "\n", "\n\n \n", "LINE 1 É\r\nline 1 é\x1c", "y" * 200_000]
    texts += ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool).upper() + rng.choice(["", "\r"]) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    lower = {c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(SPACES).translate(str.maketrans(lower))
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    rows = [(i if i % 5 else None, t, i, None) for i, t in enumerate(texts)]
    got = {r.place or r.lines_before: r.lines for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).withColumn("lines_before", line_dedup.F.col("lines"))).collect()}
    assert any(n >= 10 for n in found.values()) and any(n < 10 for n in found.values())
    for _, text, i, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 10]
        assert got[i].asDict() == {"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}


def test_without_repeats_and_without_rows(spark):
    table = spark.createDataFrame([(1, "a\nb"), (2, "a")], "doc_id int, text string")
    assert sorted(r.lines.text for r in line_dedup.drop_repeated_lines(table).collect()) == ["a", "a\nb"]
    assert line_dedup.drop_repeated_lines(table.where("doc_id > 5")).collect() == []
