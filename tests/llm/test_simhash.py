from __future__ import annotations

import random

import xxhash

from tabstats.llm.simhash import fingerprint, near_fingerprints, simhash_groups

SCHEMA = "doc_id bigint, text string"


def _bits(text: str | None) -> int:
    words = [w for w in "".join(c if c not in " \t\n\r\x0b\x0c" else " " for c in (text or "")).split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two\n", "x" * 100_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(3 * i + 7, t) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    bits = {i: _bits(t) for i, t in rows}
    want = _components(sorted(bits), lambda a, b: bin(bits[a] ^ bits[b]).count("1") <= 3)
    assert got == {i: (f"{bits[i]:016x}", want[i]) for i in bits}
    assert len(set(want.values())) < len(rows) - 30


def test_all_pairs_within_the_distance_are_connected(spark):
    rng = random.Random(11)
    values = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(8):
            near = centre
            for _ in range(rng.randrange(5)):
                near ^= 1 << rng.randrange(64)
            values.add(near)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v, 1) for v in signed], "bits bigint, copies bigint")
    for most in (1, 3, 5):
        near = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= most
        edges = {(r.a, r.b) for r in near_fingerprints(table, most).collect()}
        assert all(near(a, b) for a, b in edges)
        both = edges | {(b, a) for a, b in edges}
        assert _components(signed, near) == _components(signed, lambda a, b: (a, b) in both)


def test_odd_tables(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = spark.createDataFrame(
        [(None, "a b c", 1, 2), (4, "a b c", 1, 2), (4, "a b c", None, 2), (None, "lone text here", 1, None)],
        "doc_id bigint, text string, bits int, component int",
    )
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(odd).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_long_texts_are_counted_whole():
    text = " ".join(f"w{i}" for i in range(70_000))
    assert fingerprint(text, 3) & (1 << 64) - 1 == _bits(text)
