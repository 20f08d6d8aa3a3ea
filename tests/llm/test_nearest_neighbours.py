from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tabstats.llm import nearest_neighbours as nn

SCHEMA = "vec_id bigint, embedding array<float>, list int, rank string"


def _exact(vectors: np.ndarray, ids: np.ndarray, query: int, k: int):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort([ids, -scores]) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def test_finds_most_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(nn, "PART", 300)
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((30, 48))[rng.integers(0, 30, 3000)] + rng.standard_normal((3000, 48))) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:800] = vectors[500]
    vectors = vectors.astype(np.float32)
    ids = rng.permutation(5000)[:3000]
    rows = [(int(i), v.tolist(), 1, None) for i, v in zip(ids, vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 48), (9004, [float("nan")] * 48), (9005, [1.0]), (9006, [None] * 48), (None, [9.0] * 48)]
    table = spark.createDataFrame(rows + [(*r, 1, "x") for r in odd], SCHEMA)
    found = {}
    for r in nn.nearest_neighbours(table, table.where("vec_id % 20 = 0 OR vec_id > 9000"), probed=0.6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    wide, hits = vectors.astype(np.float64), 0
    queries = [i for i in range(3000) if ids[i] % 20 == 0]
    assert set(found) == {int(ids[i]) for i in queries}
    for i in queries:
        want, got = _exact(wide, ids, i, 20), found[int(ids[i])]
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({v for v, _ in want} & {v for v, _ in got})
    assert hits >= 0.95 * 20 * len(queries)


def test_few_candidates_all_come_back_in_order(spark):
    vectors = np.random.default_rng(5).standard_normal((9, 8)).astype(np.float32)
    vectors[4:7] = vectors[4]
    table = spark.createDataFrame([(20 * i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = nn.nearest_neighbours(table, table, 20).collect()
    for i in range(9):
        own = [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 20 * i]
        assert own == _exact(vectors.astype(np.float64), 20 * np.arange(9), i, 20)
    assert nn.nearest_neighbours(table.where(F.lit(False)), table).collect() == []
    assert nn.nearest_neighbours(table, table.where(F.lit(False))).collect() == []
