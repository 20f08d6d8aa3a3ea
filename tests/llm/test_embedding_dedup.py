from __future__ import annotations

import numpy as np

from tabstats.llm.embedding_dedup import embedding_groups

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int, filters string"


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((40, 64))
    vectors = np.concatenate([c + s * rng.standard_normal((6, 64)) for c, s in zip(centres, np.linspace(0.02, 0.25, 40))]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:9], 2 * vectors[:3]])
    labels = [[None, 1, 2][i // 6 % 3] for i in range(len(vectors))]
    rows = [(5 * i + 3, v.tolist(), y) for i, (v, y) in enumerate(zip(vectors, labels))]
    rows += [(1, None, 1), (2, [], 1), (4, [0.0] * 64, 1), (6, [float("nan")] * 64, 1), (7, [None] * 64, 1), (9, [1.0, 2.0], 1), (10, [1.0, 2.0], 1), (11, [float("inf")], 1)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    wide = vectors.astype(np.float64)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    near = wide @ wide.T >= 0.98
    known = np.array([y or 0 for y in labels])
    near &= (known[:, None] == known) & (known > 0)
    np.fill_diagonal(near, False)
    first = np.arange(len(near))
    for _ in first:
        first = np.array([min([first[i], *first[near[i]]]) for i in range(len(near))])
    for i, own in enumerate(near):
        r = got[5 * i + 3]
        assert (r.n_links, r.component_id, r.kept) == (own.sum(), 5 * first[i] + 3, first[i] == i)
    assert near.sum() > 200
    assert [(got[i].n_links, got[i].component_id) for i in (1, 2, 4, 6, 7, 9, 10, 11)] == [(0, 1), (0, 2), (0, 4), (0, 6), (0, 7), (1, 9), (1, 9), (0, 11)]


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []
