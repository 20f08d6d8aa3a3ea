"""Collaboration distances against a plain search. All films are made up for the tests."""

from __future__ import annotations

import random

from tabstats.plans.collaborations import collaboration_distance, film_correlations

SCHEMA = "film_id bigint, star string, director string, writer string"


def plain_search(rows, start):
    """Breadth-first, one person at a time."""
    films = [{p for p in row[1:] if p} for row in rows]
    distance, queue = {start: 0}, [start]
    for person in queue:
        for other in set().union(*(f for f in films if person in f)) - distance.keys():
            distance[other] = distance[person] + 1
            queue.append(other)
    return {p: distance.get(p) for f in films for p in f}


def test_distances_match_a_plain_search(spark):
    rng = random.Random(7)
    name = lambda: rng.choice([None, "", " ", *(f"p{rng.randrange(70)}" for _ in range(6))])
    rows = [(i % 60, name(), name(), name()) for i in range(75)]
    # A chain, an island, and "busy", who has most films once repeats are left out.
    rows += [(100 + i, f"c{i}", f"c{i + 1}", None) for i in range(6)] + [(200, "island", "island", "friend")]
    rows += [(300 + i, "busy", "c0", None) for i in range(20)] + [(400, "repeated", None, None)] * 40
    got = collaboration_distance(spark.createDataFrame(rows, SCHEMA))
    want = plain_search(rows, "busy")
    assert {r.person: r.distance for r in got.collect()} == want and got.count() == len(want)
    assert want["c6"] == 7 and want["island"] is None


def test_ties_and_tables_without_a_star(spark):
    tied = [(1, "b", "x", None), (2, "B", "y", None)]
    got = {r.person: r.distance for r in collaboration_distance(spark.createDataFrame(tied, SCHEMA)).collect()}
    assert got == {"B": 0, "y": 1, "b": None, "x": None}
    nobody = spark.createDataFrame([(1, None, "x", "y"), (2, "", None, None)], SCHEMA)
    assert sorted(tuple(r) for r in collaboration_distance(nobody).collect()) == [("x", None), ("y", None)]
    assert collaboration_distance(nobody.where("film_id > 5")).collect() == []


def test_correlation_of_what_does_not_vary_is_null(spark):
    rows = [(1, 1.0, 2.0), (1, 1.0, 2.0), (2, 2.0, 4.0), (3, 3.0, float("nan")), (4, None, 9.0)]
    films = spark.createDataFrame(rows, "film_id bigint, a double, b double").selectExpr("*", "1 as c")
    got = {(r.measure_a, r.measure_b): (r.n_films, r.correlation) for r in film_correlations(films, ("a", "b", "c")).collect()}
    assert got == {("a", "b"): (2, 1.0), ("a", "c"): (3, None), ("b", "c"): (3, None)}
