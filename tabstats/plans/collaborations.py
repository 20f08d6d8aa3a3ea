"""Chains of shared films between the people of the catalogue."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstats.sources.scratch import computed_once

ROLES = ("star", "director", "writer")
MEASURES = ("year", "score", "votes", "budget", "gross", "runtime")


def busiest_star(films: DataFrame) -> str | None:
    """The star with the most distinct films, the first by name among equals."""
    counts = films.where("star != ''").select("star", "film_id").distinct().groupBy("star").count()
    first = counts.orderBy(F.desc("count"), "star").first()
    return first and first.star


def collaboration_distance(films: DataFrame, start: str | None = None) -> DataFrame:
    """Fewest shared films that link each star, director and writer to ``start``: ``(person, distance)``.

    By default the start is the busiest star. People are linked by a row that names both; null and empty names are
    nobody; a person whom no chain reaches has a null distance. The search goes
    from the people just reached to their films, and from these to everybody in them, so
    that pairs of people are never listed. Each film and each person is reached once.
    """
    start = start or busiest_star(films)
    casts = films.select(F.array_distinct(F.filter(F.array(*ROLES), lambda p: p != "")).alias("people")).where(F.size("people") > 0)
    credits = computed_once(casts.distinct().select("people", F.explode("people").alias("person")))
    reached = [films.sparkSession.createDataFrame([(start, 0)], "person string, distance int").where("person is not null")]
    while True:
        # Those just reached, and all others of their films who weren't reached before.
        seen = functools.reduce(DataFrame.unionByName, reached)
        others = credits.join(reached[-1], "person").select("people").distinct().select(F.explode("people").alias("person")).distinct()
        found = computed_once(others.join(seen, "person", "left_anti").withColumn("distance", F.lit(len(reached))))
        if found.isEmpty():
            break
        reached.append(found)
    return credits.select("person").distinct().join(seen, "person", "left")


def film_correlations(films: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Pearson's correlation of each pair of measures over the films that have both: ``(measure_a, measure_b, n_films, correlation)``.

    Rows that share a film_id count once. A measure that is null, NaN or infinite is missing. The
    correlation is null if one of the two doesn't vary.
    """
    finite = [F.when(F.abs(F.col(m).cast("double")) < float("inf"), F.col(m).cast("double")).alias(m) for m in measures]
    rows = films.dropDuplicates(["film_id"]).select(finite)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1 :]]
    both = F.array(*(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))
    values = rows.select(F.inline(both))
    known = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.struct("a", "b"))
    values = values.withColumn("known", known)
    varies = (F.min("known.a") < F.max("known.a")) & (F.min("known.b") < F.max("known.b"))
    spread = F.stddev_pop("known.a") * F.stddev_pop("known.b")
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("known.a", "known.b"), spread)))
    return values.groupBy("measure_a", "measure_b").agg(F.count("known").alias("n_films"), F.when(varies, correlation).alias("correlation"))
