"""Analyses of the typed film catalogue (the ``films`` table).

Here values are already typed, so there are no header or width rules. A
measure is usable when it is not null and finite (NaN and infinities are
left out; 0 and -1 count). Keys compare as exact strings and repeated rows
count again unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstats.functions import is_finite
from tabstats.operators.aggregates import count_by, global_mean, global_sum, mean_by, mean_by_min_count
from tabstats.plans.film_jobs import (
    ACTOR_EMPLOYMENT,
    AVERAGE_RUNTIME,
    GENRE_AVERAGE_SCORE,
    LISTED_RATINGS,
    RATING_AVERAGE_VOTES,
    TOTAL_RUNTIME,
)

FILM_COLUMNS = (
    "film_id", "title", "rating", "genre", "year", "released", "score", "votes", "director",
    "writer", "star", "country", "budget", "gross", "company", "runtime",
)


def usable(col: str) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(col), F.col(col))


def films_total_votes(films: DataFrame) -> DataFrame:
    """Sum of usable votes as one ``(metric, value)`` row; no row when none qualifies."""
    return global_sum(films.select(usable("votes").alias("votes")), "votes", "total_votes")


def films_average_score(films: DataFrame) -> DataFrame:
    """Mean usable score as one ``(metric, value)`` row; no row when none qualifies."""
    return global_mean(films.select(usable("score").alias("score")), "score", "average_score")


def films_per_genre(films: DataFrame) -> DataFrame:
    """Rows per genre value, null being a group of its own."""
    return count_by(films, "genre", out="n_films")


def films_mean_runtime_by_rating(films: DataFrame) -> DataFrame:
    """Mean usable runtime per rating (null a group of its own); ratings without one are absent."""
    return mean_by(films.select("rating", usable("runtime").alias("runtime")), "rating", "runtime", out="avg_runtime")


def star_average_score(films: DataFrame, min_count: int = 10) -> DataFrame:
    """Mean usable score per non-empty star with at least ``min_count`` scored rows."""
    rows = films.where(F.col("star") != "").select("star", usable("score").alias("score"))
    return mean_by_min_count(rows, "star", "score", min_count, out="avg_score")


def genre_rating_scores(films: DataFrame) -> DataFrame:
    """Rows and mean usable score per (genre, rating) pair; rows without both keys or a usable score are left out."""
    rows = films.where(F.col("genre").isNotNull() & F.col("rating").isNotNull() & is_finite("score"))
    return rows.groupBy("genre", "rating").agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("avg_score")
    )


def yearly_film_stats(films: DataFrame) -> DataFrame:
    """Per non-null year: rows, mean usable score, mean usable runtime, total gross (null when nothing to use)."""
    return films.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(usable("score")).alias("avg_score"),
        F.avg(usable("runtime")).alias("avg_runtime"),
        F.sum("gross").alias("total_gross"),
    )


def director_film_counts(films: DataFrame) -> DataFrame:
    """Per non-null director: distinct films and catalogue rows."""
    return films.where(F.col("director").isNotNull()).groupBy("director").agg(
        F.count_distinct("film_id").alias("n_films"), F.count(F.lit(1)).alias("n_rows")
    )


def company_gross_totals(films: DataFrame) -> DataFrame:
    """Per company: rows with a gross and their total gross."""
    rows = films.where(F.col("company").isNotNull() & F.col("gross").isNotNull())
    return rows.groupBy("company").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("gross").alias("total_gross"))


def distinct_films(films: DataFrame) -> DataFrame:
    """The catalogue with exact repeated rows removed: one row per film_id.

    Rows that share a film_id are copies of each other, so comparing all
    columns is exact; it is planned as a hash aggregate, without a sort. Spark's
    deduplication treats null as equal to null and NaN as equal to NaN.
    """
    return films.select(*FILM_COLUMNS).dropDuplicates()


def films_reports(films: DataFrame) -> DataFrame:
    """The five film reports from the typed catalogue, as ``(report, key, value)``, in one scan and one shuffle."""
    runtime = usable("runtime")
    votes = usable("votes")
    score = usable("score")
    genre_ok = F.col("genre").isNotNull() & (F.col("genre") != "")

    def entry(grp: str, key: Column, measure: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(grp).alias("grp"), key.alias("key"), measure.alias("measure")))

    no_measure = F.lit(None).cast("double")
    entries = F.array(
        entry(TOTAL_RUNTIME.name, F.lit(TOTAL_RUNTIME.name), runtime, runtime.isNotNull()),
        entry(ACTOR_EMPLOYMENT.name, F.col("star"), no_measure, F.col("star") != ""),
        entry(RATING_AVERAGE_VOTES.name, F.col("rating"), votes, F.col("rating").isin(list(LISTED_RATINGS)) & votes.isNotNull()),
        entry(GENRE_AVERAGE_SCORE.name, F.col("genre"), score, genre_ok & score.isNotNull()),
    )
    exploded = films.select(F.inline(F.array_compact(entries)))
    agg = exploded.groupBy("grp", "key").agg(F.sum("measure").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    mean = F.col("_sum") / F.col("_n")
    grp = F.col("grp")

    def row(name: str, key: Column, value: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("report"), key.alias("key"), value.cast("double").alias("value")))

    rows = F.array(
        row(TOTAL_RUNTIME.name, F.lit(TOTAL_RUNTIME.name), F.col("_sum"), grp == TOTAL_RUNTIME.name),
        row(AVERAGE_RUNTIME.name, F.lit(AVERAGE_RUNTIME.name), mean, grp == TOTAL_RUNTIME.name),
        row(ACTOR_EMPLOYMENT.name, F.col("key"), F.col("_n"), grp == ACTOR_EMPLOYMENT.name),
        row(RATING_AVERAGE_VOTES.name, F.col("key"), mean, grp == RATING_AVERAGE_VOTES.name),
        row(GENRE_AVERAGE_SCORE.name, F.col("key"), mean, (grp == GENRE_AVERAGE_SCORE.name) & (F.col("_n") >= GENRE_AVERAGE_SCORE.min_count)),
    )
    return agg.select(F.inline(F.array_compact(rows)))


def genre_top_films(films: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scored films of each genre, more votes and then the smaller film_id first among equals.

    Spark keeps the first ``n`` of a genre in each task before it shuffles them.
    """
    columns = ["genre", "film_id", "title", "score", "votes"]
    rows = films.where((F.col("genre") != "") & is_finite("score")).select(*columns).dropDuplicates()
    best_first = Window.partitionBy("genre").orderBy(F.desc("score"), usable("votes").desc_nulls_last(), "film_id")
    ranked = rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("genre", "rank", "film_id", "title", "score", "votes")


MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
# Month, day, year and country of text such as "March 5, 1983 (United States)".
RELEASE_PATTERN = rf"^({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}}) \(([^()]+)\)\z"


def release_calendar(films: DataFrame) -> DataFrame:
    """Films and gross per month and country of release, both read from the release text.

    Text of another form, or that names no possible date, counts under null for both.
    """

    def part(i: int) -> Column:
        return F.regexp_extract("released", RELEASE_PATTERN, i)

    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(1))
    rows = films.select("film_id", "released", "gross").dropDuplicates()
    dated = rows.withColumn("day", F.concat_ws("-", part(3), month, part(2)).try_cast("date"))
    keyed = dated.select(
        F.trunc("day", "month").alias("release_month"),
        F.when(F.col("day").isNotNull(), part(4)).alias("release_country"),
        usable("gross").alias("gross"),
    )
    return keyed.groupBy("release_month", "release_country").agg(
        F.count(F.lit(1)).alias("n_films"), F.sum("gross").alias("total_gross")
    )
