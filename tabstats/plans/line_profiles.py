"""Profiles, rankings and estimates over the export lines.

Each one answers a question a data team asks of the film reports: who tops
them, how runtimes are spread, which files and fields are dirty, which lines
were exported twice, which ratings the rating report ignores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstats.functions import field_at, is_number
from tabstats.operators.cleaning import with_fields
from tabstats.operators.numbering import with_row_numbers
from tabstats.plans.film_jobs import (
    ACTOR_EMPLOYMENT,
    HEADER_TEXT,
    LISTED_RATINGS,
    POSITION,
    RATING_AVERAGE_VOTES,
    TOTAL_RUNTIME,
    actor_employment,
    valid_rows,
)
from tabstats.sources.reports import key_value_text

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def actor_employment_report_lines(lines: DataFrame) -> DataFrame:
    """The actor report as numbered text lines ``star<TAB>n_movies``, in UTF-8 byte order of the star."""
    report = actor_employment(lines).select("star", key_value_text("star", "n_movies").alias("line"))
    numbered = with_row_numbers(report, ["star"], out="line_no")
    return numbered.select("line_no", "line")


def top_actors(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stars with the most valid lines; ties by star in byte order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    k rows per task, so no task sees more than its own share of stars.
    """
    order = [F.col("n_movies").desc(), F.col("star")]
    top = actor_employment(lines).orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "star", "n_movies")


def approx_distinct_stars(lines: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct stars among valid actor lines.

    By default the count is exact: a two-phase distinct in which every task
    collapses its own stars before the shuffle, so the exchange carries at
    most one row per star per task and the hot star costs one row. Name pools
    grow far more slowly than lines, and this is cheaper than Spark's
    HyperLogLog++ at the precision a 2% bound needs (2^16 registers per
    buffer). Pass ``rsd`` to use the sketch instead when the number of
    distinct keys itself is too large to shuffle.
    """
    stars = valid_rows(lines, ACTOR_EMPLOYMENT)
    n = F.count_distinct("key") if rsd is None else F.approx_count_distinct("key", rsd)
    return stars.agg(n.cast("bigint").alias("n_stars"))


def approx_runtime_quantiles(lines: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of valid runtimes (rank error about N / ``accuracy``); no rows without runtimes."""
    runtimes = valid_rows(lines, TOTAL_RUNTIME)
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = runtimes.agg(F.percentile_approx("measure", qs, accuracy).alias("values"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("runtime"))))


def approx_top_actors(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Stars carrying at least ``share`` of the valid actor lines, with their counts.

    Counting is exact: the per-star count is a combinable aggregate, so the
    shuffle carries at most one row per star per task, and the hot star that
    carries a tenth of all lines costs no more than any other.
    """
    counts = actor_employment(lines)
    if lines.sparkSession.sparkContext.getCheckpointDir() is not None:
        # The counts are read twice (for the total, then for the filter);
        # storing them once keeps the input from being scanned twice.
        counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("n_movies"))
    heavy = counts.where(F.col("n_movies") >= F.lit(share) * total.scalar())
    return heavy.select("star", F.col("n_movies").alias("n_movies_est"))


def actor_distinct_titles(lines: DataFrame) -> DataFrame:
    """Per star: valid lines and distinct titles (field 0, exact text)."""
    rows = valid_rows(lines, ACTOR_EMPLOYMENT, {"title": field_at("fields", POSITION["title"])})
    return rows.groupBy(F.col("key").alias("star")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("title").alias("n_titles")
    )


def runtime_histogram(lines: DataFrame, width: float = 10.0) -> DataFrame:
    """Valid runtimes per bucket ``[bucket_start, bucket_start + width)``."""
    runtimes = valid_rows(lines, TOTAL_RUNTIME)
    # floor() gives a 64-bit integer. Beyond 2^53 neighbouring doubles lie further
    # apart than most widths, so a larger measure starts its own bucket.
    turn = F.col("measure") / width
    bucket = F.when(F.abs(turn) < 2.0**53, F.floor(turn) * width).otherwise(F.col("measure")).cast("double")
    return runtimes.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_lines"))


def file_quality_report(lines: DataFrame) -> DataFrame:
    """Per export file: landing time, lines, header, and how the lines fare in the runtime reports."""
    parsed = with_fields(lines)
    reason = TOTAL_RUNTIME.reason()
    per_line = parsed.select("file_name", "loaded_at", reason.alias("reason"))

    def n(r: str):
        return F.count(F.when(F.col("reason") == r, 1))

    return per_line.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("reason") == "header").alias("has_header"),
        n("ok").alias("n_valid"),
        n("wrong_width").alias("n_wrong_width"),
        n("bad_number").alias("n_bad_number"),
    )


def repeated_film_lines(lines: DataFrame) -> DataFrame:
    """Line texts found in more than one row, with copies and files; empty and header texts left out."""
    films = lines.where((F.col("line") != "") & (F.col("line") != HEADER_TEXT))
    # Dealt out by line once, both counts follow without moving the text again.
    films = films.select("line", "file_name").repartition("line")
    counted = films.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("file_name").alias("n_files")
    )
    return counted.where(F.col("n_copies") > 1)


def unlisted_rating_counts(lines: DataFrame) -> DataFrame:
    """Rating values outside the listed ratings on lines the rating report could otherwise read."""
    parsed = with_fields(lines).where(~RATING_AVERAGE_VOTES.header() & RATING_AVERAGE_VOTES.width_ok())
    rating = field_at("fields", POSITION["rating"])
    unlisted = parsed.select(rating.alias("rating")).where(~F.col("rating").isin(list(LISTED_RATINGS)))
    return unlisted.groupBy("rating").agg(F.count(F.lit(1)).alias("n_lines"))


def field_fill_profile(lines: DataFrame) -> DataFrame:
    """Per field position: lines that have it, lines where it is empty, lines where it is a number."""
    parsed = with_fields(lines)
    cells = parsed.select(F.posexplode("fields").alias("position", "value"))
    return cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_empty"),
        F.count(F.when(is_number(F.col("value")), 1)).alias("n_numbers"),
    )


def export_day(file_name: str = "file_name"):
    """The export day of a file: its ``YYYY-MM-DD`` folder, as a date (null when absent or invalid)."""
    day = F.regexp_extract(F.col(file_name), r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(day != "", F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date"))


def export_day_runtime_totals(lines: DataFrame) -> DataFrame:
    """Valid runtime lines and their total per export day; days without one are absent."""
    rows = valid_rows(lines, TOTAL_RUNTIME, {"export_day": export_day()})
    return rows.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("n_valid"), F.sum("measure").alias("total_runtime")
    )


def late_export_files(lines: DataFrame) -> DataFrame:
    """Export files that landed on a later day than their export day.

    One row per such file: file_name, export_day, loaded_at, days_late (whole
    calendar days between the export day and the landing day) and n_lines.
    These are the files a per-day report must absorb after the day is past;
    files without a dated folder are left out.
    """
    per_file = lines.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines")
    )
    day = export_day()
    late = per_file.select(
        "file_name",
        day.alias("export_day"),
        "loaded_at",
        F.datediff(F.col("loaded_at").cast("date"), day).alias("days_late"),
        "n_lines",
    )
    return late.where(F.col("days_late") > 0)


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    """Canonical form of a name: NFC-normalized after lower-casing and trimming spaces."""
    return names.str.strip(" ").str.lower().str.normalize("NFC")


def _spellings_by_name(lines: DataFrame) -> DataFrame:
    """Valid actor lines per raw star spelling, keyed by the spelling's canonical name.

    Spellings are counted first (one row per spelling per task after partial
    aggregation), so the Python helper runs once per distinct spelling, not
    once per line.
    """
    spellings = valid_rows(lines, ACTOR_EMPLOYMENT).groupBy(F.col("key").alias("star")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return spellings.select("star", _name_key(F.col("star")).alias("name_key"), "n_lines")


def canonical_actor_employment(lines: DataFrame) -> DataFrame:
    """The actor report over canonical names: name_key, n_movies, n_spellings.

    Lines are valid as in the actor report; stars are merged when they are
    the same name up to case, surrounding spaces and Unicode composition.
    Comparing it with the exact-string report shows how much that rule splits
    one actor's films.
    """
    grouped = _spellings_by_name(lines).groupBy("name_key").agg(
        F.sum("n_lines").alias("n_movies"), F.count(F.lit(1)).alias("n_spellings")
    )
    return grouped.where(F.col("name_key") != "")


def star_name_variants(lines: DataFrame) -> DataFrame:
    """Stars written more than one way: raw spellings that share a canonical name.

    The actor report compares stars as exact strings, so ``Émile`` composed
    and decomposed, ``ann`` and ``Ann``, or ``Ann`` with a trailing space are
    different actors there. This lists every canonical name (lower case,
    spaces trimmed, Unicode NFC) with more than one raw spelling among the
    valid actor lines: name_key, n_variants, n_lines.
    """
    grouped = _spellings_by_name(lines).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sum("n_lines").alias("n_lines")
    )
    return grouped.where(F.col("n_variants") > 1)
