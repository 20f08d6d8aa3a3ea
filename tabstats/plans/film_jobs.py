"""The five film reports over TSV export lines, and their skip accounting.

Input is a table of lines shaped like ``film_lines``: file_name, line_offset
(byte offset; 0 is a file's first line) and line. Each report has its own row
rules, applied in this order, and the first that fails gives the line's
reason:

* ``header``      the file's first line contains the report's column name
* ``wrong_width`` the field count is outside the report's width rule
* ``bad_key``     the key field is empty, or not one of the listed ratings
* ``bad_number``  the measured field is not a number
* ``ok``          the line counts

Fields are the line split at every TAB with trailing empty fields dropped;
quotes mean nothing. Keys compare as exact strings. Repeated lines count
again, because each export line is one observation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstats.functions import field_at, is_number, parse_number
from tabstats.operators.cleaning import is_header, with_fields

# The 15 catalogue fields in file order; a field's index is its position.
FILM_FIELDS = (
    "title", "rating", "genre", "year", "released", "score", "votes", "director",
    "writer", "star", "country", "budget", "gross", "company", "runtime",
)
POSITION = {name: i for i, name in enumerate(FILM_FIELDS)}

# The audience ratings the rating report covers, matched exactly.
LISTED_RATINGS = ("G", "PG", "PG-13", "R")

HEADER_TEXT = "\t".join(FILM_FIELDS)


@dataclass(frozen=True)
class FilmReport:
    """Row rules and aggregate of one report."""

    name: str
    header_token: str
    width: int
    exact_width: bool
    result: str  # "sum", "mean" or "count"
    key_col: str
    value_col: str
    key_field: int | None = None
    listed_keys: tuple[str, ...] | None = None
    measure_field: int | None = None
    min_count: int = 1

    def header(self) -> Column:
        return is_header([self.header_token])

    def width_ok(self) -> Column:
        n = F.col("n_fields")
        return n == self.width if self.exact_width else n >= self.width

    def key(self) -> Column:
        if self.key_field is None:
            return F.lit(self.name)
        return field_at("fields", self.key_field)

    def key_ok(self) -> Column:
        if self.key_field is None:
            return F.lit(True)
        if self.listed_keys is not None:
            return self.key().isin(list(self.listed_keys))
        return self.key() != ""

    def measure(self) -> Column:
        if self.measure_field is None:
            return F.lit(None).cast("double")
        return parse_number(field_at("fields", self.measure_field))

    def measure_ok(self) -> Column:
        if self.measure_field is None:
            return F.lit(True)
        return self.measure().isNotNull()

    def measure_is_number(self) -> Column:
        """The same test as ``measure_ok``, without computing the number."""
        if self.measure_field is None:
            return F.lit(True)
        return F.coalesce(is_number(field_at("fields", self.measure_field)), F.lit(False))

    def valid(self) -> Column:
        return ~self.header() & self.width_ok() & self.key_ok() & self.measure_ok()

    def reason(self) -> Column:
        return (
            F.when(self.header(), "header")
            .when(~self.width_ok(), "wrong_width")
            .when(~self.key_ok(), "bad_key")
            .when(~self.measure_is_number(), "bad_number")
            .otherwise("ok")
        )


TOTAL_RUNTIME = FilmReport(
    "total_runtime", "runtime", 15, True, "sum", "metric", "value", measure_field=POSITION["runtime"]
)
AVERAGE_RUNTIME = FilmReport(
    "average_runtime", "runtime", 15, True, "mean", "metric", "value", measure_field=POSITION["runtime"]
)
ACTOR_EMPLOYMENT = FilmReport(
    "actor_employment", "star", 10, False, "count", "star", "n_movies", key_field=POSITION["star"]
)
RATING_AVERAGE_VOTES = FilmReport(
    "rating_average_votes", "rating", 7, False, "mean", "rating", "avg_votes",
    key_field=POSITION["rating"], listed_keys=LISTED_RATINGS, measure_field=POSITION["votes"],
)
GENRE_AVERAGE_SCORE = FilmReport(
    "genre_average_score", "genre", 6, False, "mean", "genre", "avg_score",
    key_field=POSITION["genre"], measure_field=POSITION["score"], min_count=10,
)

REPORTS = (TOTAL_RUNTIME, AVERAGE_RUNTIME, ACTOR_EMPLOYMENT, RATING_AVERAGE_VOTES, GENRE_AVERAGE_SCORE)
REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def valid_rows(lines: DataFrame, report: FilmReport, extra: dict[str, Column] | None = None) -> DataFrame:
    """The lines a report counts, as (key, measure) plus any ``extra`` columns.

    ``extra`` maps output names to expressions over the input columns and
    ``fields`` (the split line).

    Each line yields a one-element array holding its (key, measure) when it
    is valid, which a generator unpacks. The split and the number parse are
    then evaluated once per line; a ``where`` followed by a ``select`` would
    evaluate them in both, since Catalyst inlines the projected columns into
    the pushed-down filter.
    """
    parsed = with_fields(lines)
    extra_cols = [c.alias(name) for name, c in (extra or {}).items()]
    entry = F.when(
        report.valid(), F.struct(report.key().alias("key"), report.measure().alias("measure"), *extra_cols)
    )
    return parsed.select(F.inline(F.array_compact(F.array(entry))))


def run_report(lines: DataFrame, report: FilmReport) -> DataFrame:
    """One report with its own column names."""
    rows = valid_rows(lines, report)
    if report.result == "count":
        out = rows.groupBy("key").agg(F.count(F.lit(1)).alias("value"))
    else:
        agg = rows.groupBy("key").agg(F.sum("measure").alias("_sum"), F.count("measure").alias("_n"))
        if report.min_count > 1:
            agg = agg.where(F.col("_n") >= report.min_count)
        value = F.col("_sum") if report.result == "sum" else F.col("_sum") / F.col("_n")
        out = agg.select("key", value.cast("double").alias("value"))
    return out.select(F.col("key").alias(report.key_col), F.col("value").alias(report.value_col))


def total_runtime(lines: DataFrame) -> DataFrame:
    """Sum of valid runtimes as one ``(metric, value)`` row; no row when none is valid."""
    return run_report(lines, TOTAL_RUNTIME)


def average_runtime(lines: DataFrame) -> DataFrame:
    """Mean of valid runtimes as one ``(metric, value)`` row; no row when none is valid."""
    return run_report(lines, AVERAGE_RUNTIME)


def actor_employment(lines: DataFrame) -> DataFrame:
    """Valid lines per lead actor: ``(star, n_movies)``."""
    return run_report(lines, ACTOR_EMPLOYMENT)


def rating_average_votes(lines: DataFrame) -> DataFrame:
    """Mean votes per listed rating: ``(rating, avg_votes)``."""
    return run_report(lines, RATING_AVERAGE_VOTES)


def genre_average_score(lines: DataFrame) -> DataFrame:
    """Mean score per genre with at least ten valid scores: ``(genre, avg_score)``."""
    return run_report(lines, GENRE_AVERAGE_SCORE)


def film_report_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Sum and count per (group, key) for all five reports, from one scan and one shuffle.

    Columns of the lines named in ``by`` give separate totals for each of their values.

    Every line contributes up to four (group, key, measure) entries, one per
    distinct rule set (the two runtime reports share theirs). The result,
    ``(grp, key, total, n)``, is combinable: totals of disjoint inputs add up,
    which is what lets a stream keep it as state.
    """
    parsed = with_fields(lines)
    groups = [TOTAL_RUNTIME, ACTOR_EMPLOYMENT, RATING_AVERAGE_VOTES, GENRE_AVERAGE_SCORE]
    entries = F.array(*[
        F.when(r.valid(), F.struct(F.lit(r.name).alias("grp"), r.key().alias("key"), r.measure().alias("measure")))
        for r in groups
    ])
    exploded = parsed.select(*by, F.inline(F.array_compact(entries)))
    return exploded.groupBy(*by, "grp", "key").agg(F.sum("measure").alias("total"), F.count(F.lit(1)).alias("n"))


def film_report_rows(totals: DataFrame, *by: str) -> DataFrame:
    """Turn ``film_report_totals`` into the reports' ``(report, key, value)`` rows, behind the columns ``by``."""

    def row(report: FilmReport, value: Column, when: Column) -> Column:
        key = F.lit(report.name) if report.key_field is None else F.col("key")
        return F.when(when, F.struct(F.lit(report.name).alias("report"), key.alias("key"), value.cast("double").alias("value")))

    mean = F.col("total") / F.col("n")
    grp = F.col("grp")
    rows = F.array(
        row(TOTAL_RUNTIME, F.col("total"), grp == TOTAL_RUNTIME.name),
        row(AVERAGE_RUNTIME, mean, grp == TOTAL_RUNTIME.name),
        row(ACTOR_EMPLOYMENT, F.col("n"), grp == ACTOR_EMPLOYMENT.name),
        row(RATING_AVERAGE_VOTES, mean, grp == RATING_AVERAGE_VOTES.name),
        row(GENRE_AVERAGE_SCORE, mean, (grp == GENRE_AVERAGE_SCORE.name) & (F.col("n") >= GENRE_AVERAGE_SCORE.min_count)),
    )
    return totals.select(*by, F.inline(F.array_compact(rows)))


def as_report_text(rows: DataFrame) -> DataFrame:
    """``(report, key, value)`` rows with ``value`` as the text a report file holds.

    Counting reports print whole numbers (``Ann<TAB>8``), the others Spark's
    text form of a double (``total_runtime<TAB>700.5``), as the single
    reports write them.
    """
    counts = [r.name for r in REPORTS if r.result == "count"]
    value = F.when(F.col("report").isin(counts), F.col("value").cast("bigint").cast("string")).otherwise(
        F.col("value").cast("string")
    )
    return rows.select("report", "key", value.alias("value"))


def film_reports(lines: DataFrame) -> DataFrame:
    """All five reports from one scan and one shuffle, as ``(report, key, value)``."""
    return film_report_rows(film_report_totals(lines))


def _reasons(lines: DataFrame, keep: list[str]) -> DataFrame:
    parsed = with_fields(lines)
    per_job = F.array(*[F.struct(F.lit(r.name).alias("job"), r.reason().alias("reason")) for r in REPORTS])
    return parsed.select(*keep, F.inline(per_job))


def film_skip_report(lines: DataFrame) -> DataFrame:
    """Lines per report and reason: ``(job, reason, n_lines)``; per job the counts sum to the line count."""
    return _reasons(lines, []).groupBy("job", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


REJECTED_REASONS = ("wrong_width", "bad_key", "bad_number")


def quarantine_rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per line and report that rejects it: file_name, line_offset, job, reason, line.

    Headers and valid lines are not rejected. No shuffle: this is a
    per-line projection, so it streams at scan speed.
    """
    keep = ["file_name", "line_offset", "line"]
    rejected = _reasons(lines, keep).where(F.col("reason").isin(list(REJECTED_REASONS)))
    return rejected.select("file_name", "line_offset", "job", "reason", "line")
