"""Small stored summaries of export lines, from which any span of export days is reported.

Each run of ``add_files`` summarises the files that the store doesn't hold yet and adds one
folder with three tables: the files, the totals behind the five film reports for each
export day, and sketches of each day's stars and runtimes. Totals add up and sketches merge, so a month or a
year is reported from a few rows for each day, without reading lines again. The folder
appears only when complete: a run that was stopped can be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstats.plans.film_jobs import ACTOR_EMPLOYMENT, TOTAL_RUNTIME, film_report_rows, film_report_totals
from tabstats.operators.cleaning import with_fields
from tabstats.plans.line_profiles import export_day
from tabstats.sources import hadoop_fs
from tabstats.sources.reports import commit_new_folder
from tabstats.sources.text_files import scan_report_lines

FILES, TOTALS, SKETCHES = "files", "totals", "sketches"
PERIODS = ("month", "quarter", "year")

#: Size of the sketches: 2^14 registers for stars (0.8% standard error), and 800 values a level for runtimes (0.4% of ranks).
STAR_REGISTERS_LOG2, RUNTIME_VALUES = 14, 800


def _read(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    runs = [name for name in hadoop_fs.list_names(spark, hadoop_fs.absolute(store)) if name.startswith("run-")]
    return spark.read.parquet(*(f"{hadoop_fs.absolute(store).rstrip('/')}/{run}/{table}" for run in sorted(runs))) if runs else None


def day_sketches(lines: DataFrame) -> DataFrame:
    """Mergeable sketches of each export day: ``(export_day, stars, runtimes)``, null where a day has no valid value."""
    star = F.when(ACTOR_EMPLOYMENT.valid(), ACTOR_EMPLOYMENT.key()).alias("star")
    runtime = F.when(TOTAL_RUNTIME.valid(), TOTAL_RUNTIME.measure()).alias("runtime")
    rows = with_fields(lines).select(F.inline(F.array(F.struct(export_day().alias("export_day"), star, runtime))))
    stars = F.when(F.count("star") > 0, F.hll_sketch_agg("star", STAR_REGISTERS_LOG2)).alias("stars")
    runtimes = F.when(F.count("runtime") > 0, F.kll_sketch_agg_double("runtime", RUNTIME_VALUES)).alias("runtimes")
    return rows.groupBy("export_day").agg(stars, runtimes)


def add_lines(lines: DataFrame, store: str) -> None:
    """Add the files of a table of lines that the store doesn't hold yet; a file counts once, by its name."""
    spark = lines.sparkSession
    known = _read(spark, store, FILES)
    if known is not None:
        lines = lines.join(known, "file_name", "left_anti")
    new_files = lines.select("file_name").distinct()

    def write(staging: str) -> None:
        new_files.write.parquet(f"{staging}/{FILES}")
        film_report_totals(lines.withColumn("export_day", export_day()), "export_day").write.parquet(f"{staging}/{TOTALS}")
        day_sketches(lines).write.parquet(f"{staging}/{SKETCHES}")

    if not new_files.isEmpty():
        commit_new_folder(spark, f"{store.rstrip('/')}/run-{uuid.uuid4().hex}", write)


def add_files(spark: SparkSession, path: str, store: str) -> None:
    """Add the TSV files below a folder that the store doesn't hold yet; no other file is opened."""
    path = hadoop_fs.absolute(path)
    known = _read(spark, store, FILES)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    names = listed.select("path", F.substring(F.col("path"), F.instr("path", hadoop_fs.path_part(path) + "/") + len(hadoop_fs.path_part(path)) + 1, F.lit(1 << 30)).alias("file_name"))
    new = names if known is None else names.join(known, "file_name", "left_anti")
    paths = [row.path for row in new.collect()]
    if paths:
        add_lines(scan_report_lines(spark, path, files=paths), store)


def _added_up(totals: DataFrame, *by: str) -> DataFrame:
    return totals.groupBy(*by, "grp", "key").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def _periods() -> Column:
    return F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("export_day", p).alias("start_day")) for p in PERIODS))).alias("of")


def span_reports(spark: SparkSession, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """The five film reports over all files exported from ``first`` to ``last``: ``(report, key, value)``."""
    return film_report_rows(_added_up(_read(spark, store, TOTALS).where(F.col("export_day").between(first, last))))


def period_reports(spark: SparkSession, store: str) -> DataFrame:
    """The five film reports of each month, quarter and year of exports: ``(period, start_day, report, key, value)``.

    Files without an export day in their path belong to none.
    """
    days = _added_up(_read(spark, store, TOTALS).where("export_day is not null"), "export_day")
    totals = days.select(_periods(), "grp", "key", "total", "n").select("of.*", "grp", "key", "total", "n")
    return film_report_rows(_added_up(totals, "period", "start_day"), "period", "start_day")


def _estimates(sketches: DataFrame, *by: str) -> DataFrame:
    merged = sketches.groupBy(*by).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("stars")), F.lit(0)).alias("n_stars"),
        F.when(F.count("runtimes") > 0, F.kll_merge_agg_double("runtimes")).alias("runtimes"),
    )
    shares = {"runtime_p50": 0.5, "runtime_p90": 0.9}
    return merged.select(*by, "n_stars", *(F.kll_sketch_get_quantile_double("runtimes", F.lit(q)).alias(name) for name, q in shares.items()))


def span_estimates(spark: SparkSession, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of stars and runtime percentiles from ``first`` to ``last``: ``(n_stars, runtime_p50, runtime_p90)``."""
    return _estimates(_read(spark, store, SKETCHES).where(F.col("export_day").between(first, last)))


def period_estimates(spark: SparkSession, store: str) -> DataFrame:
    """Estimated number of stars and runtime percentiles of each month, quarter and year of exports.

    Percentiles are null, and the number of stars 0, for a period without valid lines.
    """
    sketches = _read(spark, store, SKETCHES).where("export_day is not null").select(_periods(), "stars", "runtimes")
    return _estimates(sketches.select("of.*", "stars", "runtimes"), "period", "start_day")
