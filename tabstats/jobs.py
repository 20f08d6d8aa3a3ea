"""Command-line entry: ``<job> <input> <output>``.

Run with ``run_job.py`` beside the package, or ``python -m tabstats.jobs``::

    spark-submit --py-files tabstats.zip \\
        run_job.py genre_average_score /data/exports /reports/genres

Jobs over TSV export files: a folder, one file or a path pattern (``--input-format parquet`` reads a
``film_lines``-shaped Parquet table instead):

* ``total_runtime`` (alias ``total``), ``average_runtime`` (``average``),
  ``actor_employment`` (``employment``), ``rating_average_votes``
  (``ratescore``), ``genre_average_score`` (``genrescore``): one report,
  written as ``key<TAB>value`` lines in UTF-8 byte order of the key.
* ``film_reports``: all five reports from one read, each to
  ``<output>/<report>``.
* ``quarantine``: every rejected line, per report and reason, as Parquet.
* ``films_from_lines``: the typed film table, stored as catalog table
  ``<output>``.

* ``day_summaries``: add the files not summarised yet to the summaries in ``<output>``.
* ``period_reports``, ``period_estimates``: report every month, quarter and year from the
  summaries in ``<input>``, as catalog table ``<output>``.

Jobs over a folder of CSV files:

* ``csv_to_tsv``: one TSV file per input file, records in order.
* ``single_csv_to_tsv``: one CSV file of any size, read by many tasks, as TSV parts that
  hold the whole file in its order when joined by name.
* ``csv_film_reports``: convert to TSV files under ``<output>/tsv``, then run
  the five reports on those files, each to ``<output>/<report>``.
* ``csv_quarantine``: records that cannot become a catalogue row, with their text.

Jobs over a Parquet table of the typed catalogue (``films``), each stored as
catalog table ``<output>`` and replaced whole on a rerun: ``distinct_films``,
``films_reports``, ``star_average_score``, ``genre_rating_scores``,
``yearly_film_stats``, ``director_film_counts``, ``company_gross_totals`` and
the per-measure totals and means.

Streaming, over a landing folder that keeps receiving TSV files:

* ``stream_film_reports``: publish the five reports after every batch.
* ``stream_actor_employment``, ``stream_export_day_totals``: publish the
  per-star counts, or the runtime totals per export day, after every batch.
* ``stream_quarantine``: append every rejected line to a Parquet folder.
* ``stream_film_load``: add the typed films of each delivered content once.
* ``stream_corrected_reports``: the five reports where corrected exports replace earlier ones.

``--checkpoint`` names the progress folder; by default it is derived from the
job and the output under ``spark.checkpoint.dir``, so rerunning the same
command resumes. ``--available-now`` processes the files present and stops.

Every output folder must not exist yet; it appears only once complete. A job that was
stopped can simply be run again.
"""

from __future__ import annotations

import argparse
import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession

from tabstats.plans import catalogue, conversion, day_summaries, film_jobs, line_views
from tabstats.sources import hadoop_fs
from tabstats.sources.csv_files import scan_csv_records, write_tsv_files
from tabstats.sources.reports import commit_new_folder, commit_new_folders, write_key_values, write_lines
from tabstats.sources.split_files import scan_split_csv
from tabstats.sources.tables import save_table
from tabstats.sources.text_files import scan_lines, scan_report_lines

# Analyses of the typed catalogue; each reads a Parquet films table and is
# stored as catalog table <output>.
CATALOGUE_JOBS = (
    "distinct_films",
    "films_reports",
    "films_total_votes",
    "films_average_score",
    "films_per_genre",
    "films_mean_runtime_by_rating",
    "star_average_score",
    "genre_rating_scores",
    "yearly_film_stats",
    "director_film_counts",
    "company_gross_totals",
)

# Reports from stored day summaries, each stored as catalog table <output>.
PERIOD_JOBS = {"period_reports": day_summaries.period_reports, "period_estimates": day_summaries.period_estimates}

# Streaming jobs and the functions that start them.
STREAM_JOBS = {
    "stream_film_reports": "start_film_reports_stream",
    "stream_actor_employment": "start_actor_employment_stream",
    "stream_export_day_totals": "start_export_day_totals_stream",
    "stream_quarantine": "start_rejected_lines_stream",
    "stream_film_load": "start_film_load_stream",
    "stream_corrected_reports": "start_corrected_reports_stream",
}

# Sub-folder of a CSV ingest's output that holds the converted TSV files.
CONVERTED = "tsv"

ALIASES = {
    "total": "total_runtime",
    "average": "average_runtime",
    "employment": "actor_employment",
    "ratescore": "rating_average_votes",
    "genrescore": "genre_average_score",
}


def stream_checkpoint(root: str, job: str, output: str) -> str:
    """The progress folder of a stream: the same for every run of one job into one output.

    A restart therefore resumes where the last run stopped instead of
    starting over.
    """
    digest = hashlib.sha1(hadoop_fs.absolute(output).encode("utf-8")).hexdigest()[:16]
    return f"{root.rstrip('/')}/streams/{job}-{digest}"


def read_lines(spark: SparkSession, path: str, input_format: str, offsets: bool = False) -> DataFrame:
    if input_format == "parquet":
        return spark.read.parquet(path)
    return scan_lines(spark, path) if offsets else scan_report_lines(spark, path)


def write_report(df: DataFrame, report: film_jobs.FilmReport, path: str, single_file: bool = False) -> None:
    write_key_values(df, path, report.key_col, report.value_col, single_file=single_file)


def write_all_reports(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write the ``(report, key, value)`` rows as one key/value folder per report in ``folder``.

    The rows are kept once computed, so the five writes don't repeat the scan.
    """
    stored = film_jobs.as_report_text(rows).persist()
    for report in film_jobs.REPORTS:
        write_key_values(stored.where(stored.report == report.name), f"{folder}/{report.name}", "key", "value", single_file=single_file)
    stored.unpersist()


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabstats.jobs", description="Film-catalogue reports on Spark.")
    names = (
        [r.name for r in film_jobs.REPORTS]
        + ["film_reports", "quarantine", "films_from_lines", "csv_to_tsv", "single_csv_to_tsv", "csv_film_reports", "csv_quarantine"]
        + ["day_summaries", *PERIOD_JOBS]
        + list(CATALOGUE_JOBS)
        + list(STREAM_JOBS)
    )
    parser.add_argument("job", help="one of: " + ", ".join(names) + "; or " + ", ".join(ALIASES))
    parser.add_argument("input", help="TSV or CSV files (a folder, one file or a pattern), or a Parquet table")
    parser.add_argument("output", help="output folder (must not exist), or table name for table jobs")
    parser.add_argument("--input-format", choices=["lines", "parquet"], default="lines")
    parser.add_argument("--single-file", action="store_true", help="write each report as one part file")
    parser.add_argument("--checkpoint", help="progress folder of a stream")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--max-file-age", help="leave out files this much older than the newest, such as 30d")
    parser.add_argument("--available-now", action="store_true", help="process the files present, then stop")
    args = parser.parse_args(argv)
    job = ALIASES.get(args.job, args.job)
    spark = spark or SparkSession.builder.appName(f"tabstats {job}").getOrCreate()

    if job in film_jobs.REPORTS_BY_NAME:
        report = film_jobs.REPORTS_BY_NAME[job]
        lines = read_lines(spark, args.input, args.input_format)
        write_report(film_jobs.run_report(lines, report), report, args.output, args.single_file)
    elif job == "film_reports":
        reports = film_jobs.film_reports(read_lines(spark, args.input, args.input_format))
        commit_new_folders(spark, args.output, list(film_jobs.REPORTS_BY_NAME), lambda staging: write_all_reports(reports, staging, args.single_file))
    elif job == "quarantine":
        lines = read_lines(spark, args.input, args.input_format, offsets=True)
        rejected = film_jobs.quarantine_rejected_lines(lines)
        commit_new_folder(spark, args.output, lambda staging: rejected.write.parquet(staging))
    elif job == "films_from_lines":
        save_table(line_views.films_from_lines(read_lines(spark, args.input, args.input_format, offsets=True)), args.output)
    elif job == "day_summaries":
        day_summaries.add_files(spark, args.input, args.output)
    elif job in PERIOD_JOBS:
        save_table(PERIOD_JOBS[job](spark, args.input), args.output)
    elif job in CATALOGUE_JOBS:
        films = spark.read.parquet(args.input)
        save_table(getattr(catalogue, job)(films), args.output)
    elif job == "csv_to_tsv":
        write_tsv_files(conversion.csv_to_tsv(scan_csv_records(spark, args.input)), args.output)
    elif job == "csv_film_reports":

        def convert_and_report(staging: str) -> None:
            write_tsv_files(conversion.csv_to_tsv(scan_csv_records(spark, args.input)), f"{staging}/{CONVERTED}")
            lines = scan_report_lines(spark, f"{staging}/{CONVERTED}")
            write_all_reports(film_jobs.film_reports(lines), staging, args.single_file)

        commit_new_folders(spark, args.output, [*film_jobs.REPORTS_BY_NAME, CONVERTED], convert_and_report)
    elif job == "single_csv_to_tsv":
        write_lines(conversion.csv_file_to_tsv(scan_split_csv(spark, args.input)), args.output, "tsv")
    elif job == "csv_quarantine":
        listed = conversion.csv_quarantine(scan_csv_records(spark, args.input))
        commit_new_folder(spark, args.output, lambda staging: listed.write.parquet(staging))
    elif job in STREAM_JOBS:
        from tabstats import streaming

        checkpoint = args.checkpoint
        if checkpoint is None:
            root = spark.sparkContext.getCheckpointDir()
            if root is None:
                parser.error("pass --checkpoint or set spark.checkpoint.dir to a shared folder")
            checkpoint = stream_checkpoint(root, job, args.output)
        start = getattr(streaming, STREAM_JOBS[job])
        query = start(
            spark,
            args.input,
            args.output,
            checkpoint,
            max_files_per_trigger=args.files_per_batch,
            available_now=args.available_now,
            **({"max_file_age": args.max_file_age} if args.max_file_age else {}),
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    else:
        parser.error(f"unknown job {args.job!r}")
    return 0


def main() -> None:
    sys.exit(run())


if __name__ == "__main__":
    main()
