"""One entry point per analysis, reading the standard tables from a folder.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (``film_lines``, ``film_csv``, ``film_exports``, ``films``) and returns the
analysis as a DataFrame; nothing is collected. The DataFrame-level functions
in ``tabstats.plans`` do the work and accept any table of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstats.plans import catalogue, collaborations, conversion, corrections, day_summaries, exports, film_jobs, line_profiles, line_views, master_records
from tabstats.sources.scratch import scratch_folder
from tabstats.sources.tables import read_table


def film_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_lines")


def film_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_csv")


def film_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_exports")


def films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


# The five film reports over export lines.


def total_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.total_runtime(film_lines(spark, folder))


def average_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.average_runtime(film_lines(spark, folder))


def actor_employment(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.actor_employment(film_lines(spark, folder))


def rating_average_votes(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.rating_average_votes(film_lines(spark, folder))


def genre_average_score(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.genre_average_score(film_lines(spark, folder))


def film_reports(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.film_reports(film_lines(spark, folder))


def film_skip_report(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.film_skip_report(film_lines(spark, folder))


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return film_jobs.quarantine_rejected_lines(film_lines(spark, folder))


# Single-rule views of the export lines.


def split_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.split_line_fields(film_lines(spark, folder))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.drop_header_lines(film_lines(spark, folder), "star")


def exact_width_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.exact_width_lines(film_lines(spark, folder), 15)


def min_width_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.min_width_lines(film_lines(spark, folder), 10)


def project_film_fields(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.project_film_fields(film_lines(spark, folder))


def parse_film_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.parse_film_numbers(film_lines(spark, folder))


def films_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.films_from_lines(film_lines(spark, folder))


def non_empty_star_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.non_empty_star_lines(film_lines(spark, folder))


def listed_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.listed_rating_lines(film_lines(spark, folder))


def numeric_runtime_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.numeric_runtime_lines(film_lines(spark, folder))


def labelled_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    return line_views.labelled_runtimes(film_lines(spark, folder))


# Profiles, rankings and estimates over the export lines.


def actor_employment_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.actor_employment_report_lines(film_lines(spark, folder))


def top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.top_actors(film_lines(spark, folder))


def approx_distinct_stars(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.approx_distinct_stars(film_lines(spark, folder))


def approx_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.approx_runtime_quantiles(film_lines(spark, folder))


def approx_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.approx_top_actors(film_lines(spark, folder))


def actor_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.actor_distinct_titles(film_lines(spark, folder))


def runtime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.runtime_histogram(film_lines(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.file_quality_report(film_lines(spark, folder))


def repeated_film_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.repeated_film_lines(film_lines(spark, folder))


def unlisted_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.unlisted_rating_counts(film_lines(spark, folder))


def field_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.field_fill_profile(film_lines(spark, folder))


def late_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.late_export_files(film_lines(spark, folder))


def canonical_actor_employment(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.canonical_actor_employment(film_lines(spark, folder))


def star_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return line_profiles.star_name_variants(film_lines(spark, folder))


# The typed film catalogue.


def films_total_votes(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.films_total_votes(films(spark, folder))


def films_average_score(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.films_average_score(films(spark, folder))


def films_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.films_per_genre(films(spark, folder))


def films_mean_runtime_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.films_mean_runtime_by_rating(films(spark, folder))


def star_average_score(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.star_average_score(films(spark, folder))


def films_reports(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.films_reports(films(spark, folder))


def distinct_films(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.distinct_films(films(spark, folder))


def genre_rating_scores(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.genre_rating_scores(films(spark, folder))


def yearly_film_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.yearly_film_stats(films(spark, folder))


def director_film_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.director_film_counts(films(spark, folder))


def company_gross_totals(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.company_gross_totals(films(spark, folder))


def genre_top_films(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.genre_top_films(films(spark, folder))


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.release_calendar(films(spark, folder))


# Export files as deliveries, and the reports over time.


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.redelivered_files(film_exports(spark, folder))


def corrected_export_reports(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.corrected_reports(film_exports(spark, folder))


def csv_lines_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return exports.csv_lines_agreement(film_csv(spark, folder), film_exports(spark, folder))


def conversion_differences(spark: SparkSession, folder: str) -> DataFrame:
    return exports.conversion_differences(film_csv(spark, folder), film_exports(spark, folder))


def film_master_records(spark: SparkSession, folder: str) -> DataFrame:
    return master_records.film_master_records(film_csv(spark, folder), film_exports(spark, folder))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    return exports.report_history(film_lines(spark, folder))


# The original CSV records.


def parse_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.parse_csv_records(film_csv(spark, folder))


def csv_to_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.csv_to_tsv(film_csv(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.csv_quarantine(film_csv(spark, folder)).drop("record")


def csv_film_reports(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.csv_film_reports(film_csv(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    return collaborations.collaboration_distance(films(spark, folder))


def film_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return collaborations.film_correlations(films(spark, folder))


# Periods of exports, from summaries stored for the occasion.


def period_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_folder(spark, "day-summaries")
    day_summaries.add_lines(film_lines(spark, folder), store)
    return day_summaries.period_reports(spark, store)


def period_estimates(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_folder(spark, "day-summaries")
    day_summaries.add_lines(film_lines(spark, folder), store)
    return day_summaries.period_estimates(spark, store)
