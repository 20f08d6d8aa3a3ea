"""Export files as deliveries: repeated ones, their agreement with the CSV files, and the reports over time.

The CSV file ``catalog/D/X.csv`` is exported as ``exports/D/X.tsv``, where D is
the export day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstats.plans.conversion import converted_lines
from tabstats.plans.film_jobs import film_report_rows, film_report_totals
from tabstats.plans.line_profiles import export_day


def export_name(csv_name: Column | str) -> Column:
    """The name under which a CSV file is exported."""
    return F.regexp_replace(csv_name, r"^catalog/(.*)\.csv\z", "exports/$1.tsv")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines at the same offsets as one that landed before.

    Returns ``(file_name, first_file_name, loaded_at, n_lines)``. Files are
    compared by their line count and two sums of 64-bit line hashes, which tasks
    add up before the shuffle, so that no file's text moves.
    """

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "line_offset", "line").cast("decimal(20,0)"))

    files = lines.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines"), total(1).alias("h1"), total(2).alias("h2")
    )
    landed = Window.partitionBy("n_lines", "h1", "h2").orderBy("loaded_at", "file_name")
    first = files.withColumn("first_file_name", F.first("file_name").over(landed))
    return first.where("file_name != first_file_name").select("file_name", "first_file_name", "loaded_at", "n_lines")


def _csv_exports(records: DataFrame) -> DataFrame:
    return records.select(export_name("file_name").alias("file_name")).distinct()


def csv_lines_agreement(records: DataFrame, lines: DataFrame) -> DataFrame:
    """The five reports of each export day from CSV records, beside those from the export of the same files.

    Returns ``(export_day, report, key, csv_value, lines_value)``, null where a
    side has no such row. Exports without a CSV file are left out, once their
    lines are summed up for each file.
    """

    def day_rows(totals: DataFrame, value: str) -> DataFrame:
        days = totals.groupBy(export_day().alias("export_day"), "grp", "key")
        return film_report_rows(days.agg(F.sum("total").alias("total"), F.sum("n").alias("n")), "export_day").withColumnRenamed(
            "value", value
        )

    from_csv = day_rows(film_report_totals(converted_lines(records), "file_name"), "csv_value")
    exported = film_report_totals(lines, "file_name").join(_csv_exports(records), "file_name", "left_semi")
    both = from_csv.unionByName(day_rows(exported, "lines_value"), allowMissingColumns=True)
    return both.groupBy("export_day", "report", "key").agg(
        F.max("csv_value").alias("csv_value"), F.max("lines_value").alias("lines_value")
    )


def conversion_differences(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Line texts that a CSV file's conversion and its export don't hold equally often.

    Returns ``(file_name, line, n_converted, n_exported)``, with the export's name.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    converted = converted_lines(records).select(
        export_name("file_name").alias("file_name"), "line", one.alias("n_converted"), none.alias("n_exported")
    )
    exported = lines.select("file_name", "line", none.alias("n_converted"), one.alias("n_exported"))
    counts = converted.unionByName(exported).groupBy("file_name", "line").agg(
        F.sum("n_converted").alias("n_converted"), F.sum("n_exported").alias("n_exported")
    )
    return counts.where("n_converted != n_exported").join(_csv_exports(records), "file_name", "left_semi")


def report_history(lines: DataFrame) -> DataFrame:
    """The five reports over all files landed by the end of each month: ``(month, report, key, value)``.

    Totals of a month's files are added up over time for each key. A month in
    which a key gains nothing repeats the month before.
    """
    month = F.trunc("loaded_at", "month")
    totals = film_report_totals(lines.withColumn("month", month), "month")
    by_month = Window.partitionBy("grp", "key").orderBy("month")
    last = lines.select(F.max(month).alias("last_month"))
    running = totals.select(
        "grp",
        "key",
        "month",
        F.sum("total").over(by_month).alias("total"),
        F.sum("n").over(by_month).alias("n"),
        F.add_months(F.lead("month").over(by_month), -1).alias("until"),
    )
    until = F.coalesce("until", last.scalar())
    filled = running.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    return film_report_rows(filled, "month")
