"""Which of several deliveries of an export counts.

An export can land again: ``X.tsv``, then ``X_r01.tsv`` and so on. A corrected file replaces the
earlier ones whole. A file cut short, whose lines all stand at the same places in an earlier
delivery that goes on after them, replaces nothing.

To tell the two apart without comparing texts, every line is given the sums of the hashes of all
lines up to it. A file is cut short exactly if the sums at its end also stand within an earlier
delivery, which a join on equal sums finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstats.plans.film_jobs import film_report_rows, film_report_totals

SUMS = ["export", "n_lines", "h1", "h2"]


def export_of(file_name: Column | str) -> Column:
    """The name that all deliveries of one export share."""
    return F.regexp_replace(file_name, r"_r[0-9]+\.tsv\z", ".tsv")


def line_sums(lines: DataFrame) -> DataFrame:
    """For each line its export, file, landing time, and the count and hash sums of all lines up to it.

    ``is_end`` marks a file's last line.
    """
    up_to = Window.partitionBy("file_name").orderBy("line_offset")

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "line_offset", "line").cast("decimal(20,0)")).over(up_to)

    return lines.select(
        export_of("file_name").alias("export"),
        "file_name",
        "loaded_at",
        F.row_number().over(up_to).cast("bigint").alias("n_lines"),
        total(1).alias("h1"),
        total(2).alias("h2"),
        F.lead("line_offset").over(up_to).isNull().alias("is_end"),
    )


def cut_short(sums: DataFrame) -> DataFrame:
    """Names of the files that hold only the beginning of an earlier delivery of their export."""
    landed = F.struct("loaded_at", "file_name")
    first = sums.where("NOT is_end").groupBy(*SUMS).agg(F.min(landed).alias("first"))
    return sums.where("is_end").join(first, SUMS).where(F.col("first") < landed).select("file_name")


def counting_files(deliveries: DataFrame, cut: DataFrame) -> DataFrame:
    """The name of the file that counts for each export: the last one that isn't cut short."""
    whole = deliveries.join(cut, "file_name", "left_anti")
    return whole.groupBy(export_of("file_name").alias("export")).agg(F.max_by("file_name", F.struct("loaded_at", "file_name")).alias("file_name")).select("file_name")


def corrected_reports(lines: DataFrame) -> DataFrame:
    """The five film reports over the files that count, as ``(report, key, value)``."""
    deliveries = lines.select("file_name", "loaded_at").distinct()
    counting = counting_files(deliveries, cut_short(line_sums(lines)))
    return film_report_rows(film_report_totals(lines.join(counting, "file_name", "left_semi")))
