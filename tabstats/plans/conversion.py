"""The original CSV catalogue: parsing records, converting them to TSV, and the full ingest.

Input is a table of records shaped like ``film_csv``: file_name, record_no
(0 is the header record) and record (raw text without its final line end).
Every record is parsed on its own, so the work spreads over all tasks no
matter how files are laid out, and a broken record affects only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstats.functions import csv_cells, tsv_line
from tabstats.operators.numbering import with_row_numbers
from tabstats.plans import film_jobs
from tabstats.sources.split_files import open_csv_cells

CATALOGUE_WIDTH = 15
KEY = ["file_name", "record_no"]


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Cells of every record: ``(file_name, record_no, n_cells, cells)``; both null when a quote never closes."""
    parsed = records.select(*KEY, csv_cells(F.col("record")).alias("cells"))
    return parsed.select(*KEY, F.size("cells").alias("n_cells"), "cells").withColumn(
        "n_cells", F.when(F.col("cells").isNotNull(), F.col("n_cells"))
    )


def csv_to_tsv(records: DataFrame) -> DataFrame:
    """Every record as one TSV line: ``(file_name, record_no, tsv)``.

    A cell holding a TAB, quote, CR or LF is quoted with its quotes doubled;
    other cells are written unchanged and ragged records stay ragged. A
    record whose quote never closes gives null.
    """
    return records.select(*KEY, tsv_line(csv_cells(F.col("record"))).alias("tsv"))


def csv_file_to_tsv(records: DataFrame) -> DataFrame:
    """The records of one CSV file as TSV lines in their order: ``(record_no, csv_offset, tsv)``.

    ``records`` comes from ``scan_split_csv``. No record is left out: an empty one gives
    an empty line, and an open quote closes with its record. The rows stay
    range-partitioned and sorted, so written as they are, the part files
    in name order hold the whole file in its order.
    """
    numbered = with_row_numbers(records.select("csv_offset", "record"), ["csv_offset"], "record_no")
    return numbered.select((F.col("record_no") - 1).alias("record_no"), "csv_offset", tsv_line(open_csv_cells("record")).alias("tsv"))


def csv_quarantine(records: DataFrame) -> DataFrame:
    """Records (other than headers) that cannot become a 15-field catalogue row, with the first reason."""
    parsed = records.where(F.col("record_no") != 0).select(
        *KEY, "record", csv_cells(F.col("record")).alias("cells")
    )
    reason = (
        F.when(F.col("record") == "", "empty")
        .when(F.col("cells").isNull(), "open_quote")
        .when(F.size("cells") != CATALOGUE_WIDTH, "wrong_width")
    )
    return parsed.select(*KEY, reason.alias("reason"), "record").where(F.col("reason").isNotNull())


def converted_lines(records: DataFrame) -> DataFrame:
    """The TSV lines the conversion produces: each converted record split at CR LF, LF or CR.

    Records that cannot be converted are left out. The first line of record
    0 is the first line of its file, which is what the header rule needs.
    """
    tsv = csv_to_tsv(records).where(F.col("tsv").isNotNull())
    lines = tsv.select(
        *KEY, F.posexplode(F.split("tsv", "\r\n|\n|\r")).alias("line_no", "line")
    )
    return lines.withColumn("first_line", (F.col("record_no") == 0) & (F.col("line_no") == 0))


def csv_film_reports(records: DataFrame) -> DataFrame:
    """The five film reports over the converted CSV records, as ``(report, key, value)``."""
    return film_jobs.film_reports(converted_lines(records))
