"""Folders of CSV files as records, and TSV files written back per input file.

Records are found with a quote-aware pattern: a line break inside a quoted
cell does not end the record. A quote opens a quoted cell only at the start of
a cell, and closes it only before a comma, a line end or the end of the text.
A cell whose quote is not closed that way ends with its line, so a broken record
cannot swallow the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstats.sources.reports import commit_new_folder
from tabstats.sources.text_files import scan_whole_files

# One record: cells separated by commas, then a line end or the end of the text.
_RECORD = (
    r'\G(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
    r'(?:,(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+))*+'
    r"(?:\r\n|\n|\r|\z)"
)


def split_csv_records(text: Column) -> Column:
    """Records of a CSV text, each without its line end.

    The pattern also matches an empty record at the very end of the text,
    which is not a record and is dropped.
    """
    matches = F.regexp_extract_all(text, F.lit(_RECORD), 0)
    records = F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))
    stripped = F.transform(records, lambda r: F.regexp_replace(r, r"(?:\r\n|\n|\r)\z", ""))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(stripped)


def scan_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    multiline: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read quoted CSV files as one string column per cell, with Spark's CSV reader.

    Cells may hold commas, doubled quotes and (with ``multiline``) line
    breaks; nothing is trimmed or typed, and empty cells read as null. With
    ``header`` the first record names the columns. Spark's reader makes every
    record as wide as the first one, padding short records with nulls and
    cutting long ones, so use it for rectangular files; ``scan_csv_records``
    with ``csv_cells`` keeps ragged and broken records as they are. A
    multi-line file is read by one task; pass ``multiline=False`` when no
    cell holds a line break and large files can be split. Pass
    ``line_sep="\r\n"`` for CR LF files whose cells hold a bare LF.
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def scan_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file under ``folder`` as raw records.

    Columns: file_name (relative path), record_no (0 is the first record),
    record (raw text without its final line end). Each file is read whole in
    one task, so files must stay under 2 GB.
    """
    files = scan_whole_files(spark, folder)
    return files.select(
        "file_name",
        F.posexplode(split_csv_records(F.col("text"))).alias("record_no", "record"),
    ).select("file_name", F.col("record_no").cast("bigint"), "record")


def write_tsv_files(converted: DataFrame, path: str, line_col: str = "tsv") -> None:
    """Write one TSV file per input file, its lines in ``record_no`` order, each ended by LF.

    Output layout is Spark's partitioned layout, one folder per input file
    (``file_name=<escaped name>/part-*.txt``, a single part); reading the
    folder back with Spark restores ``file_name``. Each input file is written
    by one task, as it was read by one task. Fails if ``path`` exists; the
    folder appears only once complete.
    """
    rows = (
        converted.where(F.col(line_col).isNotNull())
        .repartition("file_name")
        .sortWithinPartitions("file_name", "record_no")
        .select("file_name", F.col(line_col).alias("value"))
    )

    def write(staging: str) -> None:
        rows.write.partitionBy("file_name").text(staging)

    commit_new_folder(converted.sparkSession, path, write)
