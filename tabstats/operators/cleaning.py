"""Row filters and projections over lines of positional fields.

All of them are plain ``where``/``select`` steps, so Catalyst fuses them into
one whole-stage-codegen span with the scan and pushes the column-only ones
(``line_offset``) into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstats.functions import field_at, parse_number, split_fields


def with_first_line(lines: DataFrame) -> DataFrame:
    """Ensure a boolean ``first_line`` column: true for the first line of each file.

    Lines read from files or tables carry their byte ``line_offset``, and the
    first line is the one at offset 0. Lines derived another way (such as CSV
    records converted to TSV) provide ``first_line`` themselves.
    """
    if "first_line" in lines.columns:
        return lines
    return lines.withColumn("first_line", F.col("line_offset") == 0)


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (the split line), ``n_fields`` (its width) and ``first_line``."""
    fields = split_fields(F.col(line))
    out = with_first_line(lines).withColumn("fields", fields)
    return out.withColumn("n_fields", F.size("fields"))


def is_header(tokens: Iterable[str], line: str = "line") -> Column:
    """A header is the first line of a file containing every token, case-sensitively."""
    cond = F.col("first_line")
    for token in tokens:
        cond = cond & F.col(line).contains(token)
    return cond


def drop_header(lines: DataFrame, tokens: Iterable[str], line: str = "line") -> DataFrame:
    """Drop each file's first line when it contains the tokens.

    A header repeated later in a file is kept, and a first line that is a
    film containing the token is dropped; that is the rule the reports use.
    """
    return with_first_line(lines).where(~is_header(list(tokens), line))


def filter_exact_width(df: DataFrame, n: int, width: str = "n_fields") -> DataFrame:
    """Keep rows with exactly ``n`` fields."""
    return df.where(F.col(width) == n)


def filter_min_width(df: DataFrame, n: int, width: str = "n_fields") -> DataFrame:
    """Keep rows with at least ``n`` fields."""
    return df.where(F.col(width) >= n)


def project_fields(df: DataFrame, positions: Mapping[str, int], fields: str = "fields") -> DataFrame:
    """Add one raw text column per name, taken from a 0-based field position (null beyond the width)."""
    return df.select("*", *[field_at(fields, i).alias(name) for name, i in positions.items()])


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is null or empty; nothing is trimmed, so a space is kept."""
    return df.where(F.col(col) != "")


def filter_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Exact, case- and space-sensitive membership."""
    return df.where(F.col(col).isin(list(values)))


def filter_numeric(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Keep rows whose text column is a number, with the number in ``out`` (default: replace ``col``)."""
    value = parse_number(F.col(col))
    return df.withColumn(out or col, value).where(F.col(out or col).isNotNull())
