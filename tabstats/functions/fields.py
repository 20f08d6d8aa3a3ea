"""Splitting TSV lines into positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstats.functions._util import as_col

TAB = "\t"


def split_fields(line: Column | str) -> Column:
    """Split a line at every TAB into ``array<string>``.

    Inner empty fields are kept and trailing empty fields are dropped, the way
    Java's ``String.split`` behaves: ``"a\\tb\\t\\t"`` gives ``[a, b]``, an empty
    line gives one empty field and a line of only TABs gives no field at all.
    Quotes mean nothing, so a quoted TAB still splits.
    """
    line = as_col(line)
    trimmed = F.rtrim(line, F.lit(TAB))
    no_fields = F.array().cast("array<string>")
    return F.when((trimmed == "") & (line != ""), no_fields).otherwise(F.split(trimmed, TAB))


def field_at(fields: Column | str, index: int) -> Column:
    """The field at a 0-based position, or null at or beyond the width."""
    return F.get(as_col(fields), index)
