"""Column expressions built only from Spark SQL built-ins."""

from tabstats.functions.csv_text import csv_cells, tsv_line
from tabstats.functions.fields import field_at, split_fields
from tabstats.functions.numbers import is_finite, is_number, parse_number, parse_whole_number

__all__ = [
    "csv_cells",
    "field_at",
    "is_finite",
    "is_number",
    "parse_number",
    "parse_whole_number",
    "split_fields",
    "tsv_line",
]
