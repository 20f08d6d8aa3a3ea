"""Per-record CSV parsing and TSV cell encoding, as Spark expressions.

A CSV record is parsed on its own: cells are separated by commas; a cell that
starts with a double quote runs to its closing quote, with ``""`` inside
standing for one quote, and may hold commas, TABs, backslashes and line
breaks; any other cell is taken literally up to the next comma, spaces
included. The whole record must be consumed by such cells, otherwise (a quote
that never closes, or text after a closing quote) the record has no cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstats.functions._util import as_col

# One cell and the comma after it, anchored at the end of the previous match.
# The quoted branch is written as an unrolled loop with possessive quantifiers
# so that long quoted cells do not recurse inside the regex engine.
_CELL_WITH_COMMA = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

# Characters that force a TSV cell to be quoted.
_TSV_SPECIAL = '[\t"\r\n]'


def csv_cells(record: Column | str) -> Column:
    """Cells of one CSV record as ``array<string>``.

    An empty record has no cells; a record that cannot be parsed gives null.
    """
    record = as_col(record)
    padded = F.concat(record, F.lit(","))
    pieces = F.regexp_extract_all(padded, F.lit(_CELL_WITH_COMMA), 0)
    cells = F.transform(pieces, _unquote_piece)
    consumed = F.array_join(pieces, "") == padded
    return (
        F.when(record == "", F.array().cast("array<string>"))
        .when(consumed, cells)
        .otherwise(F.lit(None).cast("array<string>"))
    )


def _unquote_piece(piece: Column) -> Column:
    body = F.substring(piece, 1, F.length(piece) - 1)
    quoted = F.startswith(body, F.lit('"'))
    inner = F.substring(body, 2, F.length(body) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(body)


def tsv_cell(cell: Column) -> Column:
    """A cell as written to TSV: quoted, with quotes doubled, only if it holds a TAB, quote, CR or LF."""
    needs_quotes = cell.rlike(_TSV_SPECIAL)
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(cell)


def tsv_line(cells: Column | str) -> Column:
    """Join cells into one TAB-separated line (null stays null, no cells give ``""``)."""
    return F.array_join(F.transform(as_col(cells), tsv_cell), "\t")
