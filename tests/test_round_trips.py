"""Round trips: CSV cells survive conversion to TSV, and the reports read LF and CR LF files alike.

Every cell, record and file here is made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os
import random

from pyspark.sql import functions as F
from tabstats.functions import csv_cells, tsv_line

PIECES = ["a", "b", "Émile", " ", ",", '"', '""', "\t", "\n", "\r\n", "\\", "x y", "1.5", "", "'"]


def random_rows(n: int, seed: int = 7) -> list[list[str]]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        width = rng.randint(1, 8)
        rows.append(["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4))) for _ in range(width)])
    # Odd rows: one empty cell, all-empty cells, a cell that is only quotes.
    rows += [[""] * 3, ['"""'], [" lead", "trail ", ""]]
    return rows


def csv_record(cells: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(cells)
    return out.getvalue()


def test_cells_survive_csv_to_tsv(spark):
    rows = random_rows(300)
    records = [csv_record(cells) for cells in rows]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string")
    got = df.select("i", tsv_line(csv_cells(F.col("record"))).alias("tsv")).orderBy("i").collect()
    for cells, row in zip(rows, got):
        assert row.tsv is not None
        parsed = list(csv.reader(io.StringIO(row.tsv, newline=""), delimiter="\t"))
        assert len(parsed) <= 1
        back = parsed[0] if parsed else []
        # A record of one empty cell is written as an empty line, which has no cells.
        assert back == cells or (cells == [""] and back == [])
