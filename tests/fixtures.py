"""Small inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, line_offset bigint, line string, loaded_at timestamp"

# One line per cleaning rule; "|" stands for a TAB and field 0 names the case.
EDGE_LINES = '''c0|rating|genre|c3|c4|score|votes|c7|c8|star|c10|c11|c12|c13|runtime
clean|R|Drama|x|x|7.0|100|x|x|Ann|x|x|x|x|100
fraction|PG|Drama|x|x|8.0|300|x|x|Bob|x|x|x|x|90.5
empty-runtime|R|Drama|x|x|6.0|200|x|x|Ann|x|x|x|x|
bad-runtime|PG|Drama|x|x|5.0|500|x|x|Ann|x|x|x|x|N/A
sixteen|G|Drama|x|x|9.0|50|x|x|Bob|x|x|x|x|70|x
trailing-tabs|PG-13|Drama|x|x|7.5|1000|x|x|ann|x|x|x|x|80||
empty-star|R|Drama|x|x|6.5|600|x|x||x|x|x|x|110
blank-star|pg|Drama|x|x|4.0|999|x|x| |x|x|x|x|120

other-rating|NC-17|Comedy|x|x|3.0|999|x|x|Émile|x|x|x|x| 1e2
empty-votes|R||x|x|2.0||x|x|Zed|x|x|x|x|60
empty-score|G|Drama|x|x||150|x|x|"A ""B"""|x|x|x|x|40
ten|R|Drama|x|x|8.5|300|x|x|Ann
nine|PG-13|Drama|x|x|5.5|2000|x|x
five|R|Drama|x|x'''.replace("|", "\t").split("\n")


def lines_frame(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A film_lines-shaped DataFrame with true byte offsets (LF line ends)."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        offset = 0
        loaded = dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)
        for line in lines:
            rows.append((name, offset, line, loaded))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def edge_lines(spark: SparkSession, drop: tuple[str, ...] = ()) -> DataFrame:
    kept = [line for line in EDGE_LINES if line.split("\t")[0] not in drop]
    return lines_frame(spark, {"catalog/2026-01-01/edge.tsv": kept})
