"""Folder readers: TSV files as lines with byte offsets, CSV files as records, TSV files written back.

Every file here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from tabstats.plans import conversion
from tabstats.sources import scan_csv_records, write_tsv_files


def write_file(folder: str, rel: str, data: bytes, when: dt.datetime) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    stamp = int(when.replace(tzinfo=dt.timezone.utc).timestamp())
    os.utime(path, (stamp, stamp))


def test_scan_csv_records_keeps_quoted_line_breaks(spark, scratch_dir):
    text = (
        'title,rating\r\n'
        '"A, b",R\n'
        '"two\nlines ""quoted""",PG\n'
        '\n'
        '"never closed,G\n'
        'plain,NC-17'
    )
    write_file(scratch_dir, "x/films.csv", text.encode(), dt.datetime(2026, 1, 1))
    got = [(r.record_no, r.record) for r in scan_csv_records(spark, scratch_dir).orderBy("record_no").collect()]
    assert got == [
        (0, "title,rating"),
        (1, '"A, b",R'),
        (2, '"two\nlines ""quoted""",PG'),
        (3, ""),
        (4, '"never closed,G'),
        (5, "plain,NC-17"),
    ]


def test_csv_to_tsv_round_trip(spark, scratch_dir):
    source = os.path.join(scratch_dir, "csv")
    write_file(source, "d/a.csv", b'h1,h2\n"x\ty",plain\n"multi\nline",""""\n', dt.datetime(2026, 1, 1))
    write_file(source, "d/b.csv", b"h1,h2\n1,2\n", dt.datetime(2026, 1, 2))
    converted = conversion.csv_to_tsv(scan_csv_records(spark, source))
    out = os.path.join(scratch_dir, "tsv")
    write_tsv_files(converted, out)
    back = {}
    for folder in sorted(glob.glob(os.path.join(out, "file_name=*"))):
        text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
        back[os.path.basename(folder)] = text
    assert len(back) == 2
    a = next(v for k, v in back.items() if "a.csv" in k)
    assert a == 'h1\th2\n"x\ty"\tplain\n"multi\nline"\t""""\n'
    b = next(v for k, v in back.items() if "b.csv" in k)
    assert b == "h1\th2\n1\t2\n"
    reread = spark.read.text(out).select("file_name").distinct().collect()
    assert sorted(r.file_name for r in reread) == ["d/a.csv", "d/b.csv"]


def test_one_tsv_file_per_input_file_in_record_order(spark, scratch_dir):
    rows = [("big.csv", i, f"line {i:05d}") for i in range(3000)] + [("small.csv", 0, "only"), ("small.csv", 1, None)]
    converted = spark.createDataFrame(rows, "file_name string, record_no bigint, tsv string").repartition(4)
    out = os.path.join(scratch_dir, "tsv")
    write_tsv_files(converted, out)
    (big,) = glob.glob(os.path.join(out, "file_name=big.csv", "part-*"))
    assert open(big, encoding="utf-8").read() == "".join(f"line {i:05d}\n" for i in range(3000))
    (small,) = glob.glob(os.path.join(out, "file_name=small.csv", "part-*"))
    assert open(small, encoding="utf-8").read() == "only\n"


def test_scan_csv_cells_match_record_parsing(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tabstats.functions import csv_cells
    from tabstats.sources import scan_csv

    text = 'title,star,runtime\n"A, b",Ann,90\n"two\nlines","say ""hi""",\n plain , x ,95\n'
    write_file(scratch_dir, "f.csv", text.encode(), dt.datetime(2026, 1, 1))
    table = scan_csv(spark, scratch_dir)
    assert table.columns == ["title", "star", "runtime"]
    got = [tuple(r) for r in table.collect()]
    assert got == [("A, b", "Ann", "90"), ("two\nlines", 'say "hi"', None), (" plain ", " x ", "95")]
    records = scan_csv_records(spark, scratch_dir).where("record_no > 0").orderBy("record_no")
    cells = [tuple(c or None for c in r.cells) for r in records.select(csv_cells(F.col("record")).alias("cells")).collect()]
    assert cells == got


def test_scan_csv_crlf_records_with_a_bare_lf_inside_a_cell(spark, scratch_dir):
    from tabstats.sources import scan_csv

    # Made-up CR LF file whose first line break is a bare LF inside quotes.
    text = 'title,star\r\n"two\nlines",Ann\r\nplain,Bob\r\n'
    write_file(scratch_dir, "f.csv", text.encode(), dt.datetime(2026, 1, 1))
    got = [tuple(r) for r in scan_csv(spark, scratch_dir, line_sep="\r\n").collect()]
    assert got == [("two\nlines", "Ann"), ("plain", "Bob")]
