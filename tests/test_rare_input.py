"""Rare but valid input, with results worked out by hand. All values are made up for the tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tabstats.functions.numbers import is_number, parse_number, parse_whole_number
from tabstats.operators.numbering import with_row_numbers
from tabstats.plans import line_profiles
from tabstats.sources.csv_files import split_csv_records


def test_numbers_end_with_the_text_and_fit_a_double(spark):
    texts = {
        "95": 95.0, " 95.0\n": 95.0, "1e30": 1e30, "1e308": 1e308, "-2E+3f": -2000.0, "9" * 250: float("9" * 250),
        "95\u0085": None, "95 ": None, "1e999": None, "-1e999": None, "9" * 400: None, "7,1": None, "": None,
    }
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = table.select("t", parse_number("t").alias("value"), is_number("t").alias("number"), parse_whole_number("t").alias("whole")).collect()
    assert {r.t: r.value for r in rows} == texts
    assert all(r.number == (r.value is not None) for r in rows)
    assert {r.t for r in rows if r.whole is not None} == {"95"}


def test_histogram_of_negative_and_huge_runtimes(spark):
    runtimes = ["-1", "0", "9.9", "10", "1e30", "N/A"]
    lines = ["\t".join(["x"] * 14 + [r]) for r in runtimes]
    table = spark.createDataFrame([("f", 100 + i, line) for i, line in enumerate(lines)], "file_name string, line_offset bigint, line string")
    got = {r.bucket_start: r.n_lines for r in line_profiles.runtime_histogram(table).collect()}
    assert got == {-10.0: 1, 0.0: 2, 10.0: 1, 1e30: 1}


def test_a_broken_csv_record_leaves_the_next_ones_whole(spark):
    records = ['a,"b, ""c""",d', '"never closed,x,y', '"two\nlines",z', 'p,"q', '"r","s"', "", "end"]
    table = spark.createDataFrame([("\n".join(records),)], "text string")
    assert table.select(split_csv_records(F.col("text"))).first()[0] == records


def test_row_numbers_without_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    table = spark.range(0, 120_000, 1, 7).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), "id")
    numbered = with_row_numbers(table, ["name"]).select("row_no", "name", "id").collect()
    assert [r.name for r in sorted(numbered, key=lambda r: r.row_no)] == sorted(r.name for r in numbered)
    assert {r.row_no for r in numbered} == set(range(1, 120_001))
