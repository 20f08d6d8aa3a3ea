"""Column functions: field splitting, number parsing, CSV cells and TSV encoding.

Every line and record here, broken ones included, is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabstats.functions import csv_cells, is_finite, is_number, parse_number, parse_whole_number, split_fields, tsv_line


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a\tb\tc", ["a", "b", "c"]),
        ("a\t\tc", ["a", "", "c"]),
        ("a\tb\t\t", ["a", "b"]),
        ("\ta", ["", "a"]),
        ("", [""]),
        ("\t\t", []),
        ('"x\ty"\tz', ['"x', 'y"', "z"]),
        (" \t ", [" ", " "]),
    ],
)
def test_split_fields_drops_only_trailing_empty_fields(spark, line, fields):
    assert _one(spark, split_fields, line) == fields


@pytest.mark.parametrize(
    "text, value",
    [
        ("6.7", 6.7),
        (" 95.0", 95.0),
        ("7.1 ", 7.1),
        ("\t3\t", 3.0),
        ("1.2e3", 1200.0),
        ("1.5f", 1.5),
        ("2D", 2.0),
        ("+1", 1.0),
        ("-1", -1.0),
        ("0", 0.0),
        ("1.", 1.0),
        (".5", 0.5),
        ("119.0", 119.0),
    ],
)
def test_parse_number_accepts_decimals(spark, text, value):
    assert _one(spark, parse_number, text) == pytest.approx(value)


@pytest.mark.parametrize(
    "text",
    ["", "N/A", "NaN", "Infinity", "-Infinity", "7,1", "12,345", "95 min", "0x1p3", "1_000", "e5", ".", "+", "1e", "ff"],
)
def test_parse_number_rejects_everything_else(spark, text):
    assert _one(spark, parse_number, text) is None


def test_parse_number_of_null_is_null(spark):
    assert _one(spark, parse_number, None) is None


def test_is_number_agrees_with_parse_number(spark):
    texts = ["6.7", " 95.0", "7.1 ", "\t3\t", "1.2e3", "1.5f", "2D", "+1", "-1", "0", "1.", ".5", "1e999",
             "", "N/A", "NaN", "Infinity", "-Infinity", "7,1", "12,345", "95 min", "0x1p3", "1_000", "e5", ".", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", is_number("s").alias("flag"), parse_number("s").alias("num")).collect()
    for r in rows:
        assert bool(r.flag) == (r.num is not None), r.s


@pytest.mark.parametrize("text, value", [("1999", 1999), (" 2001 ", 2001), ("19.5", None), ("-3", None), ("", None), ("99999999999", None)])
def test_parse_whole_number(spark, text, value):
    assert _one(spark, parse_whole_number, text) == value


@pytest.mark.parametrize("value, finite", [(1.0, True), (0.0, True), (-1.0, True), (float("nan"), False), (float("inf"), False), (float("-inf"), False), (None, False)])
def test_is_finite(spark, value, finite):
    assert _one(spark, is_finite, value, "s double") is finite


@pytest.mark.parametrize(
    "record, cells",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("", []),
        ('""', [""]),
        (",,", ["", "", ""]),
        ('"a,b",c', ["a,b", "c"]),
        ('"say ""hi""",d', ['say "hi"', "d"]),
        ('" pad ",back\\slash', [" pad ", "back\\slash"]),
        ('"l1\nl2","x\ty",z', ["l1\nl2", "x\ty", "z"]),
        ('"cr\r\nlf"', ["cr\r\nlf"]),
        ('ab"c,d', ['ab"c', "d"]),
        ("  lead, trail  ", ["  lead", " trail  "]),
        ('"open,x', None),
        ('a,"open', None),
        ('"a"b,c', None),
    ],
)
def test_csv_cells(spark, record, cells):
    assert _one(spark, csv_cells, record) == cells


def test_csv_cells_handles_long_quoted_cells(spark):
    record = '"' + ("word, " * 20000) + '""quoted""' + '",tail'
    cells = _one(spark, csv_cells, record)
    assert cells == ["word, " * 20000 + '"quoted"', "tail"]


@pytest.mark.parametrize(
    "cells, line",
    [
        (["a", "b"], "a\tb"),
        ([], ""),
        (["", "x", ""], "\tx\t"),
        (['say "hi"'], '"say ""hi"""'),
        (["x\ty"], '"x\ty"'),
        (["l1\nl2"], '"l1\nl2"'),
        (["c\rr"], '"c\rr"'),
        ([" pad ", "a,b", "back\\slash"], " pad \ta,b\tback\\slash"),
    ],
)
def test_tsv_line_quotes_only_special_cells(spark, cells, line):
    assert _one(spark, tsv_line, cells, "s array<string>") == line
