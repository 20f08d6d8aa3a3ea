"""Deliveries, the agreement of CSV files with their exports, and the reports over time.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fixtures import LINES_SCHEMA, lines_frame
from oracle import data_dir
from tabstats import catalog
from tabstats.plans import exports


def film(title: str, star: str, runtime: int) -> str:
    return f"{title}\tR\tDrama\t1990\tx\t7.0\t100\td\tw\t{star}\tUK\t1\t1\tc\t{runtime}"


def test_redelivered_files_name_the_first_of_three(spark):
    same = [film("a", "Ann", 90), film("b", "Bob", 80)]
    files = {"exports/1.tsv": same, "exports/0.tsv": same, "exports/2.tsv": same, "exports/cut.tsv": same[:1]}
    got = exports.redelivered_files(lines_frame(spark, files)).orderBy("file_name").collect()
    assert [(r.file_name, r.first_file_name, r.n_lines) for r in got] == [
        ("exports/0.tsv", "exports/1.tsv", 2),
        ("exports/2.tsv", "exports/1.tsv", 2),
    ]


def test_a_changed_line_shows_in_agreement_and_differences(spark):
    records = [
        ("catalog/2026-01-01/a.csv", i, line.replace("\t", ","))
        for i, line in enumerate([film("a", "Ann", 90), film("b", "Bob", 80)])
    ]
    csv = spark.createDataFrame(records, "file_name string, record_no bigint, record string")
    exported = lines_frame(spark, {
        "exports/2026-01-01/a.tsv": [film("a", "Ann", 90), film("b", "Bob", 85)],
        "exports/2026-01-01/other.tsv": [film("z", "Zed", 10)],
    })
    differing = exports.conversion_differences(csv, exported).orderBy("n_converted").collect()
    assert [tuple(r) for r in differing] == [
        ("exports/2026-01-01/a.tsv", film("b", "Bob", 85), 0, 1),
        ("exports/2026-01-01/a.tsv", film("b", "Bob", 80), 1, 0),
    ]
    got = {(r.report, r.key): (r.csv_value, r.lines_value) for r in exports.csv_lines_agreement(csv, exported).collect()}
    assert got == {
        ("total_runtime", "total_runtime"): (170.0, 175.0),
        ("average_runtime", "average_runtime"): (85.0, 87.5),
        ("actor_employment", "Ann"): (1.0, 1.0),
        ("actor_employment", "Bob"): (1.0, 1.0),
        ("rating_average_votes", "R"): (100.0, 100.0),
    }


def test_report_history_fills_months_without_files(spark):
    rows = [
        ("a", 0, film("a", "Ann", 90), dt.datetime(2026, 1, 31)),
        ("b", 0, film("b", "Ann", 80), dt.datetime(2026, 3, 1)),
        ("c", 0, "not a film", dt.datetime(2026, 4, 2)),
    ]
    history = exports.report_history(spark.createDataFrame(rows, LINES_SCHEMA))
    got = history.where("report = 'total_runtime'").orderBy("month").collect()
    assert [(r.month.month, r.value) for r in got] == [(1, 90.0), (2, 90.0), (3, 170.0), (4, 170.0)]


def test_last_month_of_the_history_equals_the_reports(spark):
    folder = data_dir("sf0.001")
    history = catalog.report_history(spark, folder)
    last = history.where(history.month == history.agg({"month": "max"}).scalar()).drop("month")
    want = {(r.report, r.key): round(r.value, 6) for r in catalog.film_reports(spark, folder).collect()}
    assert {(r.report, r.key): round(r.value, 6) for r in last.collect()} == want
