"""Master records of films. All rows are made up for the tests."""

from __future__ import annotations

from fixtures import lines_frame
from oracle import assert_same, data_dir
from tabstats import catalog
from tabstats.plans.film_jobs import HEADER_TEXT
from tabstats.plans.master_records import film_master_records
from tabstats.plans.master_records_sql import FILM_MASTER_RECORDS_SQL


def film(title: str, director: str = "Dee", year: str = "1990", score: str = "7.0", star: str = "Ann", writer: str = "w") -> str:
    return "\t".join((title, "R", "Drama", year, "x", score, "100", director, writer, star, "UK", "1", "1", "c", "90"))


def master(spark, csv: list[str], exported: list[str]) -> dict:
    records = [("catalog/a.csv", i, r) for i, r in enumerate([HEADER_TEXT.replace("\t", ","), *csv])]
    records = spark.createDataFrame(records, "file_name string, record_no bigint, record string")
    rows = film_master_records(records, lines_frame(spark, {"exports/a.tsv": [HEADER_TEXT, *exported]})).collect()
    return {(r.title, r.year, r.director): r for r in rows}


#: One title with its accent as part of the letter, and as a character of its own.
ONE, APART = "Caf\u00e9", "Cafe\u0301"


def test_spellings_are_one_film_and_gaps_are_filled(spark):
    got = master(
        spark,
        [film(ONE, star="").replace("\t", ","), film("solo", writer="").replace("\t", ",")],
        [film(f" {APART.upper()} ", score="?"), film(APART, star="Bob"), film(f'"{ONE}"', score="6.5", star="Bob"), film(ONE, year="1991")],
    )
    assert set(got) == {(ONE, 1990, "Dee"), (ONE, 1991, "Dee"), ("solo", 1990, "Dee")}
    first = got[ONE, 1990, "Dee"]
    assert (first.n_rows, first.star, first.score, first.runtime) == (4, "Bob", 7.0, 90.0)
    assert got["solo", 1990, "Dee"].writer is None


def test_ties_go_to_the_smallest_and_rows_without_a_key_are_left_out(spark):
    got = master(spark, [], [film("a", star="b"), film("a", star="Z"), film("a", year="soon"), film("  "), film("a", director=""), "a\tR"])
    assert [(r.n_rows, r.star) for r in got.values()] == [(2, "Z")]


def test_doubled_quotes_of_an_export_become_one(spark):
    assert set(master(spark, [], [film('"the ""best"""'), film('"')])) == {('the "best"', 1990, "Dee"), ('"', 1990, "Dee")}


def test_no_rows_give_no_films(spark):
    assert master(spark, [], []) == {}


def test_equals_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(catalog.film_master_records(spark, folder), FILM_MASTER_RECORDS_SQL, folder)
