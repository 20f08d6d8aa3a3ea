"""Reports over exports that landed more than once. Every export file here is made up for the tests."""

from __future__ import annotations

import os

from oracle import assert_same, data_dir
from tabstats.plans.corrections import corrected_reports
from tabstats.plans.exports_sql import CORRECTED_EXPORT_REPORTS_SQL
from tabstats.plans.film_jobs import HEADER_TEXT
from tabstats.sources.tables import read_table


def film(star: str) -> str:
    return f"t\tR\tDrama\t1990\tx\t7.0\t100\td\tw\t{star}\tUK\t1\t1\tc\t90"


def text(*stars: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER_TEXT, *map(film, stars)))


# Each delivery, and the films of each star that count once it has landed.
DELIVERIES = [
    ("d/a.tsv", text("Ann", "Bob", "Bob"), {"Ann": 1, "Bob": 2}),
    ("d/a_r01.tsv", text("Ann", "Bob"), {"Ann": 1, "Bob": 2}),
    ("d/b.tsv", text("Cid"), {"Ann": 1, "Bob": 2, "Cid": 1}),
    ("d/a_r02.tsv", text("Ann", "Dan"), {"Ann": 1, "Dan": 1, "Cid": 1}),
    ("d/a_r03.tsv", "", {"Ann": 1, "Dan": 1, "Cid": 1}),
    ("d/a_r04.tsv", text("Ann", "Dan")[:-1], {"Ann": 1, "Dan": 1, "Cid": 1}),
    ("d/a_r05.tsv", text("Ann"), {"Ann": 1, "Dan": 1, "Cid": 1}),
    ("d/b_r1.tsv", text("Cid", "Cid"), {"Ann": 1, "Dan": 1, "Cid": 2}),
]


def _counts(df) -> dict:
    return {r.key: r.value for r in df.where("report = 'actor_employment'").collect()}


def test_equals_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(corrected_reports(read_table(spark, folder, "film_exports")), CORRECTED_EXPORT_REPORTS_SQL, folder)
