"""Jobs that stopped at any point succeed when they run again. All input is made up for the tests."""

from __future__ import annotations

import os

import pytest

from tabstats import jobs
from tabstats.plans.film_jobs import FILM_FIELDS, REPORTS
from tabstats.sources import save_table


class Stopped(BaseException):
    """Stands for a run that ends at once, without cleaning up."""


@pytest.fixture()
def csv_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    rows = [f"t{i},R,Drama,2001,x,7.0,100,d,w,Ann,c,1,2,co,{90 + i}" for i in range(12)]
    with open(os.path.join(folder, "f.csv"), "w") as f:
        f.write("\n".join([",".join(FILM_FIELDS), *rows]) + "\n")
    return folder


def contents(folder: str) -> dict[str, bytes]:
    found = {}
    for top, _, names in os.walk(folder):
        for name in names:
            if name.startswith("part-"):
                place = os.path.relpath(top, folder)
                found[place] = found.get(place, b"") + open(os.path.join(top, name), "rb").read()
    return found


def test_a_failed_write_leaves_no_output(spark, csv_folder, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    os.makedirs(os.path.join(out, "total_runtime"))
    with pytest.raises(FileExistsError):
        jobs.run(["csv_film_reports", csv_folder, out], spark=spark)
    assert os.listdir(out) == ["total_runtime"]


def test_a_table_keeps_its_rows_until_new_ones_are_complete(spark, monkeypatch):
    save_table(spark.range(3), "rerun_test")
    broken = spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) as id")
    with pytest.raises(Exception, match="stop"):
        save_table(broken, "rerun_test")
    assert spark.table("rerun_test").count() == 3
    save_table(spark.range(5), "rerun_test")
    assert spark.table("rerun_test").count() == 5
    save_table(spark.range(2).selectExpr("id", "'x' as name"), "rerun_test")
    assert spark.table("rerun_test").columns == ["id", "name"]
    spark.sql("DROP TABLE rerun_test")
