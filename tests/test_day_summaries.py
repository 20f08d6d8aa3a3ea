"""Any span of days reported from stored summaries equals a report over its lines. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tabstats import jobs
from tabstats.plans import day_summaries, film_jobs
from tabstats.plans.film_jobs import FILM_FIELDS
from tests.fixtures import lines_frame

DAYS = [dt.date(2026, 1, 30) + dt.timedelta(days=7 * i) for i in range(12)]


def made_up_files() -> dict[str, list[str]]:
    rng = random.Random(2)
    files = {}
    for i, day in enumerate([*DAYS, DAYS[3], None]):
        lines = ["\t".join(FILM_FIELDS)]
        for _ in range(60):
            star, runtime = f"Star {rng.randrange(300)}", rng.choice(["N/A", str(rng.randrange(60, 200))])
            lines.append("\t".join(["t", rng.choice(["R", "PG", "x"]), "Drama", "2001", "x", "7.5", "100", "d", "w", star, "c", "1", "2", "co", runtime]))
        files[f"catalog/{day}/f{i}.tsv" if day else "undated.tsv"] = lines
    files["catalog/2026-05-05/blank.tsv"] = ["", "too\tshort"]
    return files


@pytest.fixture(scope="module")
def lines(spark):
    return lines_frame(spark, made_up_files()).cache()


def rows(df):
    return sorted((*r[:-1], round(r[-1], 6)) for r in df.collect())


def test_spans_equal_reports_over_their_lines(spark, lines, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    # Two runs, the second of which meets all files of the first again.
    day_summaries.add_lines(lines.where("file_name < 'catalog/2026-03'"), store)
    day_summaries.add_lines(lines, store)
    assert len(os.listdir(store)) == 2
    day_summaries.add_lines(lines, store)
    assert len(os.listdir(store)) == 2
    for first, last in ((DAYS[0], DAYS[0]), (DAYS[2], DAYS[7]), (dt.date(2020, 1, 1), dt.date(2030, 1, 1))):
        of_span = lines.where(f"regexp_extract(file_name, '/(.{{10}})/', 1) between '{first}' and '{last}'")
        assert rows(day_summaries.span_reports(spark, store, first, last)) == rows(film_jobs.film_reports(of_span))
        stars = {r.star for r in film_jobs.actor_employment(of_span).collect()}
        runtimes = sorted(r.measure for r in film_jobs.valid_rows(of_span, film_jobs.TOTAL_RUNTIME).collect())
        got = day_summaries.span_estimates(spark, store, first, last).first() if runtimes else None
        assert abs(got.n_stars - len(stars)) <= 0.03 * len(stars) + 1
        for value, share in ((got.runtime_p50, 0.5), (got.runtime_p90, 0.9)):
            low, high = sum(r < value for r in runtimes) + 1, sum(r <= value for r in runtimes)
            slack = 0.01 * len(runtimes) + 1
            assert low - slack <= share * len(runtimes) <= high + slack
    blank = [r for r in day_summaries.period_estimates(spark, store).collect() if r.start_day == dt.date(2026, 5, 1)]
    assert [tuple(r) for r in blank] == [("month", dt.date(2026, 5, 1), 0, None, None)]


def test_a_stopped_run_adds_nothing_and_can_be_repeated(spark, lines, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "store")

    def stopped(lines):
        raise KeyboardInterrupt

    monkeypatch.setattr(day_summaries, "day_sketches", stopped)
    with pytest.raises(KeyboardInterrupt):
        day_summaries.add_lines(lines, store)
    monkeypatch.undo()
    day_summaries.add_lines(lines, store)
    assert rows(day_summaries.span_reports(spark, store, DAYS[0], DAYS[-1])) != []


def test_only_new_files_are_opened(spark, scratch_dir):
    folder, store = os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "store")

    def land(name, lines):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")

    files = made_up_files()
    for name in sorted(files)[:5]:
        land(name, files[name])
    jobs.run(["day_summaries", folder, store], spark=spark)
    for name in sorted(files)[:5]:
        # Would count twice if it were read again.
        land(name, files[name] * 2)
    for name in sorted(files)[5:]:
        land(name, files[name])
    jobs.run(["day_summaries", folder, store], spark=spark)
    jobs.run(["day_summaries", folder, store], spark=spark)
    jobs.run(["period_reports", store, "period_reports_test"], spark=spark)
    whole = os.path.join(scratch_dir, "whole")
    day_summaries.add_lines(lines_frame(spark, files), whole)
    assert rows(spark.table("period_reports_test")) == rows(day_summaries.period_reports(spark, whole))
    spark.sql("DROP TABLE period_reports_test")
