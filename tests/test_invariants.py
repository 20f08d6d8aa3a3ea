"""Laws the film reports keep on the sample tables, whatever the partitioning."""

from __future__ import annotations

import pytest

from oracle import data_dir
from tabstats import catalog
from tabstats.plans import film_jobs


@pytest.fixture(scope="module")
def lines(spark):
    return catalog.film_lines(spark, data_dir("sf0.001")).cache()


def as_dict(rows) -> dict:
    return {r[0]: r[1] for r in rows}


def assert_close(got: dict, want: dict) -> None:
    # Sums of doubles in another order may differ in the last bits.
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


@pytest.mark.parametrize("report", film_jobs.REPORTS, ids=lambda r: r.name)
def test_reports_do_not_depend_on_partitioning(lines, report):
    base = as_dict(film_jobs.run_report(lines, report).collect())
    for layout in (lines.repartition(7), lines.coalesce(1), lines.repartition(5, "line")):
        assert_close(as_dict(film_jobs.run_report(layout, report).collect()), base)


def test_skip_report_accounts_for_every_line(lines):
    n = lines.count()
    counts = film_jobs.film_skip_report(lines).collect()
    for report in film_jobs.REPORTS:
        assert sum(r.n_lines for r in counts if r.job == report.name) == n


def test_actor_counts_sum_to_valid_lines(lines):
    ok = {r.job: r.n_lines for r in film_jobs.film_skip_report(lines).collect() if r.reason == "ok"}
    total = sum(r.n_movies for r in film_jobs.actor_employment(lines).collect())
    assert total == ok["actor_employment"]


def test_runtime_total_is_mean_times_count(lines):
    ok = {r.job: r.n_lines for r in film_jobs.film_skip_report(lines).collect() if r.reason == "ok"}
    total = film_jobs.total_runtime(lines).collect()[0].value
    mean = film_jobs.average_runtime(lines).collect()[0].value
    assert total == pytest.approx(mean * ok["total_runtime"])


def test_combined_run_equals_single_reports(lines):
    combined = film_jobs.film_reports(lines).collect()
    for report in film_jobs.REPORTS:
        single = as_dict(film_jobs.run_report(lines, report).collect())
        assert_close(as_dict([(r.key, r.value) for r in combined if r.report == report.name]), single)


def test_quarantine_holds_every_rejected_line(lines):
    rejected = film_jobs.quarantine_rejected_lines(lines).groupBy("job", "reason").count().collect()
    skipped = film_jobs.film_skip_report(lines).collect()
    want = {(r.job, r.reason): r.n_lines for r in skipped if r.reason in film_jobs.REJECTED_REASONS}
    assert {(r.job, r.reason): r["count"] for r in rejected} == want


@pytest.mark.parametrize("name", ["total_runtime", "actor_employment", "genre_average_score", "film_reports",
                                  "csv_film_reports", "films_reports", "top_actors"])
def test_no_python_in_report_plans(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The plan tests read a scale no test caches, so that the plans show the scan.
PLAN_SCALE = "sf0.01"


def test_combined_reports_scan_once_and_shuffle_once(spark):
    lines = catalog.film_lines(spark, data_dir(PLAN_SCALE))
    plan = _plan(film_jobs.film_reports(lines))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1
    # Only the two columns the rules need are read.
    assert "ReadSchema: struct<line_offset:bigint,line:string>" in plan


def test_quarantine_needs_no_shuffle(spark):
    plan = _plan(film_jobs.quarantine_rejected_lines(catalog.film_lines(spark, data_dir(PLAN_SCALE))))
    assert "Exchange" not in plan


def test_top_actors_uses_a_per_task_top_k(spark):
    plan = _plan(catalog.top_actors(spark, data_dir(PLAN_SCALE)))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_hot_keys_are_combined_or_spread_before_the_shuffle(spark):
    # The actor report combines per task: the exchange carries partial counts.
    counts = _plan(catalog.actor_employment(spark, data_dir(PLAN_SCALE)))
    assert "partial_count" in counts
    # Distinct titles per star shuffle first on (star, title), so the star with
    # a tenth of all lines is spread over partitions by title.
    titles = _plan(catalog.actor_distinct_titles(spark, data_dir(PLAN_SCALE)))
    exchanges = [line for line in titles.splitlines() if "Exchange hashpartitioning" in line]
    assert any("title" in line for line in exchanges)
