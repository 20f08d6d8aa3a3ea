"""Every analysis with reference SQL returns what DuckDB returns over the same tables.

Runs on the smallest scale and on the odd tables, which add nulls, repeated
rows and repeated keys. The estimates have no exact answer and are checked
against their error bounds, computed by brute force.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, data_dir, duckdb_rows
from tabstats import catalog
from tabstats.plans import catalogue_sql, conversion_sql, day_summaries_sql, exports_sql, film_jobs_sql, line_views_sql

SQL_MODULES = (film_jobs_sql, line_views_sql, catalogue_sql, conversion_sql, exports_sql, day_summaries_sql)

# Analyses whose SQL constant shares their name.
CHECKED = [
    name
    for name in dir(catalog)
    if not name.startswith("_")
    and callable(getattr(catalog, name))
    and any(hasattr(m, f"{name.upper()}_SQL") for m in SQL_MODULES)
]


def sql_for(name: str) -> str:
    for m in SQL_MODULES:
        if hasattr(m, f"{name.upper()}_SQL"):
            return getattr(m, f"{name.upper()}_SQL")
    raise KeyError(name)


def folders() -> list[str]:
    found = [data_dir("sf0.001")]
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, name, folder):
    df = getattr(catalog, name)(spark, folder)
    assert_same(df, sql_for(name), folder)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_export_day_totals_match_sql(spark, folder):
    from tabstats.plans import line_profiles

    lines = catalog.film_lines(spark, folder)
    assert_same(line_profiles.export_day_runtime_totals(lines), line_views_sql.EXPORT_DAY_RUNTIME_TOTALS_SQL, folder)


def _star_counts(folder: str) -> dict[str, int]:
    _, rows = duckdb_rows(film_jobs_sql.ACTOR_EMPLOYMENT_SQL, folder)
    return dict(rows)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_distinct_stars_within_two_percent(spark, folder):
    exact = len(_star_counts(folder))
    (got,) = catalog.approx_distinct_stars(spark, folder).collect()
    assert abs(got.n_stars - exact) <= 0.02 * exact


def test_distinct_stars_sketch_option(spark):
    from tabstats.plans import line_profiles

    folder = data_dir("sf0.001")
    exact = len(_star_counts(folder))
    lines = catalog.film_lines(spark, folder)
    (got,) = line_profiles.approx_distinct_stars(lines, rsd=0.01).collect()
    assert abs(got.n_stars - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_top_actor_shares(spark, folder):
    counts = _star_counts(folder)
    n = sum(counts.values())
    got = {r.star: r.n_movies_est for r in catalog.approx_top_actors(spark, folder).collect()}
    for star, c in counts.items():
        if c >= 0.011 * n:
            assert star in got
        if c < 0.009 * n:
            assert star not in got
    for star, est in got.items():
        assert abs(est - counts[star]) <= 0.001 * n


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_runtime_quantile_ranks(spark, folder):
    _, rows = duckdb_rows(line_views_sql.LABELLED_RUNTIMES_SQL, folder)
    runtimes = sorted(r[1] for r in rows)
    n = len(runtimes)
    got = catalog.approx_runtime_quantiles(spark, folder).collect()
    assert [r.q for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in got:
        # Some 1-based rank holding this value must lie within 0.005 N of q N.
        lo = runtimes.index(r.runtime) + 1
        hi = n - runtimes[::-1].index(r.runtime)
        target = r.q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n
