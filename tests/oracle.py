"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("film_lines", "film_csv", "film_exports", "films")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A value for sorting and exact comparison; floats are compared separately with a tolerance."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, folder: str) -> None:
    """Same columns, and the same rows in any order; doubles agree to nine significant digits."""
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: repr(_norm(r)))
    want = sorted((tuple(r) for r in expected), key=lambda r: repr(_norm(r)))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
