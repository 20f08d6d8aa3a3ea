"""Generic operators: filters, projections, aggregates, ordering and numbering.

Every row here is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabstats.operators import (
    count_by,
    drop_header,
    filter_exact_width,
    filter_in,
    filter_min_width,
    filter_non_empty,
    filter_numeric,
    global_mean,
    global_sum,
    label_metric,
    mean_by,
    mean_by_min_count,
    project_fields,
    sort_by_key,
    with_fields,
    with_row_numbers,
)

LINES = "file_name string, line_offset bigint, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_drop_header_only_at_offset_zero(spark):
    df = lines_df(spark, [("a", 0, "title\tstar"), ("a", 11, "title\tstar"), ("b", 0, "Stardust\tKim"), ("c", 0, "x\ty")])
    kept = sorted((r.file_name, r.line_offset) for r in drop_header(df, ["star"]).collect())
    # The repeated header in a is kept; b's first line has no lower-case "star".
    assert kept == [("a", 11), ("b", 0), ("c", 0)]


def test_width_filters_and_projection(spark):
    df = with_fields(lines_df(spark, [("f", 1, "a\tb\tc"), ("f", 2, "a\tb\t\t"), ("f", 3, "a\tb\tc\td")]))
    assert sorted(r.line_offset for r in filter_exact_width(df, 3).collect()) == [1]
    assert sorted(r.line_offset for r in filter_min_width(df, 3).collect()) == [1, 3]
    projected = project_fields(df, {"second": 1, "fourth": 3}).orderBy("line_offset").collect()
    assert [(r.second, r.fourth) for r in projected] == [("b", None), ("b", None), ("b", "d")]


def test_key_filters(spark):
    df = spark.createDataFrame([("R",), ("pg",), ("PG",), ("",), (" ",), (None,)], "rating string")
    assert sorted(r.rating for r in filter_non_empty(df, "rating").collect()) == [" ", "PG", "R", "pg"]
    assert sorted(r.rating for r in filter_in(df, "rating", ["PG", "R"]).collect()) == ["PG", "R"]


def test_filter_numeric(spark):
    df = spark.createDataFrame([("1",), (" 2.5 ",), ("N/A",), ("NaN",), ("",), ("7,1",)], "v string")
    assert sorted(r.v for r in filter_numeric(df, "v").collect()) == [1.0, 2.5]
    both = filter_numeric(df, "v", out="num").collect()
    assert sorted((r.v, r.num) for r in both) == [(" 2.5 ", 2.5), ("1", 1.0)]


def test_global_aggregates_give_no_row_on_empty_input(spark):
    empty = spark.createDataFrame([], "x double")
    assert global_sum(empty, "x", "total").collect() == []
    assert global_mean(empty, "x", "mean").collect() == []
    nulls = spark.createDataFrame([(None,)], "x double")
    assert global_sum(nulls, "x", "total").collect() == []


def test_global_aggregates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (6.0,)], "x double").repartition(3)
    assert [tuple(r) for r in global_sum(df, "x", "total").collect()] == [("total", 9.0)]
    assert [tuple(r) for r in global_mean(df, "x", "mean").collect()] == [("mean", 3.0)]
    assert label_metric(df, "m").select("metric").distinct().collect()[0].metric == "m"


def test_grouped_aggregates(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", None), ("b", 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    assert dict(count_by(df, "k").collect()) == {"a": 3, "b": 1, "c": 1}
    assert dict(mean_by(df, "k", "v").collect()) == {"a": 2.0, "b": 5.0}
    assert dict(mean_by_min_count(df, "k", "v", 2).collect()) == {"a": 2.0}
    assert mean_by_min_count(df, "k", "v", 2).columns == ["k", "mean"]


def test_sort_by_key_is_byte_order(spark):
    keys = ["Émile", "Zed", "anna", "Anna", " x", "Ø"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    assert [r.k for r in sort_by_key(df, "k").collect()] == sorted(keys, key=lambda k: k.encode("utf-8"))


@pytest.mark.parametrize("n_rows", [0, 1, 57, 1000])
def test_row_numbers_are_consecutive_in_order(spark, n_rows):
    df = spark.range(n_rows).select((F.col("id") * 7919 % 1009).cast("string").alias("k"), "id").repartition(5)
    numbered = with_row_numbers(df, ["k", "id"], out="no").collect()
    assert sorted(r.no for r in numbered) == list(range(1, n_rows + 1))
    by_no = [(r.k, r.id) for r in sorted(numbered, key=lambda r: r.no)]
    assert by_no == sorted(by_no, key=lambda kv: (kv[0].encode("utf-8"), kv[1]))
