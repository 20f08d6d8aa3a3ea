"""Aggregates and ordering.

Every aggregate here is algebraic (sum, count, or sum and count for a mean),
so Spark plans it as a partial aggregate before the shuffle and a final one
after: a hot key, even one carrying a third of all rows, sends one partial
row per task across the network rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_metric(df: DataFrame, name: str, col: str = "metric") -> DataFrame:
    """Give every row one constant key."""
    return df.withColumn(col, F.lit(name))


def _mean(value: str) -> Column:
    return F.sum(value) / F.count(value)


def global_sum(df: DataFrame, value: str, label: str, key: str = "metric", out: str = "value") -> DataFrame:
    """Whole-table sum of non-null values as one ``(key, value)`` row; no row when none is valid.

    Grouping by the constant label, unlike a global ``agg``, yields no row on
    empty input.
    """
    valid = df.where(F.col(value).isNotNull())
    return valid.groupBy(F.lit(label).alias(key)).agg(F.sum(value).cast("double").alias(out))


def global_mean(df: DataFrame, value: str, label: str, key: str = "metric", out: str = "value") -> DataFrame:
    """Whole-table mean of non-null values as one ``(key, value)`` row; no row when none is valid."""
    valid = df.where(F.col(value).isNotNull())
    return valid.groupBy(F.lit(label).alias(key)).agg(_mean(value).cast("double").alias(out))


def count_by(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def mean_by(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Mean of the non-null values per key (groups with none are absent)."""
    valid = df.where(F.col(value).isNotNull())
    return valid.groupBy(key).agg(_mean(value).cast("double").alias(out))


def mean_by_min_count(df: DataFrame, key: str, value: str, min_count: int, out: str = "mean") -> DataFrame:
    """Mean per key, keeping only keys with at least ``min_count`` non-null values (a HAVING clause)."""
    valid = df.where(F.col(value).isNotNull())
    agg = valid.groupBy(key).agg(_mean(value).cast("double").alias(out), F.count(value).alias("_n"))
    return agg.where(F.col("_n") >= min_count).drop("_n")


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Order rows by key; Spark compares strings by their UTF-8 bytes, so ``Z`` sorts before ``É``."""
    return df.orderBy(*keys)
