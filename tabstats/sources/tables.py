"""Columnar tables: the input tables of the analyses and stored results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, table: str) -> None:
    """Store ``df`` as a Parquet catalog table, replacing its previous contents whole.

    The rows go to a new folder in the warehouse, and the table is then pointed to
    it. A run that stops while writing therefore leaves the table as it was, and
    the next run isn't in its way. Folders of earlier contents stay until someone clears them,
    so that readers can finish.
    """
    spark = df.sparkSession
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(table) and spark.table(table).schema == stored.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
        return
    if spark.catalog.tableExists(table):
        # Other columns need another table; the old one stays under a new name.
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_until_{uuid.uuid4().hex}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=stored.schema)
