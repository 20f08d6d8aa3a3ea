"""Intermediate results in the folder that every executor can reach.

The folder is the one the session names in ``spark.checkpoint.dir``. Only a
session without one (a local run) gets a scratch folder of its own. Results
written here cut the lineage, so a lost executor costs a re-read and not a
recomputation.
"""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder name under the session's checkpoint folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="llm-"))
    return f"{context.getCheckpointDir()}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back."""
    spark = df.sparkSession
    folder = shared_folder(spark, kind)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


#: Schemes of Hadoop's connectors, and what Arrow calls the same store.
_STORES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_path(path: str) -> str:
    """A path or URI as Spark takes it, in the form that Arrow's file systems take."""
    # Databricks mounts its own store on every machine.
    path = re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^file:/+", "/", path))
    scheme, apart, place = path.partition("://")
    return f"{_STORES.get(scheme, scheme)}://{place.replace('.blob.core.', '.dfs.core.')}" if apart else path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    path = arrow_path(path)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write numeric arrays of any lengths to one file that :func:`load_arrays` can map into memory."""
    columns = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, names=list(arrays))
    files, where = file_system(path)
    files.create_dir(where.rpartition("/")[0], recursive=True)
    with files.open_output_stream(where) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)


def memory_mapped(path: str) -> pa.NativeFile:
    """Open a file for reading; a local or mounted one is mapped and not copied."""
    files, where = file_system(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files).open_input_file(where)


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file written by :func:`save_arrays`."""
    batch = pa.ipc.open_file(memory_mapped(path)).get_batch(0)
    return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}
