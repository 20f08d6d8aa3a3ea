from __future__ import annotations

import numpy as np
import pytest

from tabstats.llm.storage import arrow_path, file_system, load_arrays, save_arrays


@pytest.mark.parametrize(
    "path, want",
    [
        ("file:/data/x", "/data/x"),
        ("file:///data/x", "/data/x"),
        ("/data/x y", "/data/x y"),
        ("s3a://bucket/a/b", "s3://bucket/a/b"),
        ("gs://bucket/a", "gs://bucket/a"),
        ("hdfs://name:8020/a", "hdfs://name:8020/a"),
        ("wasbs://box@account.blob.core.windows.net/a", "abfss://box@account.dfs.core.windows.net/a"),
        ("dbfs:/a/b", "/dbfs/a/b"),
    ],
)
def test_paths_of_spark_in_arrow_form(path, want):
    assert arrow_path(path) == want


def test_arrays_come_back(scratch_dir):
    arrays = {"a": np.arange(5), "b": np.zeros(0, np.uint32), "c": np.array([2**64 - 1], np.uint64)}
    save_arrays(f"file://{scratch_dir}/new/arrays", arrays)
    got = load_arrays(f"{scratch_dir}/new/arrays")
    assert all((got[k] == v).all() and got[k].dtype == v.dtype for k, v in arrays.items())
    assert file_system(scratch_dir)[1] == scratch_dir
