from __future__ import annotations

import random

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(4))
    rows = [(2, a), (1, a), (2, b), (3, c), (3, c), (None, d), (None, d), (4, d)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted([(1, a), (2, b), (3, c), (4, d)])
