"""From raw documents to packed training sequences, one stage after another.

``run`` applies the stages to the ``documents`` table. Each stage's result is
written as Parquet to the shared folder and read back for the next, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstats.llm.line_dedup import drop_repeated_lines
from tabstats.llm.packing import pack_documents
from tabstats.llm.passages import drop_repeated_passages
from tabstats.llm.quality import judge_quality
from tabstats.llm.simhash import simhash_groups
from tabstats.llm.storage import stored
from tabstats.llm.tokens import tokenizer_file


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    judged = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("quality.kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least ten documents hold."""
    kept = drop_repeated_lines(docs, min_documents=10).withColumn("text", F.col("lines.text"))
    return _with_length(kept.select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by a stored number, as a doc_id can be null or recur.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_groups(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that an earlier document holds."""
    return _with_length(drop_repeated_passages(docs, min_words=50, min_similarity=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", keep_clean),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
