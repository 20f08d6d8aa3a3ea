"""The operators applied to whole tables, with a digest of each row's result.

Each function takes the session and the folder that holds the tables
``documents``, ``embeddings``, ``labels`` and ``pages``. Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstats.llm.bpe import encode_and_decode
from tabstats.llm.embedding_dedup import embedding_groups
from tabstats.llm.language_model import score_texts
from tabstats.llm.line_dedup import drop_repeated_lines
from tabstats.llm.nearest_neighbours import nearest_neighbours
from tabstats.llm.packing import pack_documents
from tabstats.llm.passages import repeated_passages
from tabstats.llm.phrases import collocations
from tabstats.llm.quality import judge_labels, judge_quality
from tabstats.llm.simhash import simhash_groups
from tabstats.llm.source_audit import source_divergence
from tabstats.llm.storage import shared_folder
from tabstats.llm.token_files import read_token_files, write_token_files
from tabstats.llm.tokens import tokenizer_file
from tabstats.llm.url_filter import judge_urls

#: Listed sites and the paths on them.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document in the binary token files written for the corpus."""
    target = shared_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because at least ten documents hold them, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them, by a checksum of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "model.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document is clean, judged by its text and its site."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), columns=["doc_id"])
    return judged.select("doc_id", "quality.*")


def labels_and_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality as the other documents' labels suggest it, beside its own label."""
    return judge_labels(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def passages_of_earlier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of over 50 words that a document with a smaller doc_id holds too."""
    return repeated_passages(_table(spark, folder, "documents"), min_words=50, min_similarity=0.8)


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = _table(spark, folder, "documents").select("doc_id", encode_and_decode("text", tokenizer_file("byte_bpe_50k.json")).alias("bpe"))
    return encoded.select(
        "doc_id",
        F.size("bpe.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bpe.text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of at least 0.98."""
    return embedding_groups(_table(spark, folder, "embeddings"), min_cosine=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one; half of all vectors hold too few of them, so more are probed."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20, probed=0.75)


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by a list of sites and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and each source's own terms."""
    return source_divergence(_table(spark, folder, "documents"))
