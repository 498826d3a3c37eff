"""Corpus queries of (spark, folder of tables) over the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cakeledger.llm.html import extract_main_text
from cakeledger.llm.jaccard import jaccard_components
from cakeledger.llm.language import fit_languages, predict_language
from cakeledger.llm.leaks import find_leaks
from cakeledger.llm.licenses import scan_licenses
from cakeledger.llm.packing import pack_documents
from cakeledger.llm.passages import repeated_passages
from cakeledger.llm.quality import judge_quality
from cakeledger.llm.resample import resample_to_target
from cakeledger.llm.substrings import drop_repeated_substrings
from cakeledger.llm.urls import judge_urls
from cakeledger.llm.whitening import whiten_embeddings
from cakeledger.llm.wordpieces import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 % or more."""
    return jaccard_components(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages(_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by site rules or by mined ones."""
    return judge_urls(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one holds."""
    return drop_repeated_substrings(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the table's first four principal components."""
    return whiten_embeddings(_table(spark, folder, "embeddings"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    return resample_to_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
