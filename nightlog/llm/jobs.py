"""Whole jobs over the corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm import (
    best_fit,
    decontamination,
    divergence,
    extraction,
    fingerprints,
    minhash,
    packing,
    severity,
    sharding,
    token_counts,
    warc,
    whitening,
)
from nightlog.sources.tables import run_folder, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(spark, _table(spark, data_dir, "documents"), shards=40)
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "CAST(NULL AS int) AS grown_shard"
    )


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(spark, docs, _tokenizer("word_bpe_49k.json"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(spark, _table(spark, data_dir, "documents"))


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 1024 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and list the records read back."""
    path = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def grade_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with expected severity, by a model fitted on the labelled documents."""
    grades = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = severity.fit_severity(spark, _table(spark, data_dir, "documents"), grades)
    return severity.grade_severity(docs, model)


def grade_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of all documents, and whether each is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_toxicity(spark, docs, data_dir).drop("text")


def find_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the benchmark items that each text holds."""
    return decontamination.flag_benchmark_items(spark, docs, _table(spark, data_dir, "benchmark"))


def decontaminate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document, and whether it is kept."""
    return find_benchmark(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), data_dir).drop("text")


def near_duplicate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of all documents, and whether each is kept."""
    return minhash.near_duplicates(spark, _table(spark, data_dir, "documents"))


def compare_corpus_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, and their likeness."""
    return fingerprints.compare_versions(spark, _table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extraction.extract_main_text(_table(spark, data_dir, "pages"))


def audit_corpus_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source of each language differ from the others'."""
    return divergence.audit_sources(spark, _table(spark, data_dir, "documents"))


def whiten_corpus_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in whitened coordinates along their eight leading components."""
    return whitening.whiten_embeddings(spark, _table(spark, data_dir, "embeddings"))


def pack_corpus_tightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of at most 2048 tokens as best fit
    finds, cutting only longer ones."""
    docs = _table(spark, data_dir, "documents")
    return best_fit.pack_best_fit(spark, docs, _tokenizer("word_bpe_49k.json"))
