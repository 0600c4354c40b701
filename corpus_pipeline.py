"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes the documents that the one before kept and returns them with
their own columns, whatever these are called; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlog.llm import jobs, minhash
from nightlog.llm.bitmaps import may_be_among
from nightlog.sinks.files import materialize
from nightlog.sources.tables import run_folder, table_path


def _with_document(docs: DataFrame) -> DataFrame:
    """The whole row in one column, beside what the operators need, so that their
    columns never clash with it."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the severity model does not reject."""
    return jobs.grade_toxicity(spark, _with_document(docs), sf_dir).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id."""
    found = minhash.near_duplicates(spark, docs)
    dropped = materialize(found.where(~F.col("kept")).select("doc_id").distinct(), f"{run_folder(spark, 'pipeline')}/dropped")
    # Only documents that may be dropped are shuffled.
    doubtful = F.col("doc_id").isNotNull() & may_be_among(dropped)
    kept = docs.where(doubtful).join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return kept.unionByName(docs.where(~doubtful))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return jobs.find_benchmark(spark, _with_document(docs), sf_dir).where("kept").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences for training."""
    return jobs.pack(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before wrote."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
