"""Prepare a document table for training: clean it, then pack it into token sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.llm import decontamination, language_id, line_dedup, ngram_join, packing
from matchscope.llm.storage import Workspace


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language the classifier recognises; all with letters if none is labelled."""
    model = language_id.train_if_labelled(docs, F.lit(True))
    return language_id.predict_language(docs, model).where("NOT rejected").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three lines or more that occurred before; drop documents left without text.

    ``n_chars``, where the documents have it, follows the text.
    """
    left = line_dedup.remove_repeated_passages(docs).where("n_removed = 0 OR text RLIKE '\\\\S'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (80 % of five-word shingles)."""
    groups = ngram_join.similar_documents(docs, n=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(docs, benchmark).where("NOT contaminated").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all token pieces in 2048-token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", new_passages),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, data_dir), f"stage-{n}")
    return docs
