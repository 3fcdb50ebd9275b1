"""Corpus jobs over the tables of a folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.llm import (
    collocations,
    decontamination,
    fingerprints,
    hard_negatives,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    ngram_join,
    packing,
    substring_dedup,
    warc,
)
from matchscope.llm.storage import Workspace
from matchscope.llm.token_counts import TokenCounts


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(modulus: int, remainder: int):
    """Whether a document is kept from training, by CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == remainder


def web_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and say which captures repeat another."""
    path = f"{Workspace(spark, 'archives').path}/warc"
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.capture_index(warc.read_archives(spark, path)).drop("url", "file", "offset")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is never learnt from."""
    return lm_scoring.score_documents(read(spark, data_dir, "documents"), held_out(7, 2))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"), n=4, percent=85)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after batches of changes that end in the given table.

    A quarter of the documents first has a shorter text, a quarter another
    source, and a quarter is deleted and comes back. The revisions arrive twice.
    """
    counts = TokenCounts(spark, Workspace(spark, "token-counts").path)
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    shorter = F.expr("left(text, length(text) div 2)")
    first = docs.withColumn("text", F.when(part == 1, shorter).otherwise(F.col("text")))
    first = first.withColumn("source", F.when(part == 2, F.lit("unsorted")).otherwise(F.col("source")))
    gone = part == 3
    revisions = docs.where(part > 0).withColumn("deleted", gone).withColumn("text", F.when(~gone, F.col("text")))
    counts.apply(first, "initial-load")
    for _ in range(2):
        counts.apply(revisions, "revisions")
    counts.apply(docs.where(gone), "returned")
    return counts.totals()


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in 2048-token sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier passage of three lines or more."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them never seen in training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(3, 1))
    model = language_id.train_if_labelled(docs, ~F.col("held_out"))
    return language_id.predict_language(docs.drop("lang"), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words that lie in ten-word passages of benchmark items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read(spark, data_dir, "benchmark"))
    items = F.col("benchmark_items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated", "hit_spans",
    )


def recurring_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur again anywhere.

    In ``text``, U+FFFD stands for characters that a cut has split.
    """
    cut = substring_dedup.remove_recurring_passages(read(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    prints = fingerprints.fingerprint_documents(read(spark, data_dir, "documents"))
    return prints.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names or is put under, and where."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"), F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "notices",
    )


def hard_negatives_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of all vectors gets the next label first."""
    rows = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.mine_phrases(read(spark, data_dir, "documents"))
