"""The corpus pipeline: what each stage drops and keeps."""

from __future__ import annotations

import os

import corpus_pipeline as cp
from tests.conftest import DATA_ROOT

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(9001, None, "en", "s", None), (9002, "12 34", "en", "s", 5), (None, "plain words of the text", None, None, 1)]
    docs = docs.union(spark.createDataFrame(odd, SCHEMA))
    counts = []
    for _, stage in cp.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.names == given.schema.names
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] >= 995 and counts[-1] > 800
    assert docs.where("doc_id > 9000").count() == 0
    places = cp.STAGES[-1][1](spark, docs, folder)
    assert places.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in cp.STAGES:
        assert stage(spark, nothing, os.path.join(DATA_ROOT, "sf0.001")).count() == 0


def test_documents_without_a_length(spark):
    """Texts made up for the test; the second repeats the first one's passage."""
    docs = spark.createDataFrame([(1, "a b\nc d\ne f\n"), (2, "x\na b\nc d\ne f\n")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in cp.new_passages(spark, docs, "").collect()}
    assert left[1] == "a b\nc d\ne f\n" and left[2].strip() == "x"
