"""Fingerprints against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchscope.llm import fingerprints as fp

from .conftest import prose


def shingles(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_and_next_document(odd_docs):
    rows = fp.fingerprint_documents(odd_docs).collect()
    docs = sorted(
        odd_docs.select("doc_id", "text").collect(),
        key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""),
    )
    want = []
    for r, after in zip(docs, docs[1:] + docs[:1]):
        text, follower = r["text"] or "", after["text"] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + follower[:half]
        want.append((str(r["doc_id"]), len(text), edited, jaccard(shingles(text), shingles(edited)),
                     jaccard(shingles(text), shingles(follower))))
    got = [(str(r["doc_id"]), r["n_chars"], r["edited_text"], r["near_edited"], r["near_next"]) for r in rows]
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:3] == w[:3]
        assert g[3:] == pytest.approx(w[3:], abs=0.15)


def test_estimates(spark):
    import random

    rng = random.Random(3)
    common = prose(rng, 4000)
    pairs = [(common + prose(rng, 2000), common), ("a b", "a b"), ("", "x"), (None, "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select("a", "b", fp.words(F.col("a")).alias("wa"), fp.words(F.col("b")).alias("wb"))
    df = df.select("a", "b", fp.sketch("wa").alias("x"), fp.sketch("wb").alias("y"))
    x, y = F.col("x"), F.col("y")
    for r in df.select("a", "b", fp.resemblance(x, y).alias("r"), fp.containment(y, x).alias("c"),
                       fp.distinct_shingles(x).alias("n"), fp.distinct_shingles(fp.merge(x, y)).alias("m")).collect():
        a, b = shingles(r["a"]), shingles(r["b"])
        assert r["r"] == pytest.approx(jaccard(a, b), abs=0.12)
        assert r["c"] == pytest.approx(len(a & b) / len(b) if b else 1.0, abs=0.15)
        assert r["n"] == pytest.approx(len(a), rel=0.25)
        assert r["m"] == pytest.approx(len(a | b), rel=0.25)


def test_no_documents(no_docs):
    assert fp.fingerprint_documents(no_docs).count() == 0
