"""Language-model scores: exact baseline, better than it on held-out texts, and sound probabilities."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchscope.llm import attention_lm as lm
from matchscope.llm.lm_scoring import EXAMPLE, count_corpus, score_documents, words_and_ids
from matchscope.llm.queries import held_out
from matchscope.llm.tokens import broadcast_ranks, encoding
from tests.conftest import DATA_ROOT


def baseline(rows):
    words = {i: [*(t or "").encode().lower().split(), None] for i, (_, t, _) in enumerate(rows)}
    counts = Counter(w for i, (_, _, held) in enumerate(rows) if not held for w in words[i])
    n, v = sum(counts.values()), len(counts)
    return sorted(
        (str(d), len(words[i]), sum(counts[w] > 0 for w in words[i]),
         round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words[i]), 3))
        for i, (d, _, _) in enumerate(rows)
    )


def test_baseline_is_exact(spark, odd_docs, monkeypatch):
    monkeypatch.setattr("matchscope.llm.lm_scoring.COMMON_WORDS", 50)
    held = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    rows = score_documents(odd_docs, held).collect()
    got = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in rows)
    want = baseline([tuple(r) for r in odd_docs.select("doc_id", "text", held).collect()])
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=0.01)
    assert all(r["score"] < 0 for r in rows)


def test_held_out_texts_are_likelier_than_scrambled_ones(spark):
    docs = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.01", "documents.parquet"))
    held = held_out(7, 2)
    scrambled = F.when(held & (F.col("doc_id") % 2 == 0), F.reverse("text")).otherwise(F.col("text"))
    rows = score_documents(docs.withColumn("text", scrambled), held).where("held_out").collect()
    mean = [
        np.mean([r["score"] / r["n_tokens"] for r in rows if r["n_tokens"] > 20 and r["doc_id"] % 2 == part])
        for part in (0, 1)
    ]
    assert mean[1] > mean[0] + 1


def test_joined_pair_counts_score_like_held_ones(spark, odd_docs, monkeypatch):
    held = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))

    def scores():
        return sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["score"]) for r in score_documents(odd_docs, held).collect())

    want = scores()
    monkeypatch.setattr("matchscope.llm.lm_scoring.COMMON_PAIRS", 20)
    monkeypatch.setattr("matchscope.llm.lm_scoring.COMMON_WORDS", 50)
    got = scores()
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=1e-4)


def test_every_id_of_every_text_is_an_example(spark):
    texts = ["one two", "", " ".join(f"word{k}" for k in range(4000))]
    ranks = broadcast_ranks(spark)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scored = []
    for row in count_corpus(docs, ranks).where(F.col("kind") == EXAMPLE).collect():
        ids = np.frombuffer(row["ids"], "<u2")
        assert len(ids) <= 4096
        scored += ids[row["key"] * lm.STRIDE :].tolist()
    want = [i for t in texts for i in words_and_ids(encoding(ranks), t)[1].tolist()]
    assert sorted(scored) == sorted(want)


def small_vocabulary(rng):
    return lm.Vocabulary.from_counts(rng.integers(0, 50, 900), rng.random(900) < 0.5)


def test_gradients():
    rng = np.random.default_rng(0)
    vocabulary = small_vocabulary(rng)
    weights = {
        k: v + rng.normal(0, 0.1, v.shape).astype(np.float32) for k, v in lm.initial_weights(vocabulary).items()
    }
    x = rng.integers(0, 900, (3, lm.WINDOW)).astype(np.uint16)

    def loss(w):
        found, _ = lm.AttentionModel(w, vocabulary).probabilities(x)
        return -np.log(found.astype(float)).sum()

    for name, (rows, values) in lm.AttentionModel(weights, vocabulary).gradients(x).items():
        slope = np.zeros_like(weights[name])
        slope[rows] = values
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        up, down = ({k: v.copy() for k, v in weights.items()} for _ in range(2))
        up[name][at] += 0.02
        down[name][at] -= 0.02
        assert (loss(up) - loss(down)) / 0.04 == pytest.approx(slope[at], rel=0.1, abs=1e-4)


def test_probabilities_of_all_ids_sum_to_one():
    rng = np.random.default_rng(1)
    vocabulary = small_vocabulary(rng)
    x = np.tile(rng.integers(0, 900, lm.WINDOW).astype(np.uint16), (900, 1))
    x[:, -1] = np.arange(900)
    found, _ = lm.AttentionModel(lm.initial_weights(vocabulary), vocabulary).probabilities(x)
    assert found.reshape(900, -1)[:, -1].sum() == pytest.approx(1, abs=1e-4)


def test_attention_tells_rare_ids_apart():
    rng = np.random.default_rng(2)
    vocabulary = small_vocabulary(rng)
    first = vocabulary.first[lm.ALONE]
    one, other, after_one, after_other = range(first, first + 4)  # all of one class
    x = rng.integers(0, 20, (4000, lm.WINDOW)).astype(np.uint16)
    x[::2, -3], x[::2, -1], x[1::2, -3], x[1::2, -1] = one, after_one, other, after_other
    weights = lm.initial_weights(vocabulary)
    for seed in range(6):
        weights = lm.train(weights, vocabulary, x, 0.1, batch=32, seed=seed)
    x[:, -1] = after_one
    found = lm.AttentionModel(weights, vocabulary).probabilities(x)[0].reshape(len(x), -1)[:, -1]
    assert found[::2].mean() > 2 * found[1::2].mean()


def test_no_documents(no_docs):
    assert score_documents(no_docs, F.lit(False)).count() == 0
