"""The n-gram join against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from matchscope.llm import ngram_join
from matchscope.llm.words import spaced_words

from .conftest import prose


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None] for g in group}
    return sorted((str(r[0]), len(s), str(min(ids[g], default=None))) for r, s, g in zip(rows, sets, group))


def near_copies(rng):
    """Chains of texts in which each differs a little from the one before."""
    texts = []
    for _ in range(12):
        words = prose(rng, rng.choice([3, 20, 150, 600])).split(" ")
        for _ in range(rng.randint(1, 12)):
            words = list(words)
            for _ in range(max(1, len(words) // rng.choice([20, 50, 100]))):
                words[rng.randrange(len(words))] = prose(rng, 1).strip()
            texts.append(" ".join(words))
    passage = prose(rng, 40)
    texts += [prose(rng, 30) + " " + passage + " " + prose(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent", "members"), [(4, 85, 2000), (5, 80, 3)])
def test_same_as_comparing_all_pairs(spark, odd_docs, monkeypatch, n, percent, members):
    monkeypatch.setattr(ngram_join, "GROUP_MEMBERS", members)
    extra = list(enumerate(near_copies(random.Random(n)), 1000))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    rows = [tuple(r) for r in docs.collect()]
    got = ngram_join.similar_documents(docs, n, percent).collect()
    want = brute_force(rows, n, percent)
    assert sorted(tuple(map(str, (r["doc_id"], r["n_shingles"], r["component_id"]))) for r in got) == [
        (a, str(b), c) for a, b, c in want
    ]
    assert len({c for _, _, c in want}) < len(want) - 20


def test_long_texts_hash_the_same_in_blocks(monkeypatch):
    text = prose(random.Random(2), 400) + " " + "y" * 500
    whole = spaced_words(text)
    monkeypatch.setattr("matchscope.llm.words.BLOCK", 64)
    assert np.array_equal(whole, spaced_words(text))
    assert len(whole) == len(text.split())


def test_no_documents(no_docs):
    assert ngram_join.similar_documents(no_docs).count() == 0


@pytest.mark.parametrize("at_once", [1, 1 << 14])
def test_prefix_tree_loses_no_similar_pair(monkeypatch, at_once):
    rng = random.Random(7)
    rows = []
    for group in range(5):
        base = rng.sample(range(10, 5000), 150)
        for root in range(30):
            grams = set(base) if root % 2 else set(rng.sample(range(10, 5000), 150))
            grams = (grams - set(rng.sample(base, rng.randint(0, 25)))) | {group}
            rows.append((group, 0, 0, bytes([group, root]), len(grams), 0, root, sorted(grams)))
    rows.sort(key=lambda r: (r[0], r[7]))
    paths = [r[7][: ngram_join.PATH] for r in rows]
    columns = [*zip(*(r[:7] for r in rows)), paths]
    table = pa.table(dict(zip(["gram", "i", "j", "set_id", "n", "at", "root", "path"], columns)))
    monkeypatch.setattr(ngram_join, "_PAIRS_AT_ONCE", at_once)
    found = ngram_join.tree_search(iter(table.to_batches(max_chunksize=40)), 85)
    got = {pair for b in found for pair in zip(b["a"].to_pylist(), b["b"].to_pylist())}
    same_tree = [(a, b) for a in rows for b in rows if a[0] == b[0] and a[6] < b[6]]
    similar = {(a[3], b[3]) for a, b in same_tree
               if 100 * len({*a[7]} & {*b[7]}) >= 85 * len({*a[7]} | {*b[7]}) and min({*a[7]} & {*b[7]}) == a[0]}
    assert similar and similar <= got
    assert len(got) < len(same_tree) / 2
