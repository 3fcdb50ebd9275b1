"""Benchmark passages against a brute-force search of word windows."""

from __future__ import annotations

import re

from matchscope.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        run = WORD.findall(lower(item))
        for i in range(max(1, len(run) - window + 1) if run else 0):
            part = run[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


ITEMS = [
    (7, "alpha Beta gamma delta epsilon"), (10, "né to? Né"), (3, "gamma, delta epsilon zeta"), (1, "..."),
    (2, None),
]


def corpus(spark, odd_docs):
    extra = [
        (100, "x ALPHA beta, gamma.  delta! epsilon zeta y", *[None] * 4),
        (101, "É alpha beta gamma — né to né to né", *[None] * 4),
        (102, "alpha beta gammadelta", *[None] * 4),
    ]
    return odd_docs.union(spark.createDataFrame(extra, odd_docs.schema))


def check(spark, odd_docs):
    docs = corpus(spark, odd_docs)
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    rows = d.find_benchmark_passages(docs, benchmark, window=3).collect()
    assert len(rows) == docs.count()
    items = [(i, t) for i, t in ITEMS if t]
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["benchmark_items"]) == brute_force(r["text"], items, 3)
        assert r["contaminated"] == (r["n_hit"] > 0)
        inside = [WORD.findall(lower(r["text"][a:b])) for a, b in r["hit_spans"]]
        assert sum(map(len, inside)) == r["n_hit"]
    assert sum(r["contaminated"] for r in rows) >= 2


def test_same_as_brute_force(spark, odd_docs):
    check(spark, odd_docs)


def test_benchmark_in_parts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(d, "AUTOMATON_BYTES", 20)
    check(spark, odd_docs)


def test_empty_tables(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert d.find_benchmark_passages(no_docs, nothing).count() == 0
    assert d.find_benchmark_passages(odd_docs, nothing).where("contaminated").count() == 0
