"""Phrases against counts of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from matchscope.llm import collocations as c
from matchscope.llm.storage import Workspace


def count_runs(docs):
    found, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang][tuple(words[i : i + size])] += 1
    return found, total


def strongest(docs, least, best):
    found, total = count_runs(docs)
    out = []
    for lang, f in found.items():
        phrases = {run: a for run, a in f.items() if len(run) > 1 and a >= least}
        longer = Counter()
        for run, a in phrases.items():
            for size in range(2, len(run)):
                for i in range(len(run) - size + 1):
                    longer[run[i : i + size]] = max(longer[run[i : i + size]], a)
        rows = []
        for run, a in phrases.items():
            if run in longer and 100 * longer[run] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[run[:k]] + f[run[k:]]), k) for k in range(1, len(run)))
            rows.append((score, a, " ".join(run), f[run[:k]], f[run[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, n, phrase, a, left, right, total[lang], score)
                for n, (score, a, phrase, left, right) in enumerate(rows[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus(spark, odd_docs):
    """Texts made up for the test: few words, so that runs repeat, in two languages and none."""
    rng = random.Random(8)
    words = ["la", "La", "né", "tok", "a.b", "ri", "-", "x y"]
    extra = [("".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\r\n"]) for _ in range(400)), lang)
             for lang in ("en", "fr", None, "und") for _ in range(4)]
    extra += [("one long passage that is always said in the very same way", "fr")] * 9
    rows = [(1000 + n, text, lang, *[None] * 3) for n, (text, lang) in enumerate(extra)]
    return odd_docs.union(spark.createDataFrame(rows, odd_docs.schema)).cache()


@pytest.mark.parametrize("least, best", [(5, 2000), (30, 7)])
def test_same_as_counting_all_runs(corpus, least, best, monkeypatch):
    monkeypatch.setattr(c, "BLOCK", 1 << 12)
    expected = strongest([(r["text"], r["lang"]) for r in corpus.collect()], least, best)
    rows = c.mine_phrases(corpus, least, best).collect()
    assert len(rows) > 20 and sorted(tuple(r)[:8] for r in rows) == expected


def test_phrases_of_one_passage_share_it(corpus):
    rows = c.mine_phrases(corpus, 9).where("lang = 'fr' AND l = 9 AND r = 9").collect()
    assert len(rows) == 9 and len({r["passage"] for r in rows} - {None}) == 1


def test_paths_of_chain_loop_and_branch(spark):
    edges = [(n, n + 1, n + 2, n + 3) for n in range(1, 40)]                       # a chain
    edges += [(50, 51, 52, 50), (51, 52, 50, 51), (52, 50, 51, 52)]                # a closed loop
    edges += [(60, 61, 62, 63), (60, 61, 62, 64)]                                  # a branch
    df = spark.createDataFrame(edges, ", ".join(f"{w} long" for w in c.WORDS))
    rows = c.compact_paths(df, Workspace(spark, "paths")).collect()
    chain = sorted((r["place"], r["w0"]) for r in rows if r["w0"] < 50)
    assert chain == [(n - 1, n) for n in range(1, 40)]
    assert len({r["head"] for r in rows if r["w0"] < 50}) == 1
    assert not [r for r in rows if 50 <= r["w0"] < 60]
    assert len({r["head"] for r in rows if r["w0"] == 60}) == 2


def test_no_words(spark, no_docs):
    assert c.mine_phrases(no_docs).count() == 0
