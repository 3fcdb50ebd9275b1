"""Recurring byte strings against a table of all strings; suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from matchscope.llm import substring_dedup
from matchscope.llm.queries import recurring_passage_removal
from matchscope.llm.substring_dedup import recurring_runs, remove_recurring_passages
from matchscope.llm.suffix_array import suffix_array

from .conftest import prose


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if times[r[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out.append((len(r), sum(gone), len([x for x in gone.split(b"\x00") if x]), kept))
    return out


def test_same_as_brute_force(spark, odd_docs):
    rng = random.Random(4)
    passages = [prose(rng, n) for n in (8, 25, 60, 200)]
    texts = []
    for _ in range(60):
        parts = [rng.choice([prose(rng, rng.randint(1, 30)), p[rng.randrange(20) :], p[: rng.randint(30, 200)]])
                 for p in rng.choices(passages, k=rng.randint(1, 4))]
        texts.append("".join(parts))
    texts += ["ab" * 150, "é" * 90, "Of " * 70]
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NULL OR doc_id != 8").union(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    )
    given_rows = docs.collect()
    want = brute_force([r["text"] for r in given_rows], 100)
    got = remove_recurring_passages(docs, length=100).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(
        str((r["doc_id"], *w)) for r, w in zip(given_rows, want)
    )


def test_one_task_never_takes_a_large_group(spark, monkeypatch):
    rng = random.Random(5)
    shared = [prose(rng, 60)[:size] for size in (90, 130, 300)]
    texts = [prose(rng, 30) + rng.choice(shared) + prose(rng, 30) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    largest, recurring = [], substring_dedup._recurring

    def watched(texts, length):
        largest.append(max([r["count"] for r in texts.select("anchor").groupBy("anchor").count().collect()], default=0))
        return recurring(texts, length)

    monkeypatch.setattr(substring_dedup, "_recurring", watched)
    monkeypatch.setattr(substring_dedup, "MANY", 5, raising=False)
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_recurring_passages(docs, length=100).collect()}
    assert got == dict(enumerate(brute_force(texts, 100)))
    assert sum(row[1] for row in got.values()) > 0
    assert max(largest) <= 5


def test_remaining_text_and_its_hash(spark, tmp_path):
    rng = random.Random(6)
    shared = "é" * 201 + prose(rng, 60)
    # The last byte of "ũ" is that of "é", so the recurring passage starts within this character.
    texts = [prose(rng, 20) + shared, shared + prose(rng, 20), "ũ" + shared[1:], prose(rng, 90), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in recurring_passage_removal(spark, str(tmp_path)).collect()}
    for k, (*_, kept) in enumerate(brute_force(texts, 400)):
        assert rows[k]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert rows[k]["text"] == kept.decode(errors="replace")
    assert rows[2]["text"] == "\ufffd"


def test_groups_share_a_suffix_array():
    rng = random.Random(7)
    shared = [prose(rng, 40).encode() for _ in range(3)]
    texts = {a[:150] + b[20:] + c: n for n, (a, b, c) in enumerate(zip(shared, shared[1:] + shared[:1], shared), 1)}
    times = Counter()
    for text, n in texts.items():
        for at in range(len(text) - 99):
            times[text[at : at + 100]] += n
    found = recurring_runs(texts, 100)
    for text in texts:
        starts = [at for first, last in found[text] for at in range(first, last + 1)]
        assert starts == [at for at in range(len(text) - 99) if times[text[at : at + 100]] > 1]


def test_no_documents(no_docs):
    assert remove_recurring_passages(no_docs).count() == 0
