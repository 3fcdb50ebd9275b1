"""Packing: an exact round trip of token ids, gapless sequences, few of them."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchscope.llm.packing import OpenBins, pack_documents


def test_pieces_restore_every_document(odd_docs):
    rows = pack_documents(odd_docs, sequence_length=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = defaultdict(list)
    for r in odd_docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        want[r["doc_id"]].append([*ids, 0])
    for doc_id, texts in want.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert sum(r["length"] for r in pieces) == sum(map(len, texts))
        if len(texts) == 1:
            assert [i for r in pieces for i in r["ids"]] == texts[0]
            assert [r["piece"] for r in pieces] == list(range(len(pieces)))
            assert all(r["length"] == 64 for r in pieces[1:])
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())


def test_special_token_in_a_text_is_one_id(spark):
    docs = spark.createDataFrame([(1, "a <|endoftext|> b<|endoftext|>")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = tokenizer.encode(docs.first()["text"], add_special_tokens=False).ids
    assert pack_documents(docs, keep_ids=True).first()["ids"] == [*wanted, 0] and 50256 in wanted


def test_sequences_have_no_gaps_and_are_few(odd_docs):
    rows = pack_documents(odd_docs, sequence_length=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_fullest_bin_closes_first():
    bins = OpenBins(capacity=10, limit=2, first_id=0)
    assert [bins.place(n) for n in (8, 6, 7)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(2) == (2, 7)  # bin 0, the fullest, had closed
    assert bins.place(4) == (1, 6)


def test_no_documents(no_docs):
    assert pack_documents(no_docs).count() == 0
