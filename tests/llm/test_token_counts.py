"""Token totals after inserts, revisions, deletions and replays, against a recount."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from tokenizers import Tokenizer

from matchscope.llm.queries import token_totals
from matchscope.llm.storage import Workspace
from matchscope.llm.token_counts import TokenCounts
from tests.conftest import SMALL

SCHEMA = "doc_id long, text string, source string, lang string, deleted boolean, tokens string"


def recount(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n, tokens = Counter(), Counter()
    for text, source, lang in documents.values():
        n[source, lang] += 1
        tokens[source, lang] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    return {(*k, n[k], tokens[k]) for k in n}


def test_totals_follow_changes(spark):
    counts = TokenCounts(spark, Workspace(spark, "test").path)
    assert counts.totals().count() == 0
    now = {}

    def apply(batch, rows):
        new = counts.apply(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), batch)
        for doc_id, text, source, lang, deleted in rows if new else ():
            now.pop(doc_id, None)
            if not deleted:
                now[doc_id] = (text, source, lang)
        got = {(r["source"], r["lang"], r["documents"], r["tokens"]) for r in counts.totals().collect()}
        assert got == recount(now)
        return new

    first = [(1, "one two", "a", "en", None), (2, "three", "a", "en", False), (3, None, None, None, None),
             (None, "no id", "b", "fr", None), (5, "end<|endoftext|>", "b", "fr", None), (4, "twice", "b", "fr", None), (4, "twice", "b", "fr", None)]
    assert apply("b-1", first)
    assert not apply("b-1", first)
    assert apply("b-2", [(1, "one two three four", "a", "en", None), (2, None, None, None, True), (9, "x", "a", "de", None)])
    assert apply("b-3", [(1, "moved", "b", "fr", None), (None, None, None, None, True), (77, None, None, None, True)])
    assert apply("b-4", [])


def test_batch_that_broke_off_between_its_tables(spark, tmp_path):
    """The store is one whose second batch wrote its ledger but not its totals."""
    schema = "doc_id long, text string, source string, lang string"
    whole = TokenCounts(spark, str(tmp_path / "whole"))
    whole.apply(spark.createDataFrame([(1, "one", "a", "en")], schema), "b-1")
    whole.apply(spark.createDataFrame([(1, "one two three", "a", "en")], schema), "b-2")
    broken = TokenCounts(spark, str(tmp_path / "broken"))
    shutil.copytree(tmp_path / "whole" / "ledger", tmp_path / "broken" / "ledger")
    shutil.copytree(tmp_path / "whole" / "totals" / "batch=b-1", tmp_path / "broken" / "totals" / "batch=b-1")
    assert broken.batches() == ["b-1"] and broken.totals().first()["tokens"] == 1
    assert broken.apply(spark.createDataFrame([(1, "one two three four five", "a", "en")], schema), "b-3")
    assert [(r["documents"], r["tokens"]) for r in broken.totals().collect()] == [(1, 5)]


def test_totals_follow_changes_to_the_given_table(spark, tmp_path, monkeypatch):
    batches, apply = [], TokenCounts.apply

    def watched(self, changes, batch):
        deletes = changes.where("deleted").count() if "deleted" in changes.columns else 0
        batches.append((batch, deletes > 0, apply(self, changes, batch)))

    monkeypatch.setattr(TokenCounts, "apply", watched)
    got = sorted(map(tuple, token_totals(spark, SMALL).collect()), key=str)
    once = TokenCounts(spark, str(tmp_path))
    apply(once, spark.read.parquet(f"{SMALL}/documents.parquet"), "all")
    assert got == sorted(map(tuple, once.totals().collect()), key=str)
    assert [b[1:] for b in batches] == [(False, True), (True, True), (True, False), (False, True)]
