"""Licence notices: exact phrases against a word-by-word search, and notices with planted edits."""

from __future__ import annotations

import random
import re

import pytest

from matchscope.llm import license_scan as s

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrases(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for i in range(len(words)) for p, label in s.PHRASES.items()
             if words[i : i + len(p.split())] == p.split()]
    return len(words), [i for i, _ in found], sorted({label for _, label in found})


def test_phrases_as_word_by_word_search(spark, odd_docs):
    extra = ["MIT License mit-license, Apache\nLicense!", "permit license", "é general public license É mit licenses",
             "general public general public license"]
    docs = odd_docs.union(spark.createDataFrame([(100 + n, t, *[None] * 4) for n, t in enumerate(extra)], odd_docs.schema))
    rows = s.scan_licenses(docs).collect()
    assert len(rows) == docs.count() and sum(len(r["phrase_words"]) for r in rows) == 5
    for r in rows:
        assert (r["n_words"], r["phrase_words"], r["phrase_labels"]) == phrases(r["text"])
        assert set(r["phrase_labels"]) <= set(r["labels"]) and 0 <= r["score"] <= 1
    assert s.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("label, notice", s.NOTICES)
def test_notice_with_planted_edits(label, notice):
    """Texts made up for the test: each notice with as many changed letters as it may have."""
    rng = random.Random(notice)
    for edits in (0, 1, len(notice) // s.CHARACTERS_PER_EDIT):
        text = list(notice)
        for at in rng.sample([i for i, c in enumerate(text) if c.isalpha()], edits):
            text[at] = rng.choice("xqzj")
        changed = "".join(text)
        whole = f"Né, Quite other words; {changed.upper()}. And more of them"
        found = s.scan(whole)[5]
        best = [n for n in found if n["edits"] <= edits]
        assert best, (edits, changed, found)
        if edits < 2:
            assert label in {n["label"] for n in best}
            assert whole[best[0]["start"] : best[0]["end"]].lower() in changed


def test_clean_text_has_no_label():
    assert s.scan("She took her driving license to the public library; the general was in a generous mood.")[3] == []


def test_close_licences_are_told_apart():
    assert s.scan("Licensed under CC BY-NC 4.0.")[3] == ["cc-by-nc"]
    assert s.scan("Licensed under CC BY-SA 4.0.")[3] == ["cc-by-sa"]
    assert s.scan("Licenced under CC BY 4.0. Released under the MIT Licence.")[3] == ["cc-by", "mit"]
