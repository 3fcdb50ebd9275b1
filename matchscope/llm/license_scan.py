"""Find licence notices in documents, also where their wording is slightly off.

A notice with room for k edits is cut into k + 1 pieces; wherever it occurs with
at most k edits, one piece occurs unchanged. One automaton finds all pieces in
one pass, and only the places around them are compared with bounded errors.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.llm.decontamination import character_spans, normalized_words

#: Phrases that name a licence by themselves; they count only word by word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices of common licences, found with up to one edit per ``CHARACTERS_PER_EDIT``.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "released under the bsd license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
]
CHARACTERS_PER_EDIT = 10

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("phrase_words", T.ArrayType(T.LongType())),
    T.StructField("phrase_labels", T.ArrayType(T.StringType())),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("edits", T.LongType()),
    ]))),
])


def pieces(notice: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 parts of about equal length, with their offsets."""
    cuts = np.linspace(0, len(notice), edits + 2).astype(int)
    return [(int(a), notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Searches normalised text: lower-case words with one space around each."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], characters_per_edit: int):
        self.notices = []
        seeds: dict[str, list[tuple]] = {}
        for phrase, label in phrases.items():
            seeds.setdefault(f" {phrase} ", []).append((None, 0, label))
        for n, (label, words) in enumerate(notices):
            text, edits = f" {words} ", len(words) // characters_per_edit
            self.notices.append((label, text, edits, regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={edits}}}")))
            for offset, piece in pieces(text, edits):
                seeds.setdefault(piece, []).append((n, offset, label))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def search(self, text: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, str]]]:
        """Exact phrases as (place, label) and notices as (edits, start, end, label), without overlaps."""
        phrases, places = [], {}
        for last, (length, uses) in self.automaton.iter(text):
            for notice, offset, label in uses:
                if notice is None:
                    phrases.append((last - length + 1, label))
                else:
                    places.setdefault(notice, set()).add(last - length + 1 - offset)
        found = []
        for notice, starts in places.items():
            label, wanted, edits, pattern = self.notices[notice]
            for start in starts:
                if start >= 0 and text.startswith(wanted, start):
                    found.append((0, start, start + len(wanted), label))
                    continue
                match = pattern.search(text, max(start - edits, 0), start + len(wanted) + edits)
                if match:
                    found.append((sum(match.fuzzy_counts), match.start(), match.end(), label))
        return phrases, without_overlaps(found)


def without_overlaps(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Of matches that share a word, the one with the fewest edits stays, then the longest."""
    kept, group, reach = [], [], 0
    for match in [*sorted(set(found), key=lambda m: m[1]), None]:
        if group and (match is None or match[1] >= reach - 1):
            chosen: list[tuple[int, int, int, str]] = []
            for m in sorted(group, key=lambda m: (m[0], m[1] - m[2], m[1], m[3])):
                if all(m[1] >= c[2] - 1 or m[2] - 1 <= c[1] for c in chosen):
                    chosen.append(m)
            kept += sorted(chosen, key=lambda m: m[1])
            group, reach = [], 0
        if match:
            group.append(match)
            reach = max(reach, match[2])
    return kept


@cache
def finder() -> NoticeFinder:
    return NoticeFinder(PHRASES, NOTICES, CHARACTERS_PER_EDIT)


def scan(text: str | None) -> tuple:
    """What is found in a text, in the order of ``FOUND``."""
    words = normalized_words(text) if text else []
    if not words:
        return 0, [], [], [], 0.0, []
    phrases, notices = finder().search(" " + b" ".join(words).decode("latin-1") + " ")
    if not phrases and not notices:
        return len(words), [], [], [], 0.0, []
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    at = np.searchsorted(starts, [place for place, _ in phrases]).tolist()
    runs = [[int(np.searchsorted(starts, start + 1, "right")) - 1, int(np.searchsorted(starts, end - 1))]
            for _, start, end, _ in notices]
    spans = [character_spans(text, [run])[0] for run in runs]
    labels = {label for _, label in phrases}
    sure = [1.0 - edits / (end - start) for edits, start, end, _ in notices]
    return (
        len(words), sorted(at), sorted(labels), sorted(labels | {n[3] for n in notices}),
        max([1.0 if phrases else 0.0, *sure]),
        [{"label": n[3], "start": a, "end": b, "edits": n[0]} for n, (a, b) in zip(notices, spans)],
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add what licences each document names or is put under.

    New columns: n_words; phrase_words (word numbers, from 0, at which a phrase
    of ``PHRASES`` begins) and phrase_labels; labels (those and the notices'
    own); score (1 for an exact find, less for edits, 0 for none); notices
    (label, start and end in characters of the text, edits). Columns of these
    names are replaced. Every row is judged by itself, so repeated rows repeat
    their result; null and empty texts have no words and no labels.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = [scan(text.as_py()) for text in texts]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64(),
                 pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                     ("edits", pa.int64())]))]
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], FOUND.fieldNames())

    kept = [F.col(c) for c in docs.columns if c not in FOUND.fieldNames()]
    result = F.struct(found("text").alias("found"), F.struct(*kept).alias("row"))
    return docs.select(result.alias("both")).select("both.row.*", "both.found.*")
