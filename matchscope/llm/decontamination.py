"""Find passages of benchmark items in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.llm.storage import Workspace

WINDOW_WORDS = 10
#: Benchmark text that one automaton holds, which takes about 500 MB in each Python worker
#: (a node per byte of every window); a larger benchmark is scanned for in parts.
AUTOMATON_BYTES = 1 << 20
#: ASCII digits, lower-case letters and all bytes of non-ASCII characters make words.
WORD_BYTES = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
])
_HIT_TYPES = (
    pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.list_(pa.int64())),
    pa.list_(pa.list_(pa.int64())),
)


def normalized_words(text: str) -> list[bytes]:
    """Words of a text, with A-Z in lower case."""
    return text.encode().lower().translate(WORD_BYTES).split()


def build_automaton(items: list[tuple[str | None, str]], window: int) -> ahocorasick.Automaton:
    """One automaton over every run of ``window`` words of the items, with the items of each.

    Both patterns and scanned texts hold one byte per character and one space
    around each word, so a match always begins and ends at a word.
    """
    patterns: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normalized_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            _, ids = patterns.setdefault(b" " + b" ".join(run) + b" ", (len(run), set()))
            if item_id is not None:
                ids.add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern.decode("latin-1"), value)
    if patterns:
        automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None, before: dict | None = None) -> tuple:
    """What one pass over a text finds, in the order of ``HITS``.

    ``words`` are the hit words as [first, end) word numbers and ``spans`` the
    same in characters of the original text. ``before`` holds what an earlier
    part of the benchmark hit in this text.
    """
    words = normalized_words(text) if text else []
    if not words:
        return 0, 0, [], [], []
    joined = " " + b" ".join(words).decode("latin-1") + " "
    found = list(automaton.iter(joined)) if len(automaton) else []
    if not found:
        return tuple(before.values()) if before else (len(words), 0, [], [], [])
    # A match ends on the space behind its last word, whose rank is that word's number.
    ends = np.cumsum([len(w) + 1 for w in words])
    edge = np.zeros(len(words) + 1, np.int64)
    items = set(before["items"]) if before else set()
    for first, end in before["words"] if before else ():
        edge[first] += 1
        edge[end] -= 1
    for at, (length, ids) in found:
        end = int(np.searchsorted(ends, at)) + 1
        edge[end - length] += 1
        edge[end] -= 1
        items |= ids
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    runs = turns.reshape(-1, 2).tolist()
    return len(words), int(hit.sum()), sorted(items), runs, character_spans(text, runs)


def character_spans(text: str, runs: list[list[int]]) -> list[list[int]]:
    """Character [start, end) in ``text`` of ascending, disjoint runs of its words."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    spans, byte, char = [], 0, 0
    for first, end in runs:
        span = []
        for edge in (places[first][0], places[end - 1][1]):
            char += len(raw[byte:edge].decode())
            byte = edge
            span.append(char)
        spans.append(span)
    return spans


def benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """Item ids and texts, in parts of at most ``AUTOMATON_BYTES`` (or one longer item)."""
    part: list[tuple[str | None, str]] = []
    size = 0
    for item_id, text in (
        benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
        .toLocalIterator()
    ):
        if part and size + len(text) > AUTOMATON_BYTES:
            yield part
            part, size = [], 0
        part.append((item_id, text))
        size += len(text)
    yield part


def scan_documents(docs: DataFrame, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    """Add ``_hits``, or extend it by what these items hit."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def found(texts: pa.Array, before: pa.Array | None, automaton) -> pa.Array:
        known = before.to_pylist() if before is not None else [None] * len(texts)
        rows = [scan(automaton, text.as_py(), k) for text, k in zip(texts, known)]
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(_HIT_TYPES)]
        return pa.StructArray.from_arrays(columns, HITS.fieldNames())

    @F.arrow_udf(HITS)
    def first_part(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(sent.value, window)
        for batch in texts:
            yield found(batch, None, automaton)

    @F.arrow_udf(HITS)
    def next_part(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = build_automaton(sent.value, window)
        for texts, before in columns:
            yield found(texts, before, automaton)

    known = "_hits" in docs.columns
    return docs.withColumn("_hits", next_part("text", "_hits") if known else first_part("text"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
) -> DataFrame:
    """Mark document words that lie in a run of ``window`` words of a benchmark item.

    ``benchmark`` has item_id and text; an item with fewer words is searched
    for as a whole, one without words never matches. Adds to ``docs``:
    n_words, n_hit, benchmark_items (ids as strings, sorted), hit_spans
    ([start, end) in characters of the text) and contaminated; columns of
    these names are replaced. Every row is judged by itself; null and empty
    texts have no words. An item without an id still hits words but is not
    listed. A benchmark beyond ``AUTOMATON_BYTES`` is scanned for in parts,
    so that an executor never holds more than one part's automaton.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    out = docs.drop("_hits")
    for n, items in enumerate(benchmark_parts(benchmark)):
        out = scan_documents(work.keep(out, f"part-{n}") if n else out, items, window)
    return out.withColumns({
        "n_words": F.col("_hits.n_words"),
        "n_hit": F.col("_hits.n_hit"),
        "benchmark_items": F.col("_hits.items"),
        "hit_spans": F.col("_hits.spans"),
        "contaminated": F.col("_hits.n_hit") > 0,
    }).drop("_hits")
