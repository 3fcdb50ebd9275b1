"""Mine phrases whose words occur together more often than their parts do.

Texts are read as walks through a graph whose nodes are runs of three words and
whose edges are runs of four. Only edges are counted: every word begins one run
of up to four words, shorter where a piece of text ends or rare neighbours follow.
How often a shorter run occurs is what flows out of its node, plus the runs that
ended there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.llm.bit_table import BITS, bit_table
from matchscope.llm.storage import Workspace
from matchscope.llm.words import WordHasher, mix

LONGEST = 4
WORDS = [f"w{i}" for i in range(LONGEST)]
#: Characters that end a piece of text, and those that only separate words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
#: Bytes of text that a task turns into runs at a time.
BLOCK = 1 << 20
hashed_words = WordHasher(PIECE_ENDS + GAPS)
_ends_piece = np.zeros(256, bool)
_ends_piece[list(PIECE_ENDS)] = True
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, word, n for words frequent enough to be in a phrase; all others of a language share a null word."""
    words = F.explode(F.split(F.translate("text", _UPPER, _LOWER), r"[ \t.,;:!?\n\x0B\f\r]+"))
    counts = docs.select("lang", words.alias("word")).where("word != ''").groupBy("lang", "word").count()
    named = F.when(F.col("count") >= least, F.col("word")).alias("word")
    return counts.groupBy("lang", named).agg(F.sum("count").alias("n"))


@F.arrow_udf(T.LongType())
def word_key(word: pa.Array, salt: pa.Array) -> pa.Array:
    """The number that stands for a word of one language in runs."""
    plain = hashed_words("\n".join(word.to_pylist()))
    return pa.array(mix(plain ^ salt.to_numpy().view(np.uint64)).view(np.int64))


def language_salt() -> Column:
    return F.xxhash64("lang")


def ahead(x: np.ndarray, k: int) -> np.ndarray:
    """The value k places further on; zeros at the end."""
    out = np.zeros_like(x)
    out[: max(0, len(x) - k)] = x[k:]
    return out


def word_keys(texts: list[bytes], salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and whether the next word is in the same piece of text."""
    joined = b"\n".join(texts)
    raw = np.frombuffer(joined, np.uint8)
    key = hashed_words.of_bytes(joined)
    if not len(key):
        return key, np.empty(0, bool)
    inside = np.take(hashed_words.in_word, raw)
    start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    piece = np.cumsum(np.take(_ends_piece, raw), dtype=np.int32)[start]
    return mix(key ^ salts[text]), np.append(piece[1:] == piece[:-1], False)


def pairs(key: np.ndarray, together: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word and its next, and whether both are likely frequent and in one piece."""
    known = words[key & np.uint64(BITS - 1)]
    return mix(key) + ahead(key, 1), known & ahead(known, 1) & together


def count_by_block(docs: DataFrame, count, names: list[str]) -> DataFrame:
    """Sum what ``count(keys, together)`` finds in every block of texts: columns ``names`` and n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, salts, size = [], [], 0

        def found() -> pa.RecordBatch:
            columns, times = count(*word_keys(texts, np.array(salts, np.int64).view(np.uint64)))
            return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(times)],
                                              [*names, "n"])

        for batch in batches:
            for text, salt in zip(batch["text"], batch["salt"].to_pylist()):
                texts.append(text.as_buffer().to_pybytes())
                salts.append(salt)
                size += len(texts[-1])
                if size >= BLOCK:
                    yield found()
                    texts, salts, size = [], [], 0
        if texts:
            yield found()

    rows = docs.select("text", language_salt().alias("salt")).mapInArrow(
        counted, ", ".join(f"{name} long" for name in [*names, "n"]))
    return rows.groupBy(*names).agg(F.sum("n").alias("n"))


def frequent_pairs(docs: DataFrame, words: Broadcast, least: int) -> DataFrame:
    """Numbers of neighbouring words that occur often enough to be in a phrase.

    Half of each number is enough to count by: neighbours that share it seem
    more frequent than they are, which only leaves some runs longer. It makes
    the largest shuffle of this job smaller.
    """
    def count(key: np.ndarray, together: np.ndarray):
        name, both = pairs(key, together, words.value)
        found, times = np.unique(name[both] & np.uint64(0xFFFFFFFF), return_counts=True)
        return [found], times

    return count_by_block(docs, count, ["value"]).where(F.col("n") >= least).select("value")


def count_edges(docs: DataFrame, words: Broadcast, neighbours: Broadcast) -> DataFrame:
    """w0 to w3 and n: how often each longest run begins, over all texts.

    A run begins at every word. It ends with its piece of text and between
    neighbours too rare for any phrase, so no occurrence of a frequent run is
    cut. Missing words are 0; runs of a single word are not passed on, since
    words have been counted before.
    """
    def count(key: np.ndarray, together: np.ndarray):
        name, both = pairs(key, together, words.value)
        goes_on = both & neighbours.value[name & np.uint64(BITS - 1)]
        alive = words.value[key & np.uint64(BITS - 1)]
        begins, columns = alive & goes_on, [key]
        for k in range(1, LONGEST):
            alive = alive & ahead(goes_on, k - 1)
            columns.append(np.where(alive, ahead(key, k), np.uint64(0)))
        columns = [c[begins] for c in columns]
        name = columns[0]
        for column in columns[1:]:
            name = mix(name) + column
        _, first, times = np.unique(name, return_index=True, return_counts=True)
        return [c[first] for c in columns], times

    return count_by_block(docs, count, WORDS)


def run_counts(edges: DataFrame, least: int) -> DataFrame:
    """Counts of all runs of two to four words that occur ``least`` times, from the edges alone.

    A shorter run is a node: it occurs as often as edges flow out of it, plus
    as often as it ended a piece. Both are edges that begin with its words.
    """
    found = edges.where((F.col(WORDS[-1]) != 0) & (F.col("n") >= least)).select(
        *WORDS, "n", F.lit(LONGEST).alias("size"))
    for size in range(LONGEST - 1, 1, -1):
        flow = edges.where(F.col(WORDS[size - 1]) != 0).groupBy(*WORDS[:size]).agg(F.sum("n").alias("n"))
        missing = [F.lit(0).cast("long").alias(w) for w in WORDS[size:]]
        found = found.union(flow.where(F.col("n") >= least).select(
            *WORDS[:size], *missing, "n", F.lit(size).alias("size")))
    return found


def compact_paths(edges: DataFrame, work: Workspace) -> DataFrame:
    """Join edges that follow each other without a branch: edge words, ``head`` (first edge's number) and ``place``.

    An edge's only predecessor is found first; then every edge asks the one it
    points to how much further the path goes, which doubles the distance each
    time. Edges on a closed loop have no first edge and get none.
    """
    named = edges.select(*WORDS, F.xxhash64(*WORDS).alias("edge"), F.xxhash64(*WORDS[:3]).alias("begin"),
                         F.xxhash64(*WORDS[1:]).alias("end"))
    into = named.groupBy(F.col("end").alias("node")).agg(F.count("*").alias("n_in"), F.min("edge").alias("before"))
    out = named.groupBy(F.col("begin").alias("node")).agg(F.count("*").alias("n_out"))
    single = into.join(out, "node").where("n_in = 1 AND n_out = 1").select(F.col("node").alias("begin"), "before")
    now = work.keep(named.join(single, "begin", "left").select(
        *WORDS, "edge", F.coalesce("before", "edge").alias("head"),
        F.col("before").isNotNull().cast("long").alias("place"), F.col("before").isNull().alias("done")), "path-0")
    left, n = None, 0
    while (waiting := now.where("NOT done").count()) and waiting != left:
        ahead = now.select(F.col("edge").alias("head"), F.col("head").alias("to"), F.col("place").alias("more"),
                           F.col("done").alias("ends"))
        moved = now.where("NOT done").join(ahead, "head").select(
            *WORDS, "edge", F.col("to").alias("head"), (F.col("place") + F.col("more")).alias("place"),
            F.col("ends").alias("done"))
        now, left, n = work.keep(now.where("done").union(moved), f"path-{n + 1}"), waiting, n + 1
    return now.where("done").select(*WORDS, "head", "place")


def mine_phrases(
    docs: DataFrame, least: int = 30, best: int = 2000, inside_percent: int = 80, scale: int = 2_000_000,
) -> DataFrame:
    """The strongest phrases of two to four words per language: lang, rank, phrase, a, l, r, n, score, passage.

    ``docs`` has text and lang; a null language counts as ``und`` and other
    columns are not read. A-Z are lower-cased; pieces of text end at
    punctuation and line ends. ``a`` is how often a phrase occurs, ``l`` and
    ``r`` how often its parts do when it is cut where score =
    floor(scale * a / (l + r)) is lowest, and ``n`` the language's number of
    words. Phrases that occur fewer than ``least`` times are left out, and so
    are those inside a longer one that has at least ``inside_percent`` of their
    occurrences. ``passage`` is the first edge's number of the unbranched run
    of frequent edges that a four-word phrase lies on: phrases of one
    boilerplate passage share it (else null). Null and empty texts have no
    words; repeated rows count each time.
    """
    work = Workspace(docs.sparkSession, "phrases")
    docs = docs.where("text IS NOT NULL").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    all_words = work.keep(word_counts(docs, least), "words")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = all_words.where("word IS NOT NULL").select("lang", "word", "n", word_key("word", language_salt()).alias("key"))
    known = bit_table(words.select(F.col("key").alias("value")))
    edges = work.keep(count_edges(docs, known, bit_table(frequent_pairs(docs, known, least))), "edges")
    none = F.lit(0).cast("long")
    single = words.select(F.col("key").alias(WORDS[0]), *[none.alias(w) for w in WORDS[1:]], "n", F.lit(1).alias("size"))
    counts = work.keep(run_counts(edges, least).union(single), "counts")
    work.drop("edges")

    run = F.array(*WORDS)
    phrases = counts.where("size > 1").select(run.alias("run"), "size", F.col("n").alias("a"))
    known = counts.select(F.slice(run, 1, F.col("size")).alias("part"), F.col("n").alias("times"))
    phrases = phrases.withColumn("run", F.slice("run", 1, F.col("size")))

    # The most frequent longer phrase around each run.
    around = phrases.where("size > 2").select(F.col("a").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
            F.sequence(F.lit(1), F.col("size") - m + 1), lambda at: F.slice("run", at, m))))).alias("run"))
    around = around.groupBy("run").agg(F.max("longer").alias("longer"))
    wide = "decimal(38,0)"
    kept = phrases.join(around, "run", "left").where(
        F.col("longer").isNull()
        | (F.lit(100).cast(wide) * F.col("longer") < F.lit(inside_percent).cast(wide) * F.col("a")))

    cuts = kept.select("run", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("run", "a", "cut", F.slice("run", 1, F.col("cut")).alias("left"),
                       F.slice("run", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")
    score = F.expr(f"(CAST({int(scale)} AS {wide}) * a) div (CAST(l AS {wide}) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")
    scored = work.keep(cuts.groupBy("run", "a").agg(lowest).select("run", "a", "at.score", "at.l", "at.r"), "scored")

    # Words for their numbers, in order.
    spelled = scored.select("*", F.posexplode("run").alias("place", "key")).join(words.drop("n"), "key")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    spelled = spelled.groupBy("run", "a", "l", "r", "score").agg(F.first("lang").alias("lang"), phrase.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    paths = compact_paths(counts.where(F.col("size") == LONGEST), work).select(run.alias("run"), F.col("head").alias("passage"))
    return ranked.join(totals, "lang").join(paths, "run", "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage")
