"""Mine hard negatives: rows of another label that score close below a positive.

Scores are integer inner products, computed exactly with float32 matrix products:
both sides are taken modulo a few small primes, the products of the remainders
stay below 2**24, and the Chinese remainder theorem gives back the signed score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchscope.llm.storage import Workspace

#: Vectors are multiplied in parts of so many dimensions, for which float32 sums stay exact.
PART = 256
#: Anchors scored in one pass over all rows; with their windows they take a few hundred bytes each.
ANCHORS_PER_PASS = 1 << 15
#: Scores that a task holds at a time.
TILE = 1 << 21
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def primes_for(bound: int, dimensions: int) -> list[int]:
    """Primes whose product exceeds four times ``bound``, each small enough for exact float32 sums."""
    largest = 2 * isqrt((1 << 24) // max(1, min(dimensions, PART))) + 1
    found, product, p = [], 1, largest
    while product <= 4 * bound:
        p -= 1
        if p < 3:
            raise ValueError("scores are too large")
        if p % 2 and all(p % q for q in range(3, isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
    return found


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders of small whole numbers between -p/2 and p/2."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class ResidueProduct:
    """Exact inner products of whole-number vectors with fixed anchors."""

    def __init__(self, anchors: np.ndarray, primes: list[int]):
        self.primes = primes
        self.anchors = [self._remainders(anchors, p) for p in primes]

    @staticmethod
    def _remainders(x: np.ndarray, p: int) -> np.ndarray:
        return ((x + p // 2) % p - p // 2).astype(np.float32)

    def __call__(self, rows: np.ndarray, of: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Scores of the chosen anchors (down) with ``rows`` (across)."""
        digits: list[np.ndarray] = []
        for p, anchors in zip(self.primes, self.anchors):
            a, b = anchors[of], self._remainders(rows, p)
            digit = np.zeros((len(a), len(b)), np.float32)
            for at in range(0, b.shape[1], PART):
                digit = centred(digit + centred(a[:, at : at + PART] @ b[:, at : at + PART].T, p), p)
            for q, lower in zip(self.primes, digits):
                inverse = (pow(q, -1, p) + p // 2) % p - p // 2
                digit = centred(centred(digit - lower, p) * np.float32(inverse), p)
            digits.append(digit)
        score = digits[-1].astype(np.int64)
        for p, digit in zip(self.primes[-2::-1], digits[-2::-1]):
            score *= p
            score += digit.astype(np.int64)
        return score


def whole_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(256.0 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    if (sizes == dimensions).all():
        return flat.reshape(len(sizes), dimensions)
    out = np.zeros((len(sizes), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out


class Best:
    """The ``size`` best (score, smallest id) of each of many lists, fed in batches."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.score = np.full((lists, size), np.iinfo(np.int64).min)
        self.id = np.full((lists, size), np.iinfo(np.int64).max)

    def worst(self) -> np.ndarray:
        """Scores below this can't enter a list."""
        return self.score[:, -1]

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(at):
            return
        lists = np.unique(at)
        at = np.concatenate([at, np.repeat(lists, self.size)])
        score = np.concatenate([score, self.score[lists].ravel()])
        ids = np.concatenate([ids, self.id[lists].ravel()])
        order = np.lexsort((ids, ~score, at))
        at, score, ids = at[order], score[order], ids[order]
        first = np.searchsorted(at, lists)
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        top = place < self.size
        self.score[at[top], place[top]] = score[top]
        self.id[at[top], place[top]] = ids[top]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, id and score of everything kept."""
        at, place = np.nonzero(self.id != np.iinfo(np.int64).max)
        return at, self.id[at, place], self.score[at, place]


def usable_vectors(df: DataFrame) -> DataFrame:
    """vec_id, label and embedding of the rows that can take part."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select("vec_id", "label", "embedding").where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~broken)


def _best_rows(scored: DataFrame, by: list[str], other: str, score: str, size: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """The best negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``df`` has vec_id (long), label and embedding; other columns are not read.
    A component x counts as floor(256 x). An anchor's positives are the best
    scoring other rows of its label; a negative has another label and between
    ``low`` and ``high`` percent of the positive's score. Ties go to the
    smaller vec_id. Rows without an id, a label or finite components take no
    part, nor do those with components so large that scores could pass 62
    bits. Vectors of different length are compared as if the shorter ended in
    zeros. Anchors of equal vec_id are one anchor (any of them); repeated
    other rows count each.

    Anchors are taken in blocks of bounded size, and every block is compared
    with all rows in tasks that keep only its best rows.
    """
    spark = df.sparkSession
    work = Workspace(spark, "hard-negatives")
    shape = usable_vectors(df).agg(F.max(F.size("embedding"))).first()
    dimensions = max(1, shape[0] or 1)
    largest = isqrt((1 << 60) // dimensions)
    rows = usable_vectors(df).where(~F.exists("embedding", lambda x: F.abs(x.cast("double")) * 256 >= largest))
    top = rows.agg(F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda m, x: F.greatest(m, F.abs(x.cast("double")))))).first()[0] or 0.0
    primes = primes_for(dimensions * (int(256 * top) + 1) ** 2, dimensions)
    anchors = work.keep(rows.where(is_anchor).dropDuplicates(["vec_id"]), "anchors")
    blocks = -(-anchors.count() // ANCHORS_PER_PASS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    found = spark.createDataFrame([], RESULT)
    for n in range(blocks):
        mined = _mine_block(rows, anchors.where(block == n), dimensions, primes, positives, negatives, low, high)
        found = found.union(work.keep(mined, f"block-{n}"))
    return found


def _mine_block(
    rows: DataFrame, anchors: DataFrame, dimensions: int, primes: list[int], positives: int, negatives: int,
    low: int, high: int,
) -> DataFrame:
    spark = rows.sparkSession
    known = anchors.toArrow().combine_chunks()
    ids, labels = known["vec_id"].to_numpy(), known["label"].to_numpy()
    sent = spark.sparkContext.broadcast(
        (ids, labels, whole_vectors(pa.concat_arrays(known["embedding"].chunks), dimensions)))

    def tiles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, TILE // max(1, n))):
                part = batch.slice(at, max(1, TILE // max(1, n)))
                yield (part["vec_id"].to_numpy(), part["label"].to_numpy(),
                       whole_vectors(part["embedding"], dimensions))

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        product, best = ResidueProduct(vectors, primes), Best(len(ids), positives)
        for row_ids, row_labels, x in tiles(batches, len(ids)):
            for label in np.unique(row_labels):
                of, here = np.flatnonzero(labels == label), np.flatnonzero(row_labels == label)
                score = product(x[here], of)
                a, b = np.nonzero(score >= best.worst()[of][:, None])
                other = ids[of[a]] != row_ids[here[b]]
                a, b = a[other], b[other]
                best.add(of[a], score[a, b], row_ids[here[b]])
        at, other, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(other), pa.array(score)],
                                         ["anchor_id", "positive_id", "positive_score"])

    scored = rows.mapInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = _best_rows(scored, ["anchor_id"], "positive_id", "positive_score", positives).toPandas()
    place = {int(i): n for n, i in enumerate(ids)}
    of_anchor = np.array([place[i] for i in chosen["anchor_id"]], np.int64)
    value = chosen["positive_score"].to_numpy(np.int64)
    # Each anchor's windows, by the rank of the positive; an empty window where there is none.
    least = np.full((positives, len(ids)), 1, np.int64)
    most = np.zeros((positives, len(ids)), np.int64)
    partner = np.full((positives, len(ids)), -1, np.int64)
    slot = chosen["rank"].to_numpy(np.int64) - 1
    least[slot, of_anchor], most[slot, of_anchor] = -(-low * value // 100), high * value // 100
    partner[slot, of_anchor] = np.arange(len(chosen))
    windows = spark.sparkContext.broadcast(
        (least, most, partner, chosen["positive_id"].to_numpy(np.int64), value))

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = sent.value
        least, most, partner, positive, value = windows.value
        product, best = ResidueProduct(vectors, primes), [Best(len(ids), negatives) for _ in least]
        for row_ids, row_labels, x in tiles(batches, len(ids)):
            score = product(x)
            differs = labels[:, None] != row_labels
            for k, kept in enumerate(best):
                a, b = np.nonzero((score >= np.maximum(least[k], kept.worst())[:, None])
                                  & (score <= most[k][:, None]) & differs)
                kept.add(a, score[a, b], row_ids[b])
        for k, kept in enumerate(best):
            at, other, score = kept.rows()
            pair = partner[k, at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (pair, ids[at], positive[pair], other, value[pair], score)],
                ["pair", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    mined = rows.mapInArrow(other_labels, "pair long, anchor_id long, positive_id long, negative_id long, "
                                          "positive_score long, negative_score long")
    best = _best_rows(mined, ["pair"], "negative_id", "negative_score", negatives)
    return best.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                       "positive_score", "negative_score")
