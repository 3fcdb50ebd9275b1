"""Score texts with a language model learnt from the same corpus.

The probability of a word mixes what the corpus counts say, how often the text
has used the word before, and the product over its subword ids, each of which
mixes counts of id pairs with a causal attention model over the context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope.llm import attention_lm as lm
from matchscope.llm.storage import Workspace
from matchscope.llm.tokens import broadcast_ranks, encoding, token_ids
from matchscope.llm.words import spaced_words

IDS = 50_257
END_ID = IDS - 1
END_WORD = np.int64(1)
#: Pairs of ids whose counts every worker holds, at most; counts of the others are joined.
COMMON_PAIRS = 1 << 20
#: Words whose counts every worker holds; counts of the others are joined.
COMMON_WORDS = 1 << 17
_AT_ONCE = 1 << 22
#: Texts scored together, and weights sent in one row.
_TEXTS, _WEIGHTS = 256, 1 << 16
TINY = float(np.finfo(float).tiny)
#: Ids that one row of training examples scores at most.
EXAMPLE_IDS = 64 * lm.STRIDE
#: Shares of the corpus's word counts, of id pairs beside attention, and of the text's own earlier words.
WORD_SHARE, PAIR_SHARE, RECENT_SHARE = 0.5, 0.7, 0.7
WORDS, IDS_SEEN, STARTS_AFTER, PAIRS, EXAMPLE = range(5)


def words_and_ids(encoder: tiktoken.Encoding, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, subword ids and where each word starts among these; both end with an end mark."""
    plain = (text or "").encode().lower().split()
    ids = token_ids(encoder, "".join(" " + word.decode() for word in plain), special=False)
    start = np.flatnonzero(starts_word(encoder)[ids])
    if len(start) != len(plain):  # rare white space beyond ASCII can join words
        parts = [token_ids(encoder, " " + word.decode(), special=False) for word in plain]
        ids = np.concatenate(parts)
        start = np.cumsum([0, *(len(part) for part in parts[:-1])])
    words = np.append(spaced_words(text).view(np.int64), END_WORD)
    return words, np.append(ids, END_ID).astype(np.int64), np.append(start, len(ids))


_starts: dict[int, np.ndarray] = {}


def starts_word(encoder: tiktoken.Encoding) -> np.ndarray:
    """Which ids begin with a space."""
    if id(encoder) not in _starts:
        _starts[id(encoder)] = np.array([encoder.decode_single_token_bytes(i)[:1] == b" " for i in range(END_ID)] + [True])
    return _starts[id(encoder)]


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """A number for each id with the one before it; an end mark stands before a text."""
    return np.append(END_ID, ids[:-1]) << 16 | ids


def examples_of(ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """A text's ids in rows of bounded size, each after the number of windows that are context only."""
    for at in range(0, len(ids), EXAMPLE_IDS):
        yield int(at > 0), ids[max(0, at - lm.STRIDE) : at + EXAMPLE_IDS].astype("<u2").tobytes()


def count_corpus(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Counts of words, ids and id pairs by task, and the ids of every text as training examples."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        words, pairs, examples, size = [], [], [], 0
        starts = starts_word(encoder)
        seen, before_start = np.zeros(IDS, np.int64), np.zeros(IDS, np.int64)

        def rows(kind: int, keys: np.ndarray, times: np.ndarray, ids: list | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(times),
                 pa.array(ids or [None] * len(keys), pa.binary())],
                ["kind", "key", "times", "ids"],
            )

        def flushed() -> Iterator[pa.RecordBatch]:
            if words:
                yield rows(WORDS, *np.unique(np.concatenate(words), return_counts=True))
                yield rows(PAIRS, *np.unique(np.concatenate(pairs), return_counts=True))
                context, ids = zip(*examples)
                yield rows(EXAMPLE, np.array(context, np.int64), np.ones(len(ids), np.int64), list(ids))

        for batch in batches:
            for text in batch.column(0):
                found, ids, _ = words_and_ids(encoder, text.as_py())
                words.append(found)
                pairs.append(pair_keys(ids))
                np.add.at(seen, ids, 1)
                np.add.at(before_start, pairs[-1][starts[ids]] >> 16, 1)
                examples.extend(examples_of(ids))
                size += len(ids)
                if size > _AT_ONCE:
                    yield from flushed()
                    words, pairs, examples, size = [], [], [], 0
        yield from flushed()
        for kind, times in (IDS_SEEN, seen), (STARTS_AFTER, before_start):
            yield rows(kind, np.flatnonzero(times), times[times > 0])

    return docs.select("text").mapInArrow(counts, "kind int, key long, times long, ids binary")


def summed(counted: DataFrame, kind: int) -> np.ndarray:
    """Total counts of a kind that has a number for each id."""
    rows = counted.where(F.col("kind") == kind).groupBy("key").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(IDS)
    out[rows["key"].to_numpy()] = rows["times"].to_numpy()
    return out


def common_pairs(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """The most frequent pairs in order, their counts, and whether these are all pairs."""
    sizes = pairs.groupBy("times").count().orderBy(F.desc("times")).toArrow()
    fits = np.cumsum(sizes["count"].to_numpy()) <= COMMON_PAIRS
    least = int(sizes["times"].to_numpy()[fits].min()) if fits.any() else np.iinfo(np.int64).max
    rows = pairs.where(F.col("times") >= least).toArrow().sort_by("pair")
    return rows["pair"].to_numpy(), rows["times"].to_numpy().astype(np.float64), bool(fits.all())


def train_attention(counted: DataFrame, vocabulary: lm.Vocabulary, rounds: int = 2) -> dict[str, np.ndarray]:
    """Train on every window of every text: tasks train on their own, then their weights are averaged."""
    weights = lm.initial_weights(vocabulary)
    schema = "part int, weights binary, n long"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, int]] = {}
        for batch in batches:
            for part, values, n in zip(*batch.columns):
                total, times = sums.get(part.as_py(), (0, 0))
                sums[part.as_py()] = total + np.frombuffer(values.as_py(), "<f4") * float(n.as_py()), times + n.as_py()
        rows = [(part, (total / n).astype("<f4").tobytes(), n) for part, (total, n) in sums.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int64()))],
                ["part", "weights", "n"],
            )

    for step in range(rounds):
        sent = counted.sparkSession.sparkContext.broadcast((weights, vocabulary))

        def learn(batches: Iterator[pa.RecordBatch], step=step, sent=sent) -> Iterator[pa.RecordBatch]:
            (now, vocabulary), n = sent.value, 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = np.concatenate([
                    vocabulary.windows(np.frombuffer(ids, "<u2"))[context:]
                    for context, ids in zip(*(column.to_pylist() for column in batch.columns))
                ])
                now = lm.train(now, vocabulary, x, 0.1 / 4**step, seed=step)
                n += len(x)
            if n:
                flat = np.concatenate([v.ravel() for v in now.values()]).astype("<f4")
                parts = [flat[at : at + _WEIGHTS].tobytes() for at in range(0, len(flat), _WEIGHTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array([n] * len(parts))],
                    ["part", "weights", "n"],
                )

        rows = (
            counted.where(F.col("kind") == EXAMPLE).select("key", "ids").mapInArrow(learn, schema)
            .repartition("part").mapInArrow(add, schema).toArrow().sort_by("part")
        )
        flat, at = np.frombuffer(b"".join(rows["weights"].to_pylist()), "<f4"), 0
        for k, v in weights.items() if len(flat) else ():
            weights[k] = flat[at : at + v.size].reshape(v.shape)
            at += v.size
    return weights


def recent_share(words: np.ndarray) -> np.ndarray:
    """Share of each word among the words before it in its text."""
    order = np.argsort(words, kind="stable")
    new = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.arange(len(words))
    before = np.empty(len(words))
    before[order] = rank - np.maximum.accumulate(np.where(new, rank, 0))
    return before / np.maximum(rank, 1)


class SubwordModel:
    """Probability of each word of a text from its subword ids."""

    def __init__(
        self, ids_seen: np.ndarray, starts_after: np.ndarray, kinds: np.ndarray,
        common: tuple[np.ndarray, np.ndarray, bool], attention: lm.AttentionModel, starts: np.ndarray,
    ):
        self.share = (ids_seen + 1) / (ids_seen + 1).sum()
        self.kinds = np.maximum(kinds, 1)
        self.total = ids_seen + self.kinds
        self.next_starts = (starts_after + self.kinds * self.share[starts].sum()) / self.total
        self.pairs, self.times, self.complete = common
        self.attention = attention

    def in_context(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text what attention says: the probability of each id, and that a word starts there."""
        windows = [self.attention.vocabulary.windows(ids) for ids in texts]
        seen, starts = self.attention.probabilities(np.concatenate(windows))
        at = 0
        for ids, x in zip(texts, windows):
            yield seen[at : at + len(ids)], starts[at : at + len(ids)]
            at += len(x) * lm.STRIDE

    def log10_words(
        self, ids: np.ndarray, start: np.ndarray, seen: np.ndarray, starts: np.ndarray,
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Of each word given all before it: its ids, and that the next one starts a word.

        Ids whose pair is not among the common ones are left out of the sums.
        Their words, pairs, probabilities if the pair never occurred, and what
        each occurrence adds to these come second.
        """
        keys = pair_keys(ids)
        before = keys >> 16
        at = np.minimum(np.searchsorted(self.pairs, keys), max(len(self.pairs) - 1, 0))
        held = self.pairs[at] == keys if len(self.pairs) else np.zeros(len(keys), bool)
        adds = PAIR_SHARE / self.total[before]
        each = adds * self.kinds[before] * self.share[ids] + (1 - PAIR_SHARE) * seen.astype(float)
        each[held] += adds[held] * self.times[at[held]]
        new = np.log10(PAIR_SHARE * self.next_starts[before] + (1 - PAIR_SHARE) * starts)
        open_ids = np.flatnonzero(~held)[: 0 if self.complete else None]
        left = np.searchsorted(start, open_ids, "right") - 1, keys[open_ids], each[open_ids], adds[open_ids]
        each[open_ids] = 1
        return np.add.reduceat(np.log10(each), start) - new[start] + np.append(new[start[1:]], 0.0), left


def nested(rows: list[tuple[np.ndarray, ...]], fields: dict[str, pa.DataType]) -> pa.ListArray:
    """A list of structs for each row, from one array for each field."""
    columns = [pa.array(np.concatenate(column), kind) for column, kind in zip(zip(*rows), fields.values())]
    ends = np.cumsum([0, *(len(row[0]) for row in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(fields)))


RARE = {"word": pa.int64(), "subword": pa.float32()}
OPEN = {
    "at": pa.int32(), "pair": pa.int64(), "never": pa.float32(), "adds": pa.float32(), "is_common": pa.bool_(),
    "word": pa.int64(), "recent": pa.float32(), "others": pa.float32(),
}


def score_documents(docs: DataFrame, held_out: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows that are not ``held_out``.

    Texts are lower-cased (A-Z) words between ASCII white space and an end
    mark, which counts as a token; null is empty. Returns doc_id, held_out,
    n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (add-one word frequencies) and score (the model), a row for
    each input row. Without training texts nothing is known and scores are
    those of an untrained model.
    """
    work = Workspace(docs.sparkSession, "lm-scoring")
    context = docs.sparkSession.sparkContext
    ranks = broadcast_ranks(docs.sparkSession, tokenizer_dir)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    learnt = docs.where(~F.col("held_out"))
    counted = work.keep(count_corpus(learnt, ranks), "counted")
    pairs = work.keep(
        counted.where(F.col("kind") == PAIRS).groupBy(F.col("key").alias("pair")).agg(F.sum("times").alias("times")),
        "pairs",
    )
    words = work.keep(
        counted.where(F.col("kind") == WORDS).groupBy(F.col("key").alias("word")).agg(F.sum("times").alias("times")),
        "words",
    )
    n, v = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    size = n + v + 1
    common = words.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    common_words, common_times = common["word"].to_numpy(), common["times"].to_numpy()
    starts = starts_word(encoding(ranks))
    seen = summed(counted, IDS_SEEN)
    followers = pairs.groupBy(F.shiftright("pair", 16).alias("id")).count().toArrow()
    kinds = np.zeros(IDS)
    kinds[followers["id"].to_numpy()] = followers["count"].to_numpy()
    vocabulary = lm.Vocabulary.from_counts(seen, starts)
    model = context.broadcast(SubwordModel(
        seen, summed(counted, STARTS_AFTER), kinds, common_pairs(pairs),
        lm.AttentionModel(train_attention(counted, vocabulary), vocabulary), starts,
    ))
    known = context.broadcast((common_words, common_times))

    def mixed(times, subword):
        return WORD_SHARE * (times + 1) / size + (1 - WORD_SHARE) * subword

    def trust(at):
        return at / (at + 30.0) * RECENT_SHARE

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = encoding(ranks), TaskContext.get().partitionId() << 40
        common_words, common_times = known.value
        for batch in (b.slice(at, _TEXTS) for b in batches for at in range(0, b.num_rows, _TEXTS)):
            out = [[] for _ in range(7)]
            texts = [words_and_ids(encoder, text.as_py()) for text in batch.column(1)]
            in_context = model.value.in_context([ids for _, ids, _ in texts])
            for (words, ids, start), context in zip(texts, in_context):
                sure, (owner, pair, never, adds) = model.value.log10_words(ids, start, *context)
                trusted = trust(np.arange(len(words)))
                recent = trusted * recent_share(words)
                subword = np.log10(recent + (1 - trusted) * 10.0**sure + TINY)
                at = np.minimum(np.searchsorted(common_words, words), max(len(common_words) - 1, 0))
                common = common_words[at] == words if len(common_words) else np.zeros(len(words), bool)
                done = np.ones(len(words), bool)
                done[owner] = False
                times = np.zeros(len(words), np.int64)
                times[common] = common_times[at[common]]
                now, rare = common & done, ~common & done
                first = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
                values = (
                    row, len(words), int(common.sum()), float(np.log10(times[common] + 1.0).sum()),
                    float(np.log10(mixed(times[now], 10.0 ** subword[now])).sum()), (words[rare], subword[rare]),
                    (owner, pair, never, adds, common[owner], np.where(common, times, words)[owner], recent[owner],
                     np.where(first, sure[owner], 0)),
                )
                for column, value in zip(out, values):
                    column.append(value)
                row += 1
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *(pa.array(c, k) for c, k in zip(out, kinds)),
                 nested(out[5], RARE), nested(out[6], OPEN)],
                ["doc_id", "held_out", "row", "n_tokens", "n_known", "counts", "score", "rare", "open"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Written once, so that a row's number stays the same whatever task is lost.
    scored = work.keep(docs.mapInArrow(score, (
        f"doc_id {id_type}, held_out boolean, row long, n_tokens long, n_known long, counts double, "
        "score double, rare array<struct<word: long, subword: float>>, open array<struct<at: int, pair: long, "
        "never: float, adds: float, is_common: boolean, word: long, recent: float, others: float>>"
    )), "scored")
    chance = F.col("never").cast("double") + F.col("adds") * F.coalesce("times", F.lit(0))
    closed = (
        scored.select("row", F.inline("open")).join(pairs, "pair", "left").groupBy("row", "at", "is_common", "word")
        .agg(F.max("recent").cast("double").alias("recent"), F.sum(F.log10(chance) + F.col("others")).alias("sure"))
        .select("row", "is_common", "word", F.log10(
            F.col("recent") + (1 - trust(F.col("at"))) * F.pow(F.lit(10.0), "sure") + TINY
        ).alias("subword"))
    )
    subword = F.pow(F.lit(10.0), F.col("subword").cast("double"))
    rare = scored.select("row", F.inline("rare")).unionByName(
        closed.where("NOT is_common").select("row", "word", F.col("subword").cast("float"))
    )
    looked_up = rare.join(words, "word", "left").select(
        "row", F.col("times").isNotNull().cast("long").alias("known"),
        F.log10(F.coalesce("times", F.lit(0)) + 1.0).alias("counts"),
        F.when(F.col("times").isNotNull(), F.log10(mixed(F.col("times"), subword)))
        .otherwise(float(np.log10(1 - WORD_SHARE)) + F.col("subword")).alias("score"),
    )
    held = closed.where("is_common").select(
        "row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("counts"),
        F.log10(mixed(F.col("word"), subword)).alias("score"),
    )
    rest = looked_up.unionByName(held).groupBy("row").agg(
        *(F.sum(c).alias(f"more_{c}") for c in ("known", "counts", "score"))
    )
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "counts", "score")}
    return scored.drop("rare", "open").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more["known"]).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts") + more["counts"] - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("score") + more["score"]).alias("score"),
    )
