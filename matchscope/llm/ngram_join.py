"""Exact Jaccard similarity join of documents by their word n-grams.

Each document is the sorted set of its n-gram hashes, in one global order that
puts known frequent n-grams last. Similar sets share one of their first
elements. The sets that start a shared path there form a prefix tree, and each
set searches it for partners, leaving out subtrees that cannot reach the
overlap any more. Only pairs that survive are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchscope.llm.bit_table import bit_table
from matchscope.llm.components import connected_components
from matchscope.llm.storage import Workspace
from matchscope.llm.words import distinct, shingle_set, spaced_words

#: Frequent n-grams that the global order puts last (8 bytes each, in every worker).
FREQUENT = 1 << 18
_COUNT_AT_ONCE = 1 << 21
_EARLY = np.int64(-(1 << 63))
#: Members of one candidate group that a task compares at most.
GROUP_MEMBERS = 2_000
#: Elements of a set that a prefix tree holds, from the shared one on. More of them prune more pairs.
PATH = 64
_END = np.int64((1 << 63) - 1)
_PAIRS_AT_ONCE = 1 << 14


def required_overlap(a, b, percent: int):
    """Smallest number of shared elements that makes sets of a and b elements similar."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """Elements from the front of a set among which any similar set shares one."""
    return n - -(-percent * n // 100) + 1


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's word n-grams."""
    return distinct(shingle_set(spaced_words(text), n) >> np.uint64(1)).view(np.int64)


class FrequentNgrams:
    """Says which n-grams are in a sorted list; a table of their low bits rules most others out."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.low = np.zeros(1 << 22, bool)
        self.low[grams & (len(self.low) - 1)] = True

    def among(self, grams: np.ndarray) -> np.ndarray:
        found = np.take(self.low, grams & (len(self.low) - 1))
        maybe = np.flatnonzero(found)
        if len(maybe):
            asked = grams[maybe]
            at = np.minimum(np.searchsorted(self.grams, asked), len(self.grams) - 1)
            found[maybe] = self.grams[at] == asked
        return found


def frequent_ngrams(docs: DataFrame, n: int) -> FrequentNgrams:
    """N-grams that recur within a task's documents, the most frequent ones overall.

    They only shape the global order. Any order gives the same result, but one
    with frequent n-grams last gives fewer candidates.
    """

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0

        def counted() -> pa.RecordBatch:
            grams, times = np.unique(np.concatenate(sets), return_counts=True)
            often = times > 2
            return pa.RecordBatch.from_arrays(
                [pa.array(grams[often]), pa.array(times[often])], ["gram", "times"]
            )

        for batch in batches:
            for text in batch.column(0):
                sets.append(ngrams(text.as_py(), n))
                size += len(sets[-1])
                if size > _COUNT_AT_ONCE:
                    yield counted()
                    sets, size = [], 0
        if sets:
            yield counted()

    rows = (
        docs.select("text").mapInArrow(recurring, "gram long, times long")
        .groupBy("gram").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "gram").limit(FREQUENT)
    )
    return FrequentNgrams(np.sort(rows.select("gram").toArrow()["gram"].to_numpy()))


def ordered_set(text: str | None, n: int, frequent: FrequentNgrams) -> np.ndarray:
    """A text's n-grams in the global order: negative numbers first, which are all but the frequent."""
    grams = ngrams(text, n)
    late = frequent.among(grams)
    # Both parts are sorted already.
    return np.concatenate([grams[~late] | _EARLY, grams[late]])


def set_id(grams: np.ndarray) -> bytes | None:
    """Equal for equal sets; none for an empty one."""
    return hashlib.md5(grams.tobytes()).digest() if len(grams) else None


def parity_bits(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls in each of about as many slots as there are elements.

    Two sets differ in at least as many elements as these bits differ. The
    slots are the low bits of the hashes, and their number is a power of two,
    at least 64; both halves together (exclusive or) are the bits for half as many.
    """
    slots = 64 << max(0, (len(grams) - 1).bit_length() - 6)
    odd = np.bincount(grams & (slots - 1), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def index_sets(docs: DataFrame, n: int, percent: int, frequent: Broadcast) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets, null for empty ones), the set's prefix and parity bits."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, prefixes, parities = [], [], [], []
            for text in batch.column(1):
                grams = ordered_set(text.as_py(), n, frequent.value)
                sizes.append(len(grams))
                ids.append(set_id(grams))
                prefixes.append(grams[: prefix_length(len(grams), percent)] if len(grams) else [])
                parities.append(parity_bits(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "prefix", "parity"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_id {id_type}, n_shingles long, set_id binary, prefix array<long>, parity array<long>"
    )


class TrieWalk:
    """Compares one set with others that arrive in the order of a prefix tree's leaves.

    ``shared[d]`` is how many of the first d elements of the current path the
    query set has. The next set keeps that count as deep as its path is the
    same. A set is given up where even all remaining elements would not do.
    """

    def __init__(self, query: np.ndarray, percent: int, step: int = 512):
        self.query, self.percent, self.step = query, percent, step
        self.path = np.empty(0, np.int64)
        self.shared = np.zeros(1, np.int64)

    def similar(self, other: np.ndarray) -> bool:
        depth = min(len(self.shared) - 1, len(other))
        differ = np.flatnonzero(self.path[:depth] != other[:depth])
        depth = int(differ[0]) if len(differ) else depth
        need = required_overlap(len(self.query), len(other), self.percent)
        counts = [self.shared[: depth + 1]]
        have = int(self.shared[depth])
        while True:
            passed = int(np.searchsorted(self.query, other[depth - 1], "right")) if depth else 0
            if have + min(len(other) - depth, len(self.query) - passed) < need or depth == len(other):
                break
            part = other[depth : depth + self.step]
            at = np.minimum(np.searchsorted(self.query, part), len(self.query) - 1)
            counts.append(have + np.cumsum(self.query[at] == part))
            have = int(counts[-1][-1])
            depth += len(part)
        self.path, self.shared = other, np.concatenate(counts)
        return depth == len(other) and have >= need


class PrefixTree:
    """A prefix tree over sorted rows, each the front part of a set from a shared element on.

    ``first`` marks the rows that start a group of their own. ``at`` elements
    come before a row's path, and the set has ``n`` in all. Only pairs whose
    ``root`` differs are wanted. A node of a level is a run of rows with the
    same path so far, known by its first row.
    """

    def __init__(self, first, paths, n, at, root, percent: int):
        self.paths, self.n, self.at, self.root, self.percent = paths, n, at, root, percent
        self.last = np.where(paths == _END, -_END, paths).max(axis=1)
        self.groups = np.flatnonzero(first)
        room = 100 * n - (100 + percent) * at
        self.levels = []
        for depth in range(paths.shape[1] + 1):
            if depth < paths.shape[1]:
                first = first | np.append(True, paths[1:, depth] != paths[:-1, depth])
                starts = np.flatnonzero(first)
            else:
                starts = np.arange(len(n))
            self.levels.append((
                np.append(starts, len(n)), np.maximum.reduceat(room, starts),
                np.minimum.reduceat(n, starts), np.maximum.reduceat(root, starts),
            ))

    def partners(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the given rows with rows of their group that may still be similar."""
        whole = 100 + self.percent
        row = rows
        begin = self.groups[np.searchsorted(self.groups, rows, "right") - 1]
        end = np.append(self.groups, len(self.n))[np.searchsorted(self.groups, rows, "right")]
        shared, missed, lacking = (np.zeros(len(rows), np.int64) for _ in range(3))
        for depth, (starts, room, least, last_root) in enumerate(self.levels):
            low, high = np.searchsorted(starts, begin), np.searchsorted(starts, end)
            parent = np.repeat(np.arange(len(row)), high - low)
            node = np.arange(len(parent)) - np.repeat(np.cumsum(high - low) - high, high - low)
            row, shared, missed, lacking = row[parent], shared[parent], missed[parent], lacking[parent]
            # The elements that one side lacks for certain must leave enough for the overlap.
            kept = (
                (last_root[node] > self.root[row])
                & (room[node] - whole * missed >= self.percent * self.n[row])
                & (100 * self.n[row] - whole * (self.at[row] + lacking) >= self.percent * least[node])
            )
            row, node, shared, missed, lacking = (x[kept] for x in (row, node, shared, missed, lacking))
            begin, end = starts[node], starts[node + 1]
            if depth < self.paths.shape[1]:
                element, own = self.paths[begin, depth], self.paths[row]
                known = element != _END
                found = (own == element[:, None]).any(axis=1) & known
                shared = shared + found
                missed = missed + (known & ~found & (element < self.last[row]))
                lacking = np.where(known, (own <= element[:, None]).sum(axis=1) - shared, lacking)
        return row, begin


def tree_search(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Search the prefix trees of sorted rows (gram, i, j, set_id, n, at, root, path); a group may span batches."""

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        n, at, root = (table[c].to_numpy().astype(np.int64) for c in ("n", "at", "root"))
        lists = table["path"].chunk(0)
        paths = np.full((len(n), PATH), _END)
        paths[np.arange(PATH) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
        first = starts_of_groups(table)
        tree = PrefixTree(first, paths, n, at, root, percent)
        sizes = np.diff(np.append(np.flatnonzero(first), len(n)))
        chunk = np.cumsum(np.repeat(sizes, sizes)) // _PAIRS_AT_ONCE
        ids = table["set_id"]
        for rows in np.split(np.arange(len(n)), np.flatnonzero(np.diff(chunk)) + 1):
            a, b = tree.partners(rows)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(a)).combine_chunks(), ids.take(pa.array(b)).combine_chunks()], ["a", "b"]
            )

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        cut = int(np.flatnonzero(starts_of_groups(waiting))[-1]) if len(waiting) else 0
        if cut:
            yield from search(waiting.slice(0, cut))
            waiting = waiting.slice(cut)
    if waiting is not None and len(waiting):
        yield from search(waiting)


def starts_of_groups(table: pa.Table) -> np.ndarray:
    """Which rows have another (gram, i, j) than the row before."""
    first = np.zeros(len(table), bool)
    first[:1] = True
    for key in ("gram", "i", "j"):
        values = table[key].to_numpy()
        first[1:] |= values[1:] != values[:-1]
    return first


def pairs_apart(placed: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with different roots that their prefix trees do not rule out.

    ``placed`` has a row for each set and element of its prefix: gram, set_id,
    n, at, root. Elements that the same sets share give the same pairs, so only
    the first of them gets a tree. Trees of very many sets are split into
    blocks, one for each two parts of the sets.
    """
    sharers = placed.groupBy("gram").agg(
        F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("y"),
    )
    trees = sharers.where("r < s").groupBy("x", "y", "size").agg(F.min("gram").alias("gram"))
    trees = trees.select("gram", (F.col("size") / GROUP_MEMBERS).cast("long").alias("splits"))
    own = F.pmod(F.xxhash64("set_id"), F.col("splits") + 1)
    rows = (
        placed.join(trees, "gram")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "splits")).alias("other"))
        .join(unique.select("set_id", "prefix"), "set_id")
        .select(
            "gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "n", "at",
            "root", F.slice("prefix", F.col("at") + 1, PATH).alias("path"),
        )
    )
    return (
        rows.repartition("gram", "i", "j").sortWithinPartitions("gram", "i", "j", "path")
        .mapInArrow(lambda batches: tree_search(batches, percent), "a binary, b binary").distinct()
    )


def candidate_groups(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The partners b of each a as groups (a, part, b), split if they are large, and all (a, part)."""
    group_sizes = pairs.groupBy("a").agg((F.count("*") / GROUP_MEMBERS).cast("long").alias("splits"))
    members = pairs.join(group_sizes, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("splits") + 1).alias("part"), "b"
    )
    return members, group_sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), "splits")).alias("part"))


def differing_bits(a: Column, b: Column) -> Column:
    """In how many parity bits two sets differ; null if one has over twice as many slots as the other."""

    def either(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    def as_short_as(x: Column, y: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(y), either(F.slice(x, 1, half), F.slice(x, half + 1, half))).otherwise(x)

    return F.aggregate(either(as_short_as(a, b), as_short_as(b, a)), F.lit(0), lambda n, bits: n + F.bit_count(bits))


def close_enough(pairs: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs without those whose parity bits alone show too many differences.

    Similar sets of a and b elements differ in at most (a + b) (100 - percent) / (100 + percent).
    """
    members, queries = candidate_groups(pairs)
    of_a, of_b = (unique.select(F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("parity").alias(f"{x}_parity"))
                  for x in "ab")
    allowed = (F.col("a_n") + F.col("b_n")) * (100 - percent)
    possible = differing_bits(F.col("a_parity"), F.col("b_parity")) * (100 + percent) <= allowed
    return (
        members.join(of_b, "b").join(queries.join(of_a, "a"), ["a", "part"])
        .where(F.coalesce(possible, F.lit(True))).select("a", "b")
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b), those whose sets are similar.

    The sets of a group are sorted, which is the order of a prefix tree's
    leaves, and a's set is compared with them in one walk.
    """
    members, queries = candidate_groups(pairs)
    rows = (
        members.join(sets.withColumnRenamed("set_id", "b"), "b").select("a", "part", "b", "grams")
        .unionByName(queries.join(sets.withColumnRenamed("set_id", "a"), "a")
                     .select("a", "part", F.lit(None).cast("binary").alias("b"), "grams"))
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tree = None, None
        for batch in batches:
            found = []
            column = batch.column("grams")
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            for k, (a, part, b) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "part", "b")))):
                grams = values[ends[k] : ends[k + 1]]
                if b is None:
                    if group != (a, part):
                        group, tree = (a, part), TrieWalk(grams.copy(), percent)
                elif tree.similar(grams.copy()):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in found], pa.binary()), pa.array([p[1] for p in found], pa.binary())],
                ["a", "b"],
            )

    return (
        rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").isNotNull(), "grams")
        .mapInArrow(walk, "a binary, b binary")
    )


def in_reach(percent: int) -> Column:
    """Whether a shared element can be the first that the similar sets a and b share.

    From the first one on, the smaller remainder must hold all the overlap
    that the two sizes need.
    """
    left = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    return left * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent


def sets_of(pairs: DataFrame, unique: DataFrame, docs: DataFrame, n: int, frequent: Broadcast) -> DataFrame:
    """The full sets (set_id, grams) that the pairs need, computed anew from the texts.

    A table of bits tells tasks which documents matter, so that texts need
    not be shuffled. A document that it lets through by chance
    costs its set and changes nothing.
    """
    place = F.xxhash64("doc_id")
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    ids = unique.join(needed, "set_id", "left_semi").select(F.col("first_doc").alias("doc_id"))
    wanted = bit_table(ids.select(place.alias("value")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(wanted.value[batch.column(1).to_numpy() & (len(wanted.value) - 1)])
            sets = [ordered_set(batch.column(0)[int(row)].as_py(), n, frequent.value) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                ["set_id", "grams"],
            )

    return docs.select("text", place.alias("place")).mapInArrow(full_sets, "set_id binary, grams array<long>")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of at least ``percent`` % Jaccard similarity connect.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a text of fewer than n words is one shingle, and a text
    without words (or null) is linked with nothing. Returns doc_id, n_shingles
    and component_id, the smallest doc_id of the group, one row per input row;
    rows that repeat a doc_id are judged by their texts.

    Equal sets are joined as one. In the first round each set is compared with
    its likeliest partner only, so that a large group of near copies costs one
    comparison each. The second round searches prefix trees for all remaining
    pairs that the first has not connected. Full sets are made and shuffled only for
    pairs that their parity bits do not rule out.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, n))
    indexed = work.keep(index_sets(docs, n, percent, frequent), "sets")
    unique = indexed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min(F.struct("n_shingles", "prefix", "parity")).alias("set")
    )
    unique = work.keep(
        unique.select("set_id", "first_doc", F.col("set.n_shingles").alias("n"), "set.prefix", "set.parity"), "unique"
    )
    # From here on, documents only need to know which set is theirs.
    owners = work.keep(indexed.select("doc_id", "n_shingles", "set_id"), "owners")
    work.drop("sets")
    # A smaller set is too small to differ from a similar one at all.
    linkable = unique.where(F.col("n") * (100 - percent) >= percent)
    postings = linkable.select("set_id", "n", F.posexplode("prefix").alias("at", "gram"))
    repeated = postings.groupBy("gram").count().where("count > 1").select("gram")
    shared = work.keep(postings.join(repeated, "gram"), "shared")

    # The text that others were copied from has no elements of its own, so it shares the most.
    common = shared.groupBy("gram").agg(F.count("*").alias("sharers"))
    weights = shared.join(common, "gram").groupBy("set_id").agg(F.sum("sharers").alias("weight"))
    hubs = shared.join(weights, "set_id").groupBy("gram").agg(
        F.max(F.struct("weight", "set_id", "n", "at")).alias("hub")
    )
    votes = (
        shared.join(hubs, "gram").where("set_id != hub.set_id").select(
            F.col("hub.set_id").alias("a"), F.col("hub.n").alias("a_n"), F.col("hub.at").alias("a_at"),
            F.col("set_id").alias("b"), F.col("n").alias("b_n"), F.col("at").alias("b_at"),
        )
        .where(in_reach(percent)).groupBy("a", "b").agg(F.count("*").alias("shared"))
    )
    likeliest = votes.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best"))
    partners = work.keep(likeliest.select(F.col("best.a").alias("a"), "b"), "partners")
    pairs = work.keep(close_enough(partners, unique, percent), "pairs-1")
    sets = work.keep(sets_of(pairs, unique, docs, n, frequent), "full-sets-1")
    links = work.keep(similar_pairs(pairs, sets, percent), "links-1")
    work.drop("full-sets-1")

    roots = connected_components(links, work, "first")
    placed = work.keep(
        shared.join(roots, F.col("set_id") == F.col("node"), "left")
        .select("gram", "set_id", "n", "at", F.xxhash64(F.coalesce("root", "set_id")).alias("root")),
        "placed",
    )
    work.drop("shared", "partners", "pairs-1")
    met = work.keep(pairs_apart(placed, unique, percent), "met")
    work.drop("placed")
    pairs = work.keep(close_enough(met, unique, percent), "pairs-2")
    work.drop("met")
    sets = work.keep(sets_of(pairs, unique, docs, n, frequent), "full-sets-2")
    more = work.keep(similar_pairs(pairs, sets, percent), "links-2")
    work.drop("full-sets-2")

    roots = connected_components(links.union(more), work, "all")
    grouped = unique.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_doc", F.coalesce("root", "set_id").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_set = grouped.join(smallest, "root").select("set_id", "component_id")
    return owners.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
