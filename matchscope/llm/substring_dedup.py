"""Remove byte passages that occur more than once in a corpus, found by suffix arrays.

Texts are cut into overlapping stretches at places that their content chooses,
so that equal passages meet in one group wherever they stand. A group's suffix
array then shows which strings of the wanted length recur. Groups too large for
one task are solved by hashes of the strings, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchscope.llm.bit_table import bit_table
from matchscope.llm.storage import Workspace
from matchscope.llm.suffix_array import sort_suffixes
from matchscope.llm.words import mix, powers

LENGTH = 400
#: Bytes that choose where a stretch is anchored.
ANCHOR = 48
#: Different stretches of one anchor that a task takes at most.
MANY = 2_000
#: Neighbouring strings that are first judged by the bytes they have in common.
_SLICE = 32
_BLOCK = 1 << 19
#: Bytes of text from which a suffix array is built without waiting for more.
_AT_ONCE = 1 << 15
_PLACE = np.uint64((1 << 20) - 1)
_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


def _smallest_ahead(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` keys."""
    n = len(keys) - width + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    rows[: len(keys)] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def stretches(raw: bytes, length: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
    """(hash, place, first, last) of each anchor: it serves the strings that start from first to last.

    A string's anchor is its ``anchor``-byte part with the smallest hash, the
    leftmost of equals, so equal strings have equal anchors in the same place.
    """
    data = np.frombuffer(raw, np.uint8)
    for begin in range(0, len(data) - length + 1, _BLOCK):
        part = data[begin : begin + _BLOCK + length - 1]
        up, down = powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * up[: len(part)])])
        hashes = mix((sums[anchor:] - sums[:-anchor]) * down[: len(part) - anchor + 1])
        keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_smallest_ahead(keys, length - anchor + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        at = chosen[first]
        yield from zip(
            hashes[at].view(np.int64).tolist(), (at + begin).tolist(), (first + begin).tolist(), (last + begin).tolist()
        )


def _shared(ordered: list[bytes], k: int) -> int:
    """Longest common start of the k-th of sorted strings with either neighbour."""
    best = 0
    for other in ordered[max(0, k - 1) : k] + ordered[k + 1 : k + 2]:
        one, low, high = ordered[k], best, min(len(ordered[k]), len(other))
        while low < high:
            middle = (low + high + 1) // 2
            if one[:middle] == other[:middle]:
                low = middle
            else:
                high = middle - 1
        best = max(best, low)
    return best


def recurring_runs(texts: dict[bytes, int], length: int) -> dict[bytes, list[list[int]]]:
    """For each text, where strings of ``length`` bytes start that occur again in any of them, as [first, last] of runs.

    The values say how often each text itself occurs.
    """
    parts = list(texts)
    sizes = np.array([len(part) for part in parts])
    begin = np.cumsum(sizes) - sizes
    _, rank = sort_suffixes(np.frombuffer(b"".join(parts), np.uint8), length)
    owner = np.repeat(np.arange(len(parts)), sizes)
    whole = np.arange(len(rank)) + length <= (begin + sizes)[owner]
    times = np.bincount(rank[whole], np.array(list(texts.values()))[owner[whole]], len(rank) + 1)
    # A text's last strings are never whole, so no run goes on into the next text.
    edges = np.flatnonzero(np.diff(whole & (times[rank] > 1), prepend=False, append=False))
    first, last = edges[::2], edges[1::2] - 1
    found: dict[bytes, list[list[int]]] = {part: [] for part in parts}
    for k, *run in zip(owner[first].tolist(), (first - begin[owner[first]]).tolist(), (last - begin[owner[first]]).tolist()):
        found[parts[k]].append(run)
    return found


def shared_parts(group: list[tuple[bytes, int, int]], length: int) -> list[tuple[bytes | None, int]]:
    """Of each (text, place of the anchor, count) of one anchor, the part in which strings can recur, and its start.

    What a text shares with others around the anchor bounds what can recur,
    and is mostly the same passage again and again, so texts are cut to it.
    """
    ends = [text[at:] for text, at, _ in group]
    fronts = [text[:at][::-1] for text, at, _ in group]
    reach = []
    for sides in (fronts, ends):
        order = sorted(range(len(sides)), key=sides.__getitem__)
        ordered = [sides[k] for k in order]
        shared = [0] * len(sides)
        for rank, k in enumerate(order):
            shared[k] = _shared(ordered, rank)
        reach.append(shared)
    parts = []
    for (text, at, count), left, right in zip(group, *reach):
        first, end = (0, len(text)) if count > 1 else (at - left, at + right)
        parts.append((text[first:end] if end - first >= length else None, first))
    return parts


def _scan(docs: DataFrame, length: int, wanted: Broadcast | None) -> DataFrame:
    """Every stretch of every text; with ``wanted``, only those of its anchors, as bytes."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        "anchor long, stretch binary, at int, text binary" if wanted
        else f"doc_id {id_type}, text_hash long, first int, last int, anchor long, stretch binary"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[], [], [], []]
            for row, text in enumerate(batch.column(2)):
                raw = (text.as_py() or "").encode()
                for anchor, at, first, last in stretches(raw, length, ANCHOR):
                    part = raw[first : last + length]
                    if wanted is None:
                        rows.append(row)
                        values = first, last, anchor, hashlib.md5(part).digest()
                    elif wanted.value[anchor & (len(wanted.value) - 1)]:
                        values = anchor, hashlib.md5(part).digest(), at - first, part
                    else:
                        continue
                    for column, value in zip(columns, values):
                        column.append(value)
            kinds = (
                (pa.int64(), pa.binary(), pa.int32(), pa.binary()) if wanted
                else (pa.int32(), pa.int32(), pa.int64(), pa.binary())
            )
            made = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            if wanted is None:
                made = [*(batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 1)), *made]
            yield pa.RecordBatch.from_arrays(made, [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, schema)


def _recurring(texts: DataFrame, length: int) -> DataFrame:
    """Runs of recurring starts in the stretches of anchors that have several."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group = None, []
        # Strings of different anchors differ, so several groups can share one suffix array.
        anchors, keys, parts, texts = [], [], [], {}

        def close_group() -> int:
            anchors.extend([now] * len(group))
            keys.extend(stretch for stretch, *_ in group)
            added = 0
            for (part, first), (*_, count) in zip(shared_parts([member[1:] for member in group], length), group):
                parts.append((part, first))
                if part:
                    added += 0 if part in texts else len(part)
                    texts[part] = texts.get(part, 0) + count
            return added

        def solved() -> pa.RecordBatch:
            found = recurring_runs(texts, length) if texts else {}
            runs = [[[a + first, b + first] for a, b in found[part]] if part else [] for part, first in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(runs, pa.list_(pa.list_(pa.int32())))],
                ["anchor", "stretch", "runs"],
            )

        size = 0
        for batch in batches:
            for anchor, *member in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != now and group:
                    size += close_group()
                    group = []
                    if size > _AT_ONCE or len(parts) > MANY:
                        yield solved()
                        anchors, keys, parts, texts, size = [], [], [], {}, 0
                now = anchor
                group.append(member)
        if group:
            close_group()
            yield solved()

    return (
        texts.select("anchor", "stretch", "text", "at", "count").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(solve, "anchor long, stretch binary, runs array<array<int>>")
    )


def _recurring_by_hash(texts: DataFrame, length: int) -> DataFrame:
    """The same as ``_recurring`` for any number of stretches of one anchor.

    Equal strings have their anchor in the same place, so the bytes that a slice
    of neighbouring strings shares must recur before any of these strings can.
    Only strings of such slices are counted, by 128-bit hash.
    """

    def slices(text: bytes, at: int) -> Iterator[tuple[int, range]]:
        last = len(text) - length
        for k in range(-at // _SLICE, (last - at) // _SLICE + 1):
            begin = at + k * _SLICE
            shared = hashlib.md5(text[begin + _SLICE - 1 : begin + length] + k.to_bytes(8, "little", signed=True))
            yield (
                int.from_bytes(shared.digest()[:8], "little", signed=True),
                range(max(0, begin), min(last + 1, begin + _SLICE)),
            )

    def shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                value for text, at in zip(batch["text"].to_pylist(), batch["at"].to_pylist())
                for value, _ in slices(text, at)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["value"])

    again = texts.mapInArrow(shared_parts, "value long").groupBy("value").count().where("count > 1")
    wanted = bit_table(again.select("value"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            rows, starts, hashes = [], [], []
            for row, (text, at) in enumerate(zip(batch["text"].to_pylist(), batch["at"].to_pylist())):
                for value, places in slices(text, at):
                    if wanted.value[value & (len(wanted.value) - 1)]:
                        rows += [row] * len(places)
                        starts += places
                        hashes += [hashlib.md5(text[start : start + length]).digest() for start in places]
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["anchor"].take(taken), batch["stretch"].take(taken), pa.array(starts, pa.int32()),
                 pa.array(hashes, pa.binary())],
                ["anchor", "stretch", "start", "string"],
            )

    every = texts.mapInArrow(strings, "anchor long, stretch binary, start int, string binary")
    recurring = every.groupBy("string").count().where("count > 1").select("string")
    return every.join(recurring, "string", "left_semi").groupBy("anchor", "stretch").agg(
        F.collect_list(F.array("start", "start")).alias("runs")
    )


KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"


def remove_recurring_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes, each by itself, and as they are given, so
    every occurrence goes, also the first. Returns doc_id, n_bytes, n_removed,
    n_spans (unbroken runs removed) and kept, the remaining bytes; a cut may
    split a character. Null text counts as empty. Rows are documents of their
    own even where doc_id and text repeat.
    """
    work = Workspace(docs.sparkSession, "substring-dedup")
    found = work.keep(_scan(docs, length, None), "stretches")
    counts = work.keep(found.groupBy("anchor", "stretch").count(), "counts")
    sizes = counts.groupBy("anchor").agg(F.count("*").alias("n"))
    several = sizes.where(f"n BETWEEN 2 AND {MANY}").select("anchor")
    many = work.keep(sizes.where(f"n > {MANY}").select("anchor"), "many")
    wanted = bit_table(several.select(F.col("anchor").alias("value")))
    # Copies go before the joins, which would else bring all copies of a stretch to one task.
    texts = _scan(docs, length, wanted).dropDuplicates(["anchor", "stretch"])
    texts = texts.join(counts, ["anchor", "stretch"]).join(several, "anchor", "left_semi")
    partly = work.keep(_recurring(texts, length), "recurring")
    if not many.isEmpty():
        wanted_too = bit_table(many.select(F.col("anchor").alias("value")))
        texts = _scan(docs, length, wanted_too).join(F.broadcast(many), "anchor", "left_semi")
        texts = work.keep(texts.dropDuplicates(["anchor", "stretch"]), "texts")
        partly = partly.unionByName(work.keep(_recurring_by_hash(texts, length), "recurring-by-hash"))

    resolved = counts.join(partly, ["anchor", "stretch"], "left").where("count > 1 OR size(runs) > 0")
    whole = F.array(F.array(F.col("first"), F.col("last")))
    moved = F.transform("runs", lambda run: F.transform(run, lambda at: at + F.col("first")))
    covers = (
        found.join(resolved, ["anchor", "stretch"])
        .select("doc_id", "text_hash", F.when(F.col("count") > 1, whole).otherwise(moved).alias("runs"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.flatten(F.collect_set("runs")).alias("_runs"))
    )

    @F.arrow_udf(KEPT)
    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, covered):
            raw = (text.as_py() or "").encode()
            kept, at, removed, n = [], 0, 0, 0
            for first, last in sorted(spans.as_py() or ()):
                if first > at or not n:
                    kept.append(raw[at:first])
                    n += 1
                    at = first
                removed += max(0, last + length - at)
                at = max(at, last + length)
            rows.append((len(raw), removed, n, b"".join([*kept, raw[at:]])))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
            [f.split()[0] for f in KEPT.split(", ")],
        )

    joined = docs.select("doc_id", "text").withColumn("_text_hash", F.xxhash64("text")).join(
        covers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left"
    )
    return joined.select("doc_id", cut("text", "_runs").alias("cut")).select("doc_id", "cut.*")
