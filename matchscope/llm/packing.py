"""Pack documents into fixed-length token sequences with few gaps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope.llm.storage import Workspace
from matchscope.llm.tokens import broadcast_ranks, encoding, token_ids

END_OF_TEXT = 0
PIECES_PER_GROUP = 100_000


class OpenBins:
    """Online best fit over at most ``limit`` open bins.

    Bit ``f`` of one integer says whether a bin with ``f`` free places is
    open, so the best fit for a piece is the lowest set bit at or above its
    length. When all places for open bins are taken, the fullest closes.
    """

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free_bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        bin_id = bins.pop()
        if not bins:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a piece of ``length`` tokens (1 to ``capacity``)."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(free)
        else:
            free, bin_id = self.capacity, self.next_id
            self.next_id += 1
            if self.n_open == self.limit and length < self.capacity:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        left = free - length
        if left:
            self.by_free[left].append(bin_id)
            self.free_bits |= 1 << left
            self.n_open += 1
        return bin_id, self.capacity - free


def document_pieces(
    docs: DataFrame, sequence_length: int = 2048, tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Token pieces of every document: its ids, then an end token, cut only if too long.

    A long document is cut into pieces of exactly ``sequence_length`` counted
    from its end, so that only its first piece may be shorter. Columns:
    doc_id, piece, start, length, ids_crc32 (over little-endian unsigned
    32-bit ids) and, with ``keep_ids``, ids. Null text counts as empty and
    gives one piece with just the end token. Each input row is a document,
    also with a null or repeated doc_id.
    """
    ranks = broadcast_ranks(docs.sparkSession, tokenizer_dir)
    id_type = docs.schema["doc_id"].dataType
    fields = [
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.LongType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            rows, piece, start, length, crc, kept = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(encoder, text.as_py()), np.uint32(END_OF_TEXT))
                ids = ids.astype("<u4", copy=False)
                first = len(ids) % sequence_length or sequence_length
                edges = [0, *range(first, len(ids) + 1, sequence_length)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
                    if keep_ids:
                        kept.append(ids[a:b].astype(np.int64))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(cut, T.StructType(fields))


def pack_documents(
    docs: DataFrame, sequence_length: int = 2048, open_bins: int = 16_384,
    tokenizer_dir: str | None = None, keep_ids: bool = False,
) -> DataFrame:
    """Place every document's pieces into sequences of at most ``sequence_length`` tokens.

    Returns the pieces of ``document_pieces`` with sequence_id and offset.
    Pieces are dealt by hash into groups of about 100,000 and packed longest
    first, each group with its own bounded set of open sequences. The dealing
    and the order depend on the rows alone, so a task that runs again packs
    them the same way. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.keep(document_pieces(docs, sequence_length, tokenizer_dir, keep_ids), "pieces")
    groups = -(-max(pieces.count(), 1) // PIECES_PER_GROUP)
    order = ["doc_id", "piece", "start", "ids_crc32"]
    packed = T.StructType([
        *pieces.schema.fields,
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(sequence_length, open_bins, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([p[0] for p in placed], pa.int64()),
                 pa.array([p[1] for p in placed], pa.int64())],
                packed.fieldNames(),
            )

    return (
        pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
        .sortWithinPartitions(F.desc("length"), *order)
        .mapInArrow(pack, packed)
    )
