"""Association between every pair of nominal columns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.cohorts import ELIGIBLE_PREDICATE_SQL

NOMINAL = ["hero_name", "patch", *C.ABILITIES, *C.ITEMS]
#: Rows whose value pairs a task counts before it passes the counts on.
ROWS_PER_COUNT = 1 << 18


def count_pairs(columns: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each two values stand in one row, for every two columns.

    A column is given as a code per row (the last code stands for NULL) and the
    values of the other codes.
    """
    for pair, ((a, in_a), (b, in_b)) in enumerate(combinations(columns, 2)):
        if not len(in_a) or not len(in_b):
            continue
        width = len(in_b) + 1
        cell = a * width + b
        if (len(in_a) + 1) * width <= 4 * len(a):
            times = np.bincount(cell, minlength=(len(in_a) + 1) * width)
            cell = np.flatnonzero(times)
            times = times[cell]
        else:
            cell, times = np.unique(cell, return_counts=True)
        row, column = np.divmod(cell, width)
        known = (row < len(in_a)) & (column < len(in_b))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(int(known.sum()), pair, np.int32)), pa.array(in_a[row[known]]),
            pa.array(in_b[column[known]]), pa.array(times[known].astype(np.int64)),
        ], ["pair", "a", "b", "n"])


def _coded(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    found = column.combine_chunks().dictionary_encode()
    values = found.dictionary.to_numpy(zero_copy_only=False)
    return found.indices.fill_null(len(values)).to_numpy(zero_copy_only=False).astype(np.int64), values


def contingency_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cells of all contingency tables: pair (place in the list of column pairs), a, b, n.

    Values are told by 64-bit hashes. Tasks count whole blocks of rows before
    anything is shuffled, so what is shuffled follows the number of different
    values, not of rows.
    """
    hashed = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"c{i}") for i, c in enumerate(columns)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_PER_COUNT:
                yield from count_pairs([_coded(c) for c in pa.Table.from_batches(waiting).columns])
                waiting, rows = [], 0
        if rows:
            yield from count_pairs([_coded(c) for c in pa.Table.from_batches(waiting).columns])

    cells = hashed.mapInArrow(counted, "pair int, a long, b long, n long")
    return cells.groupBy("pair", "a", "b").agg(F.sum("n").alias("n"))


def nominal_associations(df: DataFrame, columns: list[str] = NOMINAL) -> DataFrame:
    """Cramér's V (uncorrected) of every pair of columns, over the rows that have both.

    One row per pair, col_a before col_b by name. ``value`` is NULL where a
    column has fewer than two values in those rows. Repeats count, and text is
    compared exactly.
    """
    columns = sorted(columns, key=lambda c: c.encode())
    of_a, of_b = Window.partitionBy("pair", "a"), Window.partitionBy("pair", "b")
    cells = contingency_counts(df, columns).select(
        "*", F.sum("n").over(of_a).alias("in_a"), (F.row_number().over(of_a.orderBy("b")) == 1).alias("new_a"),
    ).select(
        "*", F.sum("n").over(of_b).alias("in_b"), (F.row_number().over(of_b.orderBy("a")) == 1).alias("new_b"),
    )
    # chi-square / n is the sum of n² / (row total * column total) over all cells, less one.
    share = F.col("n").cast("double") / F.col("in_a") * F.col("n") / F.col("in_b")
    sums = cells.groupBy("pair").agg(
        F.sum("n").alias("n_rows"), (F.sum(share) - 1).alias("chi2"),
        (F.least(F.count_if("new_a"), F.count_if("new_b")) - 1).alias("free"),
    )
    pairs = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(combinations(columns, 2))], "pair int, col_a string, col_b string")
    v = F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / F.col("free"))
    return pairs.join(sums, "pair", "left").select(
        "col_a", "col_b", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("free") > 0, F.least(v, F.lit(1.0))).alias("value"),
    )


NOMINAL_ASSOCIATIONS_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS id, " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in NOMINAL)
    + f" FROM snapshots WHERE {ELIGIBLE_PREDICATE_SQL}), "
    "l AS (UNPIVOT r ON " + ", ".join(NOMINAL) + " INTO NAME col VALUE v), "
    "o AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS a, y.v AS b, count(*) AS n FROM l x JOIN l y "
    "ON x.id = y.id AND x.col < y.col GROUP BY ALL), "
    "t AS (SELECT *, sum(n) OVER (PARTITION BY col_a, col_b, a) AS ra, sum(n) OVER (PARTITION BY col_a, col_b, b) AS cb "
    "FROM o), s AS (SELECT col_a, col_b, sum(n) AS n_rows, sum(CAST(n AS DOUBLE) * n / (ra * cb)) - 1 AS chi2, "
    "least(count(DISTINCT a), count(DISTINCT b)) - 1 AS free FROM t GROUP BY ALL), "
    "p AS (SELECT x.c AS col_a, y.c AS col_b FROM (SELECT unnest([" + ", ".join(f"'{c}'" for c in NOMINAL)
    + "]) AS c) x JOIN (SELECT unnest([" + ", ".join(f"'{c}'" for c in NOMINAL) + "]) AS c) y ON x.c < y.c) "
    "SELECT col_a, col_b, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, "
    "CASE WHEN free > 0 THEN least(sqrt(greatest(chi2, 0.0) / free), 1.0) END AS value "
    "FROM p LEFT JOIN s USING (col_a, col_b)"
)
