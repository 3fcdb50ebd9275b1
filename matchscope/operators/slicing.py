"""Cut snapshot rows by match progress.

``duration_percentage`` is a fraction (0.7 means 70%). A slice ``lo`` of width
``w`` holds rows with ``lo/100 < progress < (lo + w)/100``, compared as
doubles and open at both ends, so rows exactly on an edge fall in no slice.
Slices run from 0 up to and including 100, because matches with a recorded
length shorter than play have progress above 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARROW = 10
WIDE = 20


def slice_starts(width: int) -> list[int]:
    """Slice starts in percent: 0, width, ... up to 100."""
    return list(range(0, 101, width))


def slice_column(
    width: int = NARROW, progress: str = "duration_percentage", closed: str = "open"
) -> Column:
    """The start (percent) of the slice holding each row, NULL when in none.

    One ``CASE`` over literal edges: no UDF, fully inside whole-stage codegen.
    ``closed="left"`` makes the intervals ``[lo, hi)`` instead.
    """
    p = F.col(progress)
    expr = None
    for lo in slice_starts(width):
        low, high = F.lit(lo / 100), F.lit((lo + width) / 100)
        inside = ((p >= low) if closed == "left" else (p > low)) & (p < high)
        expr = F.when(inside, F.lit(lo)) if expr is None else expr.when(inside, F.lit(lo))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def progress_slices(
    df: DataFrame, width: int = NARROW, progress: str = "duration_percentage", closed: str = "open"
) -> DataFrame:
    """Tag rows with ``slice_lo`` and drop rows that fall in no slice (NULL, NaN, edges).

    The outer bounds of all slices are also stated as plain comparisons, which
    Parquet row-group statistics can use to skip data before the ``CASE``.
    """
    p = F.col(progress)
    starts = slice_starts(width)
    low, high = F.lit(starts[0] / 100), F.lit((starts[-1] + width) / 100)
    bounded = df.where(((p >= low) if closed == "left" else (p > low)) & (p < high))
    return bounded.withColumn("slice_lo", slice_column(width, progress, closed)).where(
        F.col("slice_lo").isNotNull()
    )


def wide_progress_slices(df: DataFrame, progress: str = "duration_percentage") -> DataFrame:
    """Six 20-point slices. Not a merge of narrow slices: 0.1 is in wide slice 0 only."""
    return progress_slices(df, WIDE, progress)


def slice_sql(width: int, progress: str = "duration_percentage") -> str:
    """The same slice assignment as a SQL ``CASE`` expression (for SQL front ends)."""
    arms = " ".join(
        f"WHEN {progress} > CAST({lo / 100!r} AS DOUBLE) AND {progress} < CAST({(lo + width) / 100!r} AS DOUBLE) THEN {lo}"
        for lo in slice_starts(width)
    )
    return f"CASE WHEN isnan({progress}) THEN NULL {arms} END"
