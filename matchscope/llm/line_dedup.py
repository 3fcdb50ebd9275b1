"""Remove passages of three or more lines that occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def covered_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Lines of each document covered by a repeated window that occurred before.

    A window is ``window`` consecutive lines; the first occurrence is the one
    with the smallest doc_id, then the smallest position. Windows are
    compared by 96 bits of hash. Returns _id, _text_hash and lines (positions
    from 0, unordered), only for documents that lose lines.
    """
    last = F.size("_lines") - window
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def hashed(at: Column) -> Column:
        lines = [F.get("_lines", at + k) for k in range(window)]
        return F.struct(at.alias("at"), F.xxhash64(*lines).alias("h"), F.hash(*lines).alias("g"))

    windows = (
        docs.select("_id", "_text_hash", F.split("text", "\n").alias("_lines"))
        .select("_id", "_text_hash", F.inline(F.transform(starts, hashed)))
    )
    place = F.struct("_id", "_text_hash", "at")
    repeated = (
        windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last").select("h", "g", "first")
    )
    return (
        windows.join(repeated, ["h", "g"]).where(place > F.col("first"))
        .groupBy("_id", "_text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_set(
            F.sequence(F.col("at"), F.col("at") + window - 1)
        ))).alias("lines"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Cut from each text the lines that repeat an earlier passage of ``window`` lines or more.

    Replaces text and adds n_lines and n_removed; columns of these names are
    replaced. Overlapping repeated windows merge. A text whose lines all go
    becomes empty. Null text stays null with no lines; texts of fewer lines
    than ``window`` never change. Rows that repeat both doc_id and text are
    one document and get the same result; a null doc_id comes before others.
    """
    marked = docs.withColumns({"_id": F.col("doc_id"), "_text_hash": F.xxhash64("text")})
    covered = covered_lines(marked, window).select(
        F.col("_id").alias("_covered_id"), F.col("_text_hash").alias("_covered_hash"),
        F.col("lines").alias("_covered"),
    )
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_covered"))
    return (
        marked.join(
            covered,
            F.col("_id").eqNullSafe(F.col("_covered_id")) & (F.col("_text_hash") == F.col("_covered_hash")),
            "left",
        )
        .withColumn("_lines", F.split("text", "\n"))
        .withColumns({
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long"),
            "n_removed": F.coalesce(F.size("_covered"), F.lit(0)).cast("long"),
            "text": F.when(F.col("_covered").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n")
            ),
        })
        .drop("_id", "_text_hash", "_covered_id", "_covered_hash", "_covered", "_lines")
    )
