"""Keep stored snapshots, and every table and report derived from them, up to date with new deliveries.

All tables lie in blocks of neighbouring match ids. A delivery touches few of
them: the matches of its day and some older ones that are delivered again. Only
these blocks are merged and derived afresh. Reports add up small counts kept
per block, so none of them reads the snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.cohorts import (
    ELIGIBLE_PREDICATE_SQL,
    abilities_view,
    eligibility_condition,
    eligible_snapshots,
    items_view,
    stats_view,
)
from matchscope.operators.shares import hero_outcome_share, share
from matchscope.operators.slicing import NARROW, WIDE, progress_slices, slice_column
from matchscope.sources.delivery import PARSED_SQL, loaded_rows, parse_lines, rejected_lines
from matchscope.sources.merge import best_per_key, delivered_first, key_complete, load_store, merge_into
from matchscope.sources.tables import read_table, save_table, table_path
from matchscope.streaming.jobs import MATCH_BLOCK

KEY = ["checkpoint", *C.KEY]
REJECTED_SCHEMA = "path string, line_no int, reason string, line string"


def _eligible_stats(merged: DataFrame) -> DataFrame:
    return eligible_snapshots(merged).select("match_block", *C.KEY, *C.MAIN, "checkpoint")


def _counts(merged: DataFrame) -> DataFrame:
    """Rows per block, checkpoint, wide slice, hero and outcome, eligible or not."""
    return merged.groupBy(
        "match_block", "checkpoint", slice_column(WIDE).alias("slice_lo"), "hero_name", "win",
        F.coalesce(eligibility_condition(), F.lit(False)).alias("eligible"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def _family(view):
    """A column family of the eligible rows, with their block."""
    def derive(merged: DataFrame) -> DataFrame:
        rows = eligible_snapshots(merged)
        return rows.select("match_block", *view(rows).columns)
    return derive


#: Derived tables by the end of their name, and the column by which rows are sorted in their files.
DERIVED = {
    "eligible": (eligible_snapshots, "checkpoint"),
    "stats": (_family(stats_view), "checkpoint"),
    "abilities": (_family(abilities_view), "checkpoint"),
    "items": (_family(items_view), "checkpoint"),
    "slices": (lambda merged: progress_slices(_eligible_stats(merged), NARROW), "slice_lo"),
    "wide_slices": (lambda merged: progress_slices(_eligible_stats(merged), WIDE), "slice_lo"),
    "counts": (_counts, "checkpoint"),
}


class LiveTables:
    """Snapshots merged by key, with their derived tables, all named ``<name>_…`` in the warehouse.

    One writer at a time. Every step replaces whole blocks or adds what is not
    there yet, so a run that stopped is mended by running it again.
    """

    def __init__(self, spark: SparkSession, name: str, block: int = MATCH_BLOCK):
        self.spark, self.name, self.block = spark, name, block

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, f"{self.name}_{table}")

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("match_block", F.floor(F.col("matchId") / self.block).cast("bigint"))

    def create(self, snapshots: DataFrame) -> None:
        """Start afresh from stored snapshots; rows without a complete key go to ``<name>_keyless``."""
        rows = self._in_blocks(snapshots.withColumn("source_line", F.lit(None).cast("int")))
        load_store(self.spark, f"{self.name}_snapshots", rows, KEY, delivered_first(), "match_block",
                   f"{self.name}_keyless")
        save_table(self.spark.createDataFrame([], REJECTED_SCHEMA), f"{self.name}_rejected")
        merged = self.read("snapshots")
        for table, (derive, _) in DERIVED.items():
            save_table(derive(merged.limit(0)), f"{self.name}_{table}", "match_block")
            self._write(merged, table)
        self._report()

    def deliver(self, lines: DataFrame) -> DataFrame:
        """Merge delivered CSV lines and refresh what depends on them.

        Rejected lines are kept in ``<name>_rejected`` with their reason.
        Returns, per checkpoint of the merged table, how many keys are new,
        were replaced or were not delivered (as this run found the table), and
        the eligible rows and wins.
        """
        parsed = parse_lines(lines).persist()
        try:
            keyless = ~F.col("is_header") & F.col("reason").isNull() & ~key_complete(KEY)
            rejected = rejected_lines(parsed.withColumn(
                "reason", F.when(keyless, "missing_key").otherwise(F.col("reason"))))
            save_table(rejected.subtract(self.read("rejected")), f"{self.name}_rejected", mode="append")

            stored = self.read("snapshots")
            loaded = loaded_rows(parsed).where(key_complete(KEY)).withColumn(
                "file_modified", F.lit(None).cast("timestamp"))
            incoming = best_per_key(self._in_blocks(loaded).select(*stored.columns), KEY, delivered_first())
            blocks = [r[0] for r in incoming.select("match_block").distinct().collect()]
            known = stored.where(F.col("match_block").isin(blocks)).select(*KEY, F.lit(True).alias("known"))
            # One row per checkpoint, taken before the merge changes the answer.
            changes = incoming.select(*KEY).join(known, KEY, "left").groupBy("checkpoint").agg(
                F.count_if(F.col("known").isNull()).alias("inserted"), F.count("known").alias("replaced"))
            changes = self.spark.createDataFrame(changes.collect(), changes.schema)
            merge_into(self.spark, table_path(self.spark, f"{self.name}_snapshots"), incoming, KEY,
                       delivered_first(), ["match_block"])
        finally:
            parsed.unpersist()
        self._derive(blocks)
        self._report()
        totals = self.read("counts").groupBy("checkpoint").agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("eligible"), F.col("rows"))), F.lit(0)).alias("eligible_rows"),
            F.coalesce(F.sum(F.when(F.col("eligible") & (F.col("win") == 1), F.col("rows"))), F.lit(0)).alias("wins"))
        return totals.join(changes, "checkpoint", "left").na.fill(0, ["inserted", "replaced"]).select(
            "checkpoint", "inserted", "replaced", (F.col("rows") - F.col("inserted") - F.col("replaced")).alias("kept"),
            "eligible_rows", "wins")

    def _derive(self, blocks: list[int]) -> None:
        """Replace the given blocks of every derived table."""
        merged = self.read("snapshots").where(F.col("match_block").isin(blocks))
        for table in DERIVED:
            rows = self._write(merged, table)
            # A write leaves blocks alone for which it has no rows; these are replaced by nothing.
            for block in set(blocks) - {r[0] for r in rows.select("match_block").distinct().collect()}:
                path = f"{table_path(self.spark, f'{self.name}_{table}')}/match_block={block}"
                rows.limit(0).drop("match_block").write.mode("overwrite").parquet(path)

    def _write(self, merged: DataFrame, table: str) -> DataFrame:
        """Derive one table for all blocks in ``merged`` and put them in place of the stored ones."""
        derive, order = DERIVED[table]
        rows = derive(merged)
        (rows.hint("rebalance", "match_block").sortWithinPartitions("match_block", order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("match_block").parquet(table_path(self.spark, f"{self.name}_{table}")))
        return rows

    def _report(self) -> None:
        """Win and hero shares per checkpoint and wide slice, from the counts of all blocks."""
        eligible = self.read("counts").where("eligible")
        for scope, rows in (("checkpoint", eligible), ("slice_lo", eligible.where("slice_lo IS NOT NULL"))):
            end = "checkpoint" if scope == "checkpoint" else "wide_slice"
            save_table(share(rows, ["win"], [scope], "rows"), f"{self.name}_win_share_by_{end}")
            save_table(share(rows, ["hero_name"], [scope], "rows"), f"{self.name}_hero_share_by_{end}")
            save_table(hero_outcome_share(rows, [scope], "rows"), f"{self.name}_hero_win_share_by_{end}")


# Equivalent SQL (DuckDB dialect) for what a delivery changes.

REFRESH_SQL = (
    PARSED_SQL + ", csv AS (SELECT string_split(path, '/')[-2] AS checkpoint, time, matchId, player_slot, win, match_total_duration, "
    f"{', '.join(C.ELIGIBILITY)}, path AS source_file, CAST(NULL AS TIMESTAMPTZ) AS file_modified, 1 AS src, line_no "
    "FROM r WHERE line_no <> 0 AND reason IS NULL), "
    "u AS (SELECT * FROM csv UNION ALL SELECT checkpoint, time, matchId, player_slot, win, match_total_duration, "
    f"{', '.join(C.ELIGIBILITY)}, source_file, file_modified, 0, NULL FROM snapshots), "
    "k AS (SELECT *, min(src) OVER key AS first, max(src) OVER key AS last, row_number() OVER (key "
    "ORDER BY src DESC, file_modified DESC NULLS LAST, source_file DESC, line_no DESC NULLS LAST) AS rn FROM u "
    "WHERE checkpoint IS NOT NULL AND time IS NOT NULL AND matchId IS NOT NULL AND player_slot IS NOT NULL "
    "WINDOW key AS (PARTITION BY checkpoint, time, matchId, player_slot)) "
    "SELECT checkpoint, count(*) FILTER (first = 1) AS inserted, count(*) FILTER (first = 0 AND last = 1) AS replaced, "
    f"count(*) FILTER (last = 0) AS kept, count(*) FILTER ({ELIGIBLE_PREDICATE_SQL}) AS eligible_rows, "
    f"count(*) FILTER ({ELIGIBLE_PREDICATE_SQL} AND win = 1) AS wins FROM k WHERE rn = 1 GROUP BY checkpoint"
)
