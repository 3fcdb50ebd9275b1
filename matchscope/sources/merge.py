"""Keyed merges into partitioned snapshot tables.

``merge_into`` keeps, for every key, the best row among the stored rows and
the incoming ones under a caller-given order. Incoming keys are split in two:

* keys not stored yet are appended as they are, first;
* keys already stored are then merged with their stored rows, and only the
  partitions holding those keys are rewritten. Their other rows are copied as
  they are, without a shuffle unless very many keys are merged at once. A
  dynamic partition overwrite removes the old files only after the new ones
  are complete, so it may read the partitions that it replaces.

Arriving data is mostly new keys, so most batches only append. Both steps
are safe to repeat: a key appended before a crash is found stored on the
re-run and merged, and merging rows that are already stored changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchscope.session import Staged, ensure_rdd_checkpoint_dir, path_exists
from matchscope.sources.tables import declared_schema, read_table, save_table, table_path


#: Keys of a merge that every executor holds at most; with more of them, the stored rows are shuffled.
BROADCAST_KEYS = 1_000_000


def best_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (a rank filter Spark applies map-side first)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def delivered_first() -> list[Column]:
    """Of rows with one key, a delivered CSV line comes first (greatest path, then line), then the latest export."""
    return [F.col("source_line").isNotNull().desc(), F.col("file_modified").desc_nulls_last(),
            F.col("source_file").desc(), F.col("source_line").desc_nulls_last()]


def key_complete(key: list[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def table_exists(spark: SparkSession, name: str) -> bool:
    return path_exists(spark, table_path(spark, name))


def _partition_filter(values: list, partition_by: list[str]) -> Column:
    """Rows of the listed partitions (a list bounded by the partitions a batch touches)."""
    if not values:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [
        reduce(lambda x, y: x & y, [F.col(c) == F.lit(v) for c, v in zip(partition_by, row)])
        for row in values
    ])


def merge_into(spark: SparkSession, path: str, incoming: DataFrame, key: list[str], order: list[Column],
               partition_by: list[str]) -> None:
    """Merge rows (complete keys only) into the Parquet table at ``path``."""
    ensure_rdd_checkpoint_dir(spark)
    cached = best_per_key(incoming, key, order).persist()
    try:
        if not path_exists(spark, path):
            cached.write.mode("append").partitionBy(*partition_by).parquet(path)
            return
        # Declared types: a partition value such as 300 would otherwise be read as a number.
        schema = declared_schema(cached.schema, partition_by)
        stored = spark.read.schema(schema).parquet(path)
        best = cached.select(*stored.columns)
        touched = [tuple(r) for r in best.select(*partition_by).distinct().collect()]
        stored_keys = stored.where(_partition_filter(touched, partition_by)).select(*key).distinct()
        known = best.join(stored_keys, key, "left_semi")
        rewrite = [tuple(r) for r in known.select(*partition_by).distinct().collect()]
        # New keys first: an append removes nothing, so it may read the table it adds to.
        best.join(stored_keys, key, "left_anti").write.mode("append").partitionBy(*partition_by).parquet(path)
        if rewrite:
            # Re-read after the append so the rewrite keeps the rows just added.
            current = spark.read.schema(schema).parquet(path).where(_partition_filter(rewrite, partition_by))
            keys = known.select(*key)
            if keys.count() <= BROADCAST_KEYS:
                keys = F.broadcast(keys)
            merged = best_per_key(current.join(keys, key, "left_semi").unionByName(known), key, order)
            (current.join(keys, key, "left_anti").unionByName(merged).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    finally:
        cached.unpersist()


def load_store(spark: SparkSession, table: str, rows: DataFrame, key: list[str], order: list[Column],
               partition_by: str = "checkpoint", quarantine_table: str | None = None) -> None:
    """Create or replace a keyed store from ``rows`` (best row per key); NULL keys are quarantined."""
    if quarantine_table:
        save_table(rows.where(~key_complete(key)), quarantine_table)
    save_table(best_per_key(rows.where(key_complete(key)), key, order), table, partition_by)


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, key: list[str],
                 order: list[Column], partition_by: str = "checkpoint",
                 quarantine_table: str | None = None) -> None:
    """Merge ``updates`` into a stored table so each key keeps its best row.

    Rows with a NULL key part are not merged; with ``quarantine_table`` they
    are added there instead (deduplicated, so a re-run adds nothing).
    """
    ensure_rdd_checkpoint_dir(spark)
    if quarantine_table:
        bad = updates.where(~key_complete(key))
        if table_exists(spark, quarantine_table):
            stored_bad = read_table(spark, quarantine_table)
            bad = bad.select(*stored_bad.columns).unionByName(stored_bad).dropDuplicates()
        with Staged(bad) as staged:
            save_table(staged.read(), quarantine_table)
    merge_into(spark, table_path(spark, table), updates.where(key_complete(key)), key, order, [partition_by])
    read_table(spark, table).createOrReplaceTempView(table)
