"""Streaming jobs over arriving snapshot files.

Every job reads a landing folder of Parquet snapshot files as a stream with
the declared snapshot schema, keeps its progress in a checkpoint under the
shared checkpoint folder, and can be stopped and restarted at any point.
``run_available`` processes what has arrived and returns (``availableNow``);
the same queries run continuously with a processing-time trigger.

Exactly-once results come from idempotent writes, never from assuming a
batch runs once:

* appends drop rows already stored (an anti-join on the row identity over
  only the partitions the batch touches);
* keyed upserts keep the best row per key, which is the same after a replay;
* per-batch partial aggregates are written to partitions tagged with the
  batch id, so a replayed batch replaces its own partials, and results are
  recomputed for the windows or matches the batch touched;
* share reports use Spark's own state store (counts per group), which is
  bounded by the number of groups, not by the data.

Late rows are never dropped: no watermark discards data in these jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchscope import columns as C
from matchscope.operators.cohorts import eligible_snapshots
from matchscope.operators.slicing import wide_progress_slices
from matchscope.session import path_exists, state_path
from matchscope.sources.merge import merge_into

ROW_ID = ["time", "matchId", "player_slot", "source_file"]

# Matches whose ids share this quotient land in the same storage block; ids
# rise with match start, so a batch of recent files touches few blocks.
# A block of this many ids holds about two million snapshot rows.
MATCH_BLOCK = 50_000_000

# Spark skips files much older than the newest one it has seen; no file may be that old.
ANY_FILE_AGE = "36500d"


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output and its progress."""
    output: str
    state: str
    partials: str

    @classmethod
    def under(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = state_path(spark, "streams", name)
        return cls(f"{base}/output", f"{base}/checkpoint", f"{base}/partials")


def snapshot_stream(spark: SparkSession, landing: str, files_per_batch: int = 1,
                    state_partitions: int | None = None) -> DataFrame:
    """Snapshot rows of the Parquet files arriving in ``landing``.

    ``state_partitions`` sets how many partitions the stateful aggregations of
    a new query keep (fixed for the life of its checkpoint). Share reports
    hold one state row per group, so a handful of partitions is plenty; the
    stream is then built in a child session so the setting stays local to it.
    """
    if state_partitions is not None:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    return (spark.readStream.schema(C.SNAPSHOT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_FILE_AGE)
            .parquet(landing))


def run_available(writer: DataStreamWriter, state: str) -> None:
    """Process everything that has arrived, in as many micro-batches as it takes, then stop."""
    query = writer.option("checkpointLocation", state).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _touched(df: DataFrame, col: str) -> list:
    """Distinct partition values of a micro-batch (bounded by the partitions it covers)."""
    return [r[0] for r in df.select(col).distinct().collect()]


# Clean append ---------------------------------------------------------------------

def ingest_snapshots(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Append arriving rows to a clean table, writing each distinct row once.

    Rows equal in (time, matchId, player_slot, source_file) are identical
    copies; a batch keeps one of each and skips those already stored. The
    table is partitioned by file date: copies of a row share it, so the check
    reads only the dates the batch touches (recent ones, as files arrive in
    time order), however large the table grows.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(ROW_ID).withColumn("file_date", F.to_date("file_modified")).persist()
        try:
            if path_exists(spark, paths.output):
                dates = _touched(rows, "file_date")
                stored = spark.read.parquet(paths.output).where(F.col("file_date").isin(dates)) \
                    .select(*ROW_ID)
                rows_new = rows.join(stored, ROW_ID, "left_anti")
            else:
                rows_new = rows
            rows_new.write.mode("append").partitionBy("file_date").parquet(paths.output)
        finally:
            rows.unpersist()

    return stream.writeStream.foreachBatch(append)


# Keyed upsert ----------------------------------------------------------------------

def latest_version_per_key(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                           block: int = MATCH_BLOCK) -> DataStreamWriter:
    """Keep the most recently written version of every (time, matchId, player_slot).

    Ties on ``file_modified`` go to the greatest ``source_file``; a version
    arriving after a newer one does not replace it. The table is partitioned
    by match block and checkpoint: new keys are appended, and a batch rewrites
    only the partitions holding keys it updates.
    """
    order = [F.col("file_modified").desc(), F.col("source_file").desc()]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.withColumn("match_block", F.floor(F.col("matchId") / block).cast("bigint"))
        merge_into(spark, paths.output, incoming, C.KEY, order, ["match_block"])

    return stream.writeStream.foreachBatch(upsert)


# Running shares ----------------------------------------------------------------------

def _publish_counts(spark: SparkSession, output: str, make_report):
    def publish(counts: DataFrame, batch_id: int) -> None:
        # ``counts`` is the complete state: one row per group, however much data arrived.
        make_report(counts).write.mode("overwrite").parquet(output)
    return publish


def win_share_by_checkpoint(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Running count and share of wins and losses per checkpoint over eligible rows."""
    counts = eligible_snapshots(stream).groupBy("checkpoint", "win").count()

    def report(c: DataFrame) -> DataFrame:
        return share_from_counts(c, ["win"], ["checkpoint"])

    return counts.writeStream.outputMode("complete").foreachBatch(
        _publish_counts(spark, paths.output, report))


def hero_win_share_by_wide_slice(spark: SparkSession, stream: DataFrame,
                                 paths: StreamPaths) -> DataStreamWriter:
    """Running hero-and-outcome shares per 20-point progress slice over eligible rows."""
    counts = wide_progress_slices(eligible_snapshots(stream)).groupBy("slice_lo", "hero_name", "win").count()

    def report(c: DataFrame) -> DataFrame:
        out = share_from_counts(c, ["hero_name", "win"], ["slice_lo"])
        hero_rows = F.sum("cnt_per_group").over(Window.partitionBy("slice_lo", "hero_name"))
        return out.withColumn("perc_within_hero", F.lit(100.0) * F.col("cnt_per_group") / hero_rows)

    return counts.writeStream.outputMode("complete").foreachBatch(
        _publish_counts(spark, paths.output, report))


def share_from_counts(counts: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Shares from already counted groups (column ``count``)."""
    total = F.sum("count").over(Window.partitionBy(*within))
    return counts.select(*within, *keys, F.col("count").cast("bigint").alias("cnt_per_group"),
                         (F.lit(100.0) * F.col("count") / total).alias("perc_of_count_total"))


# Windowed arrivals -----------------------------------------------------------------------

def arrivals_per_hour(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataStreamWriter:
    """Rows and distinct matches per UTC hour of file time and checkpoint, late rows included.

    Each batch stores its per-(hour, checkpoint, match) row counts under its
    own batch id, then recomputes the hours it touched from all stored
    partials of those hours.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            F.window("file_modified", "1 hour").start.alias("window_start"), "checkpoint", "matchId",
        ).agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("window_date", F.to_date("window_start")) \
            .withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            _overwrite_partitions(partial, paths.partials, ["window_date", "batch_id"])
            dates = _touched(partial, "window_date")
            hours = spark.read.parquet(paths.partials).where(F.col("window_date").isin(dates))
            result = hours.groupBy("window_date", "window_start", "checkpoint").agg(
                F.sum("rows").alias("rows"), F.countDistinct("matchId").alias("matches"))
            _overwrite_partitions(result, paths.output, ["window_date"])
        finally:
            partial.unpersist()

    return stream.writeStream.foreachBatch(update)


# Late files --------------------------------------------------------------------------------

#: Declared, since a result without late files holds no file to read the columns from.
LATE_FILES_SCHEMA = ("matchId long, source_file string, checkpoint string, file_modified timestamp, "
                     "first_seen timestamp, lateness_seconds long, match_block long")


def late_files(spark: SparkSession, stream: DataFrame, paths: StreamPaths, threshold_seconds: int = 86400,
               block: int = MATCH_BLOCK) -> DataStreamWriter:
    """Files written more than ``threshold_seconds`` after the first file of the same match.

    Per batch: per-(match, file) partials (first and last write time, smallest
    checkpoint) stored under the batch id; then the touched match blocks are
    recomputed from all their partials.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("matchId", "source_file").agg(
            F.min("file_modified").alias("first_write"), F.max("file_modified").alias("last_write"),
            F.min("checkpoint").alias("checkpoint"),
        ).withColumn("match_block", F.floor(F.col("matchId") / block).cast("bigint")) \
            .withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            _overwrite_partitions(partial, paths.partials, ["match_block", "batch_id"])
            blocks = _touched(partial, "match_block")
            stored = spark.read.parquet(paths.partials).where(F.col("match_block").isin(blocks))
            per_file = stored.groupBy("match_block", "matchId", "source_file").agg(
                F.min("first_write").alias("first_write"), F.max("last_write").alias("file_modified"),
                F.min("checkpoint").alias("checkpoint"))
            first_seen = F.min("first_write").over(Window.partitionBy("matchId"))
            flagged = per_file.withColumn("first_seen", first_seen).withColumn(
                "lateness_seconds",
                F.floor((F.unix_micros("file_modified") - F.unix_micros("first_seen")) / 1_000_000).cast("bigint"),
            ).where(F.col("lateness_seconds") > threshold_seconds)
            _overwrite_partitions(
                flagged.select("match_block", "matchId", "source_file", "checkpoint", "file_modified",
                               "first_seen", "lateness_seconds"),
                paths.output, ["match_block"])
        finally:
            partial.unpersist()

    return stream.writeStream.foreachBatch(update)
