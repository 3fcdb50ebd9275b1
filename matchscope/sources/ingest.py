"""Load delivered CSV snapshot files into the snapshot store.

* :func:`ingest_deliveries` parses a batch of delivered lines and replaces a
  table partitioned by checkpoint (a re-run leaves one copy).
* :func:`validate_deliveries` writes the quarantine of unloadable lines and a
  per-file report.
* :func:`incremental_ingest` watches a landing folder with Structured
  Streaming and loads only files it has not loaded before. The stream's
  checkpoint is the durable record of loaded files; every micro-batch
  replaces exactly the partitions tagged with its own batch id, so a batch
  re-run after a crash rewrites its own output instead of appending twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.session import state_path
from matchscope.sources import delivery
from matchscope.sources.tables import read_table, save_table

log = logging.getLogger(__name__)

#: Size of the files that one micro-batch of an incremental ingest loads.
BATCH_BYTES = 256 * 1024 * 1024


@dataclass
class DeliveryTables:
    table: str | None
    quarantine_table: str | None
    report_table: str | None


def ingest_deliveries(spark: SparkSession, lines: DataFrame, table: str,
                      quarantine_table: str | None = None) -> DeliveryTables:
    """Store the valid rows (111 raw columns plus checkpoint, source file and line)
    as a table partitioned by checkpoint; rejected lines go to
    ``quarantine_table`` when given. The parse is cached so that all writes
    share one pass over the input."""
    parsed = delivery.parse_lines(lines).persist()
    try:
        save_table(delivery.loaded_rows(parsed), table, "checkpoint")
        report = None
        if quarantine_table:
            save_table(delivery.rejected_lines(parsed), quarantine_table)
            report = save_table(delivery.file_report(parsed), f"{quarantine_table}_files")
    finally:
        parsed.unpersist()
    return DeliveryTables(table, quarantine_table, report)


def validate_deliveries(spark: SparkSession, lines: DataFrame, quarantine_table: str) -> DeliveryTables:
    """Write the quarantine (path, line_no, reason, line) and the per-file report
    (lines read, loaded, rejected; reordered headers)."""
    parsed = delivery.parse_lines(lines).persist()
    try:
        save_table(delivery.rejected_lines(parsed), quarantine_table)
        report = save_table(delivery.file_report(parsed), f"{quarantine_table}_files")
    finally:
        parsed.unpersist()
    reordered = read_table(spark, report).where(F.col("header_reordered")).count()
    log.info("%d delivered files carry a reordered header", reordered)
    return DeliveryTables(None, quarantine_table, report)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


@dataclass
class IncrementalIngest:
    """Locations of an incremental ingest: the landing folder it watches, the
    snapshot store it appends to, its quarantine and file log, and its state."""
    landing: str
    store: str
    quarantine: str
    files: str
    state: str

    @classmethod
    def under(cls, spark: SparkSession, landing: str, name: str) -> "IncrementalIngest":
        base = state_path(spark, "ingest", name)
        return cls(landing, f"{base}/store", f"{base}/quarantine", f"{base}/files", f"{base}/stream")


def incremental_ingest(spark: SparkSession, where: IncrementalIngest, files_per_batch: int | None = None,
                       max_file_age: str = "36500d") -> None:
    """Load every file of the landing folder not loaded before, then stop.

    Each run processes what has arrived and returns; stopping a run at any
    point and starting it again neither loses nor repeats a file. Micro-batches
    hold ``BATCH_BYTES`` of files, so that many small files don't take many
    batches, or at most ``files_per_batch`` files if that is given. Files are
    read whole, so a file's header and its lines are parsed together.
    """
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    root = _qualified(spark, where.landing)
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True)
             .option(*size)
             .option("maxFileAge", max_file_age)
             .load(where.landing)
             .select("value", F.col("_metadata.file_path").alias("file_path")))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = delivery.snapshot_lines_from_files(batch, root)
        parsed = delivery.parse_lines(lines).withColumn("ingest_batch", F.lit(batch_id)).persist()
        try:
            _overwrite_batch(delivery.loaded_rows(parsed).withColumn("ingest_batch", F.lit(batch_id)),
                             where.store, ["checkpoint", "ingest_batch"])
            _overwrite_batch(delivery.rejected_lines(parsed).withColumn("ingest_batch", F.lit(batch_id)),
                             where.quarantine, ["ingest_batch"])
            _overwrite_batch(delivery.file_report(parsed).withColumn("ingest_batch", F.lit(batch_id)),
                             where.files, ["ingest_batch"])
        finally:
            parsed.unpersist()

    query = (files.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", where.state)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_store(spark: SparkSession, where: IncrementalIngest) -> DataFrame:
    """The snapshot rows loaded so far."""
    return spark.read.parquet(where.store)
