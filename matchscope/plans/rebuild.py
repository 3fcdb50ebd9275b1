"""Build every stored table afresh from folders of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.cohorts import abilities_view, eligible_snapshots, items_view, stats_view
from matchscope.operators.slicing import NARROW, WIDE, progress_slices, slice_starts
from matchscope.session import list_subfolders
from matchscope.sources.delivery import bind_fields, loaded_rows, read_file_lines
from matchscope.sources.csv_files import folder_checkpoint
from matchscope.sources.table_sets import TableSet


def rebuild_tables(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Replace the table set ``name`` by what the files under ``root/<checkpoint>/`` hold.

    Tables: ``loaded`` (every valid line, 111 raw columns), ``eligible``,
    ``stats``, ``abilities`` and ``items`` by checkpoint, ``slices`` and
    ``wide_slices`` by slice start. The files are parsed once; each later table
    reads the stored one that it is cut from. All tables appear together when
    the last is written. Returns rows and wins per stage and part, with a row
    for every folder and every slice also where nothing was found.
    """
    run = TableSet(spark, name).new_run()
    parsed = bind_fields(*read_file_lines(spark, root))
    loaded = run.write(loaded_rows(parsed).drop("source_line"), "loaded", "checkpoint")
    eligible = run.write(eligible_snapshots(loaded), "eligible", "checkpoint")
    for table, view in (("stats", stats_view), ("abilities", abilities_view), ("items", items_view)):
        run.write(view(eligible), table, "checkpoint")
    stats = eligible.select(*C.KEY, *C.MAIN, "checkpoint")
    narrow = run.write(progress_slices(stats, NARROW), "slices", "slice_lo")
    wide = run.write(progress_slices(stats, WIDE), "wide_slices", "slice_lo")
    run.finish()

    folders = [folder_checkpoint(f) for f in list_subfolders(spark, root)]
    parts = {"loaded": folders, "eligible": folders,
             "slice": slice_starts(NARROW), "wide_slice": slice_starts(WIDE)}
    expected = spark.createDataFrame([(s, str(p)) for s, ps in parts.items() for p in ps], "stage string, part string")
    held = None
    for stage, table, part in (("loaded", loaded, "checkpoint"), ("eligible", eligible, "checkpoint"),
                               ("slice", narrow, "slice_lo"), ("wide_slice", wide, "slice_lo")):
        counts = table.groupBy(F.lit(stage).alias("stage"), F.col(part).cast("string").alias("part")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("win") == 1, 1)).alias("wins"))
        held = counts if held is None else held.unionByName(counts)
    return expected.join(held, ["stage", "part"], "left").na.fill(0, ["rows", "wins"])
