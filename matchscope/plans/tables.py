"""Table-building jobs: the eligible repository, its column families and its slices.

Each job is one scan of its input and one write, partitioned so that later
readers prune to the checkpoint or slice they need. Re-running a job
replaces its tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.operators.cohorts import (
    abilities_view,
    eligible_snapshots,
    items_view,
    preview,
    row_count,
    stats_view,
)
from matchscope.operators.profiles import latest_version
from matchscope.operators.slicing import NARROW, progress_slices
from matchscope.sources.tables import read_table, save_table


def filter_eligible(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Store the eligible rows, without the four eligibility columns, partitioned by checkpoint."""
    save_table(eligible_snapshots(snapshots), table, "checkpoint")
    return read_table(spark, table)


def split_families(spark: SparkSession, eligible: DataFrame, prefix: str) -> dict[str, DataFrame]:
    """Store the statistics, ability-upgrade and inventory families of the same rows.

    Each write scans only the columns of its own family.
    """
    names = {
        "stats": f"{prefix}_stats",
        "abilities": f"{prefix}_abilities",
        "items": f"{prefix}_items",
    }
    save_table(stats_view(eligible), names["stats"], "checkpoint")
    save_table(abilities_view(eligible), names["abilities"], "checkpoint")
    save_table(items_view(eligible), names["items"], "checkpoint")
    return {k: read_table(spark, v) for k, v in names.items()}


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; duplicates are kept and no tag is added."""
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass
class Repository:
    """A stored repository and, as tables of their own, its number of rows and its first rows."""
    table: str
    size_table: str
    preview_table: str


def build_repository(spark: SparkSession, deliveries: list[DataFrame], table: str) -> Repository:
    """Stack the eligible rows of all deliveries into one repository table, written once.

    The row count comes from the written table; the preview is a top-20 in
    key order.
    """
    save_table(union_frames([eligible_snapshots(rows) for rows in deliveries]), table, "checkpoint")
    stored = read_table(spark, table)
    return Repository(table, save_table(row_count(stored), f"{table}_size"),
                      save_table(preview(stored, 20), f"{table}_preview"))


def save_slices(spark: SparkSession, eligible: DataFrame, table: str, width: int = NARROW) -> DataFrame:
    """Store the statistics rows of every progress slice as one table partitioned by ``slice_lo``."""
    stats = eligible.select(*C.KEY, *C.MAIN, "checkpoint")
    save_table(progress_slices(stats, width), table, "slice_lo")
    return read_table(spark, table)


#: Groups of matches into which the snapshots of one moment are dealt, so that no task gets all of them.
MATCH_GROUPS = 64


def dedupe_to_table(spark: SparkSession, snapshots: DataFrame, table: str) -> DataFrame:
    """Store one row per snapshot key, its latest version, partitioned by checkpoint.

    Rows of a key share time and match, and rows of a checkpoint share few
    times, so one shuffle by time serves both the choice and the files.
    """
    group = F.pmod(F.xxhash64("matchId"), F.lit(MATCH_GROUPS))
    dealt = snapshots.withColumn("_group", group).repartition("time", "_group")
    best = latest_version(dealt, ["_group", *C.KEY]).select(*snapshots.columns)
    save_table(best, table, "checkpoint", rebalance=False)
    return read_table(spark, table)
