"""Load checkpoint folders of ``;``-separated CSV exports.

Exports arrive as one folder per checkpoint (``300``, ``600`` … ``END``, or
``checkpoint=300`` style), each holding CSV files with a header line.

* :func:`read_snapshot_csv` reads one folder with the declared schema and
  refuses files whose header differs. (:mod:`matchscope.sources.delivery`
  reads dirty folders, binding fields by each file's own header.)
* :func:`read_inferred_folders` reproduces per-folder type inference: each
  folder is read with types inferred from its own values, so the same column
  can come back as an integer in one checkpoint and a double in another.
  It costs an extra pass per folder and is kept for comparison with old loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.session import list_subfolders


def folder_checkpoint(folder: str) -> str:
    """The checkpoint a folder holds: its name, or the value of a ``key=value`` name."""
    return folder.split("=", 1)[1] if "=" in folder else folder


def read_snapshot_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """One folder (or glob) of ``;``-separated exports with a header.

    By default the declared raw schema is used and each file's header must
    name the columns (a file with reordered or renamed columns fails instead
    of being misread); ``infer=True`` takes types from the values instead.
    """
    reader = spark.read.option("header", True).option("sep", ";")
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(C.RAW_SCHEMA).option("enforceSchema", False).csv(path)


def read_inferred_folders(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each checkpoint folder read with its own inferred schema, keyed by checkpoint."""
    out = {}
    for folder in list_subfolders(spark, root):
        df = (spark.read.option("header", True).option("sep", ";").option("inferSchema", True)
              .csv(f"{root.rstrip('/')}/{folder}"))
        out[folder_checkpoint(folder)] = df
    return out


def union_inferred(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """The given columns of every folder, cast to their declared types and stacked with the checkpoint."""
    parts = [df.select(*[F.col(c).try_cast(C.RAW_TYPES[c]).alias(c) for c in columns])
             .withColumn("checkpoint", F.lit(cp)) for cp, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
