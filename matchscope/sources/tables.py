"""Reading and writing snapshot tables.

Stored tables are Parquet, partitioned by a low-cardinality column
(``checkpoint`` or ``slice_lo``) so that a scan of one checkpoint or one
slice reads only its folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchscope import columns as C
from matchscope.operators.cohorts import long_matches
from matchscope.session import path_exists


def load_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_parquet(spark, data_dir, "snapshots")


def table_path(spark: SparkSession, name: str) -> str:
    """Where a stored table lives: a folder named after it in the session's warehouse."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name}"


def declared_schema(schema: T.StructType, partition_by: list[str]) -> T.StructType:
    """The schema in the order in which a partitioned table is read: partition columns last."""
    return T.StructType([f for f in schema if f.name not in partition_by]
                        + [schema[c] for c in partition_by])


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table with the column types it was saved with, also if it has no rows."""
    path = table_path(spark, name)
    if not path_exists(spark, f"{path}.schema"):
        return spark.read.parquet(path)
    stated = spark.read.text(f"{path}.schema").first()[0]
    return spark.read.schema(T.StructType.fromJson(json.loads(stated))).parquet(path)


def save_table(df: DataFrame, name: str, partition_by: list[str] | str | None = None,
               mode: str = "overwrite", rebalance: bool = True) -> str:
    """Create or replace a Parquet table in the warehouse folder; returns its name.

    Tables are written by path, so a new session (with a fresh catalog) can
    replace a table that an earlier one wrote. The table is also registered
    as a temporary view of the same name for SQL access.
    """
    spark = df.sparkSession
    folders = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    path = table_path(spark, name)
    write_partitioned(df, path, folders, mode, rebalance)
    stated = json.dumps(declared_schema(df.schema, folders).jsonValue())
    spark.createDataFrame([(stated,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}.schema")
    read_table(spark, name).createOrReplaceTempView(name)
    return name


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists",
                      rebalance: bool = True) -> None:
    """Write Parquet with a folder per value of ``partition_by``.

    Rows of one folder meet in few tasks, so that it gets few files; large folders are split.
    Without ``rebalance`` the rows must lie that way already, which saves a shuffle.
    """
    if partition_by:
        (df.hint("rebalance", *partition_by) if rebalance else df).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def scan_table(spark: SparkSession, table: str, checkpoint: str | None = None) -> DataFrame:
    """A stored table, or one checkpoint of it (a partition filter)."""
    df = read_table(spark, table)
    if checkpoint is not None:
        df = df.where(F.col("checkpoint") == F.lit(str(checkpoint)))
    return df


def read_slice(spark: SparkSession, table: str, start_pct: int, min_duration: int = C.MIN_DURATION) -> DataFrame:
    """One stored progress slice (partition ``slice_lo = start``) of long matches."""
    return long_matches(read_table(spark, table).where(F.col("slice_lo") == F.lit(int(start_pct))), min_duration)


def export_csv(df: DataFrame, path: str, partition_by: str = "checkpoint") -> str:
    """Write rows as comma-separated CSV with a header, one folder per checkpoint.

    The files hold every column, ``partition_by`` too. Fails when the target
    exists. Text keeps its leading and trailing spaces, and timestamps keep
    their microseconds, so that values read back unchanged.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"export target already exists: {path}")
    (df.withColumn("folder", F.col(partition_by)).hint("rebalance", "folder")
     .write.mode("errorifexists").partitionBy("folder")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))
    return path


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`export_csv` back with a declared schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("enforceSchema", False)
            .csv(path).drop("folder"))
