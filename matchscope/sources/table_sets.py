"""Tables that are replaced together.

Each run writes all tables of a set into a folder of its own and then adds one
small file that makes the run the current one. Readers follow the newest such
file, so they see the tables of one run only, and a run that stops halfway
changes nothing. Earlier runs stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchscope.session import path_exists
from matchscope.sources.tables import declared_schema, table_path, write_partitioned


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class TableSet:
    """A named set of tables in the session's warehouse; one writer at a time."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = table_path(spark, name)

    def runs(self) -> list[str]:
        """Folders of all finished runs, oldest first."""
        if not path_exists(self.spark, f"{self.path}/_finished"):
            return []
        folder, fs = _file_system(self.spark, f"{self.path}/_finished")
        return [name.split(".", 1)[1] for name in sorted(f.getPath().getName() for f in fs.listStatus(folder))]

    def new_run(self) -> "TableSetRun":
        return TableSetRun(self, uuid.uuid4().hex)

    def read(self, table: str) -> DataFrame:
        """A table of the newest finished run."""
        finished = self.runs()
        if not finished:
            raise FileNotFoundError(f"no finished run under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{finished[-1]}/{table}")


class TableSetRun:
    """Tables being written; nobody reads them through the set before :meth:`finish`."""

    def __init__(self, tables: TableSet, run: str):
        self.tables, self.run = tables, run

    def write(self, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
        """Write one table and return it as read back, with the column types of ``df``."""
        folders = [partition_by] if partition_by else []
        path = f"{self.tables.path}/{self.run}/{table}"
        write_partitioned(df, path, folders)
        return self.tables.spark.read.schema(T.StructType(declared_schema(df.schema, folders).fields)).parquet(path)

    def finish(self) -> None:
        """Make this run the current one, by creating its file in one step."""
        place = len(self.tables.runs()) + 1
        path, fs = _file_system(self.tables.spark, f"{self.tables.path}/_finished/{place:09d}.{self.run}")
        fs.create(path, False).close()
