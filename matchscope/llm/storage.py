"""Intermediate tables of the corpus operators, in the cluster's shared folder.

A table written here cuts the lineage of what is read back from it, so a lost
executor costs only the tasks that follow. The folder is the one named by
``spark.checkpoint.dir``. Only a session whose master is one local process
may do without that setting; it then gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors of this session can read and write."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A fresh folder for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_root(spark)}/corpus/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                fs.delete(path, True)
                self._written.discard(name)
