"""Where jobs keep state: streaming checkpoints, staging folders, exports.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor or a restarted driver finds
it again. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_SUBDIR = "matchscope"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints (used by deep tree learners) at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + f"/{STATE_SUBDIR}/rdd")


def state_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named job's durable state."""
    return "/".join([checkpoint_root(spark), STATE_SUBDIR, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under the job-state root."""
    return state_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (driver-side listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and not st.getPath().getName().startswith(("_", "."))
    )


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created under the job-state root (and nothing else)."""
    root = state_path(spark, "staging")
    if not path.startswith(root + "/"):
        raise ValueError(f"refusing to delete {path}: not a staging folder of this library")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class Staged:
    """Rows written once to a fresh Parquet folder under the shared state root.

    Reading them back gives a DataFrame whose lineage starts at that folder,
    which cuts it from the tables it was computed from (so those tables can
    be overwritten). Use as a context manager: the folder is removed on exit.
    """

    def __init__(self, df):
        self.spark = df.sparkSession
        self.path = fresh_path(self.spark, "staging")
        df.write.mode("errorifexists").parquet(self.path)

    def read(self):
        return self.spark.read.parquet(self.path)

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        remove_own_folder(self.spark, self.path)
        return False
