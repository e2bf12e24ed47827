"""Reading the input tables and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PARQUET_SUFFIX = ".parquet"


def table_path(table_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``table_dir`` (``<name>.parquet``, a file or a folder)."""
    return f"{table_dir.rstrip('/')}/{name}{PARQUET_SUFFIX}"


def stream_path(table_dir: str, name: str) -> str:
    """Table ``name`` for a streaming reader. Such a reader takes a folder, and a single file only when
    a pattern names it; this pattern matches nothing but the table, stored either way."""
    return f"{table_path(table_dir, name)[:-1]}[{PARQUET_SUFFIX[-1]}]"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; the scan is columnar, so later selects and filters push down."""
    return spark.read.parquet(table_path(table_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs that must write intermediate tables or model folders put them under this folder, which on a
    cluster is shared storage every executor can reach. It is an error when neither is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs on one machine, so a private folder is shared by every task.
        configured = tempfile.mkdtemp(prefix="clickcast-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/clickcast/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be checked with the os module."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    if jvm is None:
        return os.path.exists(local_path(path))
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n``, ascending, of the folders ``<folder>/<name>=<n>`` that a job finished writing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there afterwards.

    Used where a job reads the same derived rows more than once; it cuts the lineage, so a lost
    executor never forces the rows to be derived again.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
