"""Intermediate tables of one run, written to the cluster's shared folder and removed when done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.sources.tables import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A private folder under the shared checkpoint folder for one run of one job.

    ``save`` writes a DataFrame once and returns it read back, so later steps don't derive it again
    and a lost executor costs only its own tasks. ``drop`` removes tables that no later step reads;
    only folders written by this workspace can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, job)
        self._saved: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def path(self, name: str) -> str:
        """A new path inside the workspace, for files that a job writes itself."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
        """``df`` written and read back. With ``free_shuffles``, the shuffle files behind it go at once
        instead of when Spark's driver next collects garbage."""
        path = self.path(name)
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        if free_shuffles:
            self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            if free_shuffles:
                self.spark.conf.unset(FREE_SHUFFLES) if before is None else self.spark.conf.set(FREE_SHUFFLES, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved[id(saved)] = (saved, path)
        return saved

    def drop(self, *frames: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for df in frames:
            _, path = self._saved.pop(id(df))
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
