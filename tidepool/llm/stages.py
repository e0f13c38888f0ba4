"""Intermediate tables of multi-step operators.

A step's result is written as Parquet to the shared checkpoint folder and read
again, which cuts the lineage: a lost executor costs the tasks it held, not
the steps before.  Shuffle files of a step go when its table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stages:
    """The intermediate tables of one run of one operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._count = 0

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a step's rows and read them back."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            writer = df.write.option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.stage_path = path
        return out

    def drop(self, *kept: DataFrame) -> None:
        """Delete tables that keep() of this run has written and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for df in kept:
            path = jvm.org.apache.hadoop.fs.Path(df.stage_path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
