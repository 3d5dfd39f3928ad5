"""Intermediate tables under the cluster's shared checkpoint folder.

A staged table cuts the lineage and survives lost executors. Each run stages under its own
new folder names and can drop, as soon as they are no longer needed, the tables that it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.session import scratch_path


#: Delete the shuffle files of a query when it ends, instead of at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")  # later steps read the table, not the shuffles behind it
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((out, path))
        return out

    def drop(self, *frames: DataFrame) -> None:
        """Delete tables that this run staged and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for df, name in [made for made in self._made if any(made[0] is f for f in frames)]:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)
        self._made = [made for made in self._made if not any(made[0] is f for f in frames)]
