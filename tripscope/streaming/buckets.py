"""Tables kept in hashed buckets, so that an update reads and writes only the buckets it touches.

Every update writes its buckets to a new folder and then a small state file that names the
current folder of each bucket. An update that is repeated after a stop starts from the state
before it and so has the same result.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64  # fixed for as long as the stored tables are in use


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """The buckets that the rows' keys fall into, at most BUCKETS numbers."""
    return sorted(r[0] for r in rows.select(bucket_of(key)).distinct().collect())


def file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class BucketedTable:
    """Rows with a key, one update per batch number. Keep the object between batches: it deletes
    the folders that it wrote itself once the batch that replaced them can no longer be repeated."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Current folder of every bucket that has rows, after the last complete batch (before the given one)."""
        fs, states = file_system(self.spark, f"{self.path}/_state")
        if not fs.exists(states):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(states) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
        batches = [b for b in (int(name.removeprefix("batch=")) for name in names) if before is None or b < before]
        if not batches:
            return {}
        text = self.spark.read.text(f"{self.path}/_state/batch={max(batches)}").first()[0]
        return {int(b): folder for b, folder in json.loads(text).items()}

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given buckets, or all, as of the last complete batch (before the given one)."""
        folders = [folder for b, folder in self._folders(before).items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def update(self, batch_id: int, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of the keys in ``touched`` by what ``change`` makes of their rows."""
        buckets = buckets_of(touched, self.key)
        before = self._folders(batch_id)
        rows = change(self.read(buckets, batch_id))
        columns = self.spark.createDataFrame([], self.schema).columns
        folder = f"{self.path}/data/{batch_id}-{uuid.uuid4().hex}"
        rows.select(*columns, bucket_of(self.key).alias("bucket")).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        fs, written = file_system(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(written)]
        new = {int(name.removeprefix("bucket=")): f"{folder}/{name}" for name in names if name.startswith("bucket=")}
        after = {b: f for b, f in before.items() if b not in buckets} | new
        state = self.spark.createDataFrame([(json.dumps(after),)], "state string").coalesce(1)
        state.write.mode("overwrite").text(f"{self.path}/_state/batch={batch_id}")

        for old in self._replaced:  # by the batch before, which is complete now
            fs, p = file_system(self.spark, old)
            fs.delete(p, True)
        self._made = self._made - self._replaced | set(new.values())
        self._replaced = self._made & (set(before.values()) - set(after.values()))

    def replace(self, batch_id: int, touched: DataFrame, fresh: DataFrame) -> None:
        """Put ``fresh`` in place of the rows whose keys are in ``touched``."""
        keys = touched.select(self.key).distinct()
        self.update(batch_id, keys, lambda rows: rows.join(keys, self.key, "left_anti").unionByName(fresh.select(*rows.columns)))
