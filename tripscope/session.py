"""Session settings the jobs rely on, and where durable intermediate data goes."""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime sizes: it turns a
# join into a broadcast only when the measured side is small, splits skewed partitions
# (a customer or trip holding a large share of the rows), and coalesces tiny partitions,
# up to a size that leaves room for the feature rollup, which holds many times what it reads.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
LOG_BYTES_PER_PARTITION = 8 << 20


def tune_session(spark: SparkSession, log: str | None = None) -> SparkSession:
    """Apply the adaptive settings to the session (runtime SQL settings only).

    ``log`` is the path of the visit log. The number of shuffle partitions is raised with its
    size, so that a task's share of the log, and the memory for it, stays the same.
    """
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    if log is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
        size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size / LOG_BYTES_PER_PARTITION))
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the session's ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, since its
    only executor is this machine; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tripscope-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_path(spark: SparkSession, name: str) -> str:
    """Where a published table, saved model or stream state lives.

    Under the folder in ``spark.tripscope.outputDir`` each name has one place, so a later
    run replaces or resumes an earlier one. Without the setting, each call gets a new folder.
    """
    root = spark.conf.get("spark.tripscope.outputDir", None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
