"""Writing output tables and reading them back with their declared schemas.

Every write replaces the folder's previous contents. A table written here is also the
way to cut a long lineage: later jobs read the files instead of recomputing the plan,
which keeps a lost executor from forcing a rerun of the whole segmentation.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

RUN_INFO = "_run"
# Quotes inside a value are doubled, so backslashes, quotes and line breaks survive. NULL is
# written as \N, which tells it from an empty text.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` in ``fmt`` ('parquet' or 'csv'), replacing earlier output."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue='""').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue="", mode="FAILFAST").csv(path)
    return spark.read.schema(schema).parquet(path)


@contextmanager
def temporary_table(spark: SparkSession, df: DataFrame, path: str) -> Iterator[DataFrame]:
    """``df`` written to ``path``, a new folder, and read back; the folder is deleted afterwards."""
    df.write.mode("errorifexists").parquet(path)
    try:
        yield read_table(spark, path, df.schema)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether an earlier run has written something to ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def record_run(spark: SparkSession, path: str, **info: object) -> None:
    """Store run parameters (such as as_of) in ``<path>/_run`` beside the data files;
    readers skip folders whose name starts with an underscore."""
    text = json.dumps({k: (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v) for k, v in info.items()})
    spark.createDataFrame([(text,)], "run string").coalesce(1).write.mode("overwrite").text(f"{path}/{RUN_INFO}")


def read_run(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(f"{path}/{RUN_INFO}").collect()
    return json.loads(rows[0][0]) if rows else {}


def two_place_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given double columns to decimal(38,2) so a text export keeps two places."""
    return df.withColumns({c: F.col(c).cast("decimal(38,2)") for c in columns})


def export_and_verify(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    two_place: list[str] | None = None,
) -> DataFrame:
    """Write ``df``, read it back with ``schema`` and fail if the row counts differ.

    ``df`` should be cheap to count (a written table), since it is counted once more.
    """
    out = two_place_text(df, two_place) if (fmt == "csv" and two_place) else df
    write_table(out, path, fmt)
    back = read_table(spark, path, schema, fmt)
    if fmt == "csv" and two_place:
        back = back.withColumns({c: F.col(c).cast(DoubleType()) for c in two_place})
    written, expected = back.count(), df.count()
    if written != expected:
        raise RuntimeError(f"export to {path}: read back {written} rows, expected {expected}")
    return back
