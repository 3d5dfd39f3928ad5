"""Load the input tables with their declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. The declared schema is
enforced: the stored schema must carry exactly the declared columns and types, otherwise
loading fails before any job runs. Only footers are read for the check; the scan itself
is lazy, so column pruning and filter pushdown still reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripscope.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless ``stored`` has exactly the declared names and types."""
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, dtype in want.items():
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != dtype:
            problems.append(f"{col} is {have[col].simpleString()}, declared {dtype.simpleString()}")
    problems += [f"unexpected column {col}" for col in have if col not in want]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, failing on a mismatch."""
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class TravelTables:
    """The five inputs of the segmentation."""

    sessions: DataFrame
    users: DataFrame
    flights: DataFrame
    hotels: DataFrame
    session_exclusions: DataFrame


def load_tables(spark: SparkSession, root: str) -> TravelTables:
    """Read all five input tables from ``root``."""
    return TravelTables(
        sessions=read_table(spark, root, "sessions"),
        users=read_table(spark, root, "users"),
        flights=read_table(spark, root, "flights"),
        hotels=read_table(spark, root, "hotels"),
        session_exclusions=read_table(spark, root, "session_exclusions"),
    )
