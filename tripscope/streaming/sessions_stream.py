"""Streaming maintenance of the clean visit log and the tables built on it.

Sessions are read as a file stream in arrival order. Each micro-batch goes through
``foreachBatch``:

1. it keeps the earliest delivery of each session_id in the batch and drops ids already
   in the clean log. The log is stored by bucket of the customer, and copies of a session
   share their customer, so only the buckets of the batch's customers are read;
2. it writes the new sessions to ``clean/batch=<id>``, replacing that folder, so a batch
   replayed after a restart rewrites exactly its own output;
3. derived tables are recomputed for the customers or trips that the batch touches, and
   only their buckets are rewritten (see ``buckets``).

Progress lives in the stream's checkpoint folder; together with the repeatable writes a
stop and restart at any point neither loses nor double counts a session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripscope.config import DEFAULT, SegmentationConfig
from tripscope.operators import segments as seg_ops
from tripscope.operators import sessions as sess_ops
from tripscope.plans.segmentation import Segmentation
from tripscope.session import checkpoint_root
from tripscope.sources.schemas import SESSIONS
from tripscope.sources.tables import TravelTables
from tripscope.streaming.buckets import BucketedTable, bucket_of, buckets_of, file_system

CLEAN = "clean"


def _stored_schema() -> StructType:
    return StructType([*SESSIONS.fields, *StructType.fromDDL("replaces boolean, batch int, bucket int").fields])


def read_clean(spark: SparkSession, state: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The clean log written so far, optionally only from batches before ``before`` or in some customer buckets."""
    path = f"{state}/{CLEAN}"
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], SESSIONS)
    df = spark.read.schema(_stored_schema()).parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    if buckets is not None:
        df = df.where(F.col("bucket").isin(buckets))
    return sess_ops.deduplicate_sessions(df.drop("replaces", "batch", "bucket"))


def append_new_sessions(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Write the batch's sessions that are new to the clean log, or delivered earlier than the
    copy in it; return the new ones (as written).

    Copies of a session differ only in ``ingested_at``, so an earlier copy replaces the
    stored row, in ``read_clean``, without a change to the tables built on it.
    """
    earliest = sess_ops.deduplicate_sessions(batch)
    known = read_clean(spark, state, batch_id, buckets_of(batch, "user_id"))
    seen = known.select("session_id", F.col("ingested_at").alias("_seen"))
    new = (
        earliest.join(seen, "session_id", "left")
        .where(F.col("_seen").isNull() | (F.col("ingested_at") < F.col("_seen")))
        .select(*[f.name for f in SESSIONS.fields], F.col("_seen").isNotNull().alias("replaces"), bucket_of("user_id").alias("bucket"))
    )
    target = f"{state}/{CLEAN}/batch={batch_id}"
    new.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    return spark.read.schema(new.schema).parquet(target).where(~F.col("replaces")).drop("replaces", "bucket")


def sessions_stream(
    spark: SparkSession, source: str, glob: str | None = "sessions*.parquet", max_files: int = 1
) -> DataFrame:
    """The landing folder as a stream of sessions with the declared schema; ``glob`` limits the file names."""
    reader = spark.readStream.schema(SESSIONS).option("maxFilesPerTrigger", max_files)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)


def run(spark: SparkSession, source: str, state: str, handler: Callable[[DataFrame, int], None],
        glob: str | None = "sessions*.parquet", max_files: int = 1) -> None:
    """Process everything currently in ``source`` and stop (restartable)."""
    query = (
        sessions_stream(spark, source, glob, max_files)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- the jobs ---------------------------------------------------------------------------------


def dedup_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_sessions(spark, batch, batch_id, state)

    return handle


TRIP_STATUS = "trip_status"
TRIP_STATUS_SCHEMA = (
    "trip_id string, sessions bigint, cancelling_sessions bigint, cancelled boolean, "
    "first_session_start timestamp_ntz, last_session_start timestamp_ntz"
)


def trip_status_handler(spark: SparkSession, state: str) -> Callable[[DataFrame, int], None]:
    """Per trip: sessions, cancelling sessions, first and last start; merged incrementally."""
    table = BucketedTable(spark, f"{state}/{TRIP_STATUS}", "trip_id", TRIP_STATUS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_new_sessions(spark, batch, batch_id, state).where(F.col("trip_id").isNotNull())
        delta = new.groupBy("trip_id").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("cancellation"), 1)).alias("cancelling_sessions"),
            F.min("session_start").alias("first_session_start"),
            F.max("session_start").alias("last_session_start"),
        )

        def merge(rows: DataFrame) -> DataFrame:
            return rows.drop("cancelled").unionByName(delta).groupBy("trip_id").agg(
                F.sum("sessions").alias("sessions"),
                F.sum("cancelling_sessions").alias("cancelling_sessions"),
                F.min("first_session_start").alias("first_session_start"),
                F.max("last_session_start").alias("last_session_start"),
            ).withColumn("cancelled", F.col("cancelling_sessions") > 0)

        table.update(batch_id, delta, merge)

    return handle


ENGAGEMENT = "engagement_totals"
ENGAGEMENT_SCHEMA = (
    "user_id bigint, total_number_of_sessions bigint, total_number_of_page_clicks bigint, "
    "total_session_duration_in_minutes double"
)


TRIP_USERS = "trip_users"
TRIP_USERS_SCHEMA = "trip_id string, user_id bigint, cancelling_sessions bigint"


class _Refresh:
    """The segmentation stages of just the customers whose rows a batch can change.

    These are the customers with new sessions, and those whose trips received a new cancelling
    session, as their earlier sessions now count more often. An index from trips to customers
    finds them without reading the log."""

    def __init__(self, spark: SparkSession, state: str, static: TravelTables, cfg: SegmentationConfig):
        self.spark, self.state, self.static, self.cfg = spark, state, static, cfg
        self.trips = BucketedTable(spark, f"{state}/{TRIP_USERS}", "trip_id", TRIP_USERS_SCHEMA)
        checkpoint_root(spark)

    def add(self, batch: DataFrame, batch_id: int) -> tuple[Segmentation, DataFrame]:
        new = append_new_sessions(self.spark, batch, batch_id, self.state)
        booked = new.where(F.col("trip_id").isNotNull())
        delta = booked.groupBy("trip_id", "user_id").agg(F.count(F.when(F.col("cancellation"), 1)).alias("cancelling_sessions"))
        self.trips.update(batch_id, delta, lambda rows: rows.unionByName(delta).groupBy("trip_id", "user_id").agg(
            F.sum("cancelling_sessions").alias("cancelling_sessions")))

        cancelled = booked.where("cancellation").select("trip_id").distinct()
        fellow = self.trips.read(buckets_of(cancelled, "trip_id")).join(cancelled, "trip_id", "left_semi").select("user_id")
        touched = new.select("user_id").unionByName(fellow).distinct().checkpoint(eager=True)

        sessions = read_clean(self.spark, self.state, buckets=buckets_of(touched, "user_id")).join(touched, "user_id", "left_semi")
        own = sessions.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
        cancels = self.trips.read(buckets_of(own, "trip_id")).groupBy("trip_id").agg(F.sum("cancelling_sessions").alias("n_cancel"))
        flights, hotels = (t.join(own, "trip_id", "left_semi") for t in (self.static.flights, self.static.hotels))
        tables = TravelTables(sessions, self.static.users, flights, hotels, self.static.session_exclusions)
        return Segmentation(tables, self.cfg, sessions_are_clean=True, cancel_counts=cancels.where("n_cancel > 0")), touched


def engagement_handler(spark: SparkSession, state: str, static: TravelTables,
                       cfg: SegmentationConfig = DEFAULT) -> Callable[[DataFrame, int], None]:
    """Session, click and minute totals over every customer's trip rows (no filters)."""
    table = BucketedTable(spark, f"{state}/{ENGAGEMENT}", "user_id", ENGAGEMENT_SCHEMA)
    refresh = _Refresh(spark, state, static, cfg)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seg, touched = refresh.add(batch, batch_id)
        totals = seg.trip_parts.all_rows().groupBy("user_id").agg(
            F.coalesce(F.sum("number_of_sessions_per_trip"), F.lit(0)).cast("long").alias("total_number_of_sessions"),
            F.coalesce(F.sum("number_of_page_click_per_trip"), F.lit(0)).cast("long").alias("total_number_of_page_clicks"),
            (F.coalesce(F.sum("minutes_centi"), F.lit(0)) / F.lit(100.0)).alias("total_session_duration_in_minutes"),
        )
        table.replace(batch_id, touched, totals)

    return handle


SEGMENTS = "customer_segments"


def segments_handler(spark: SparkSession, state: str, static: TravelTables,
                     cfg: SegmentationConfig = DEFAULT) -> Callable[[DataFrame, int], None]:
    """The segmentation table, recomputed for the customers each batch touches."""
    table = BucketedTable(spark, f"{state}/{SEGMENTS}", "user_id", seg_ops.SEGMENTS_DDL)
    refresh = _Refresh(spark, state, static, cfg)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seg, touched = refresh.add(batch, batch_id)
        table.replace(batch_id, touched, seg.customer_segments)

    return handle


def record_as_of(spark: SparkSession, state: str, as_of: dt.date) -> None:
    spark.createDataFrame([(as_of.isoformat(),)], "as_of string").coalesce(1).write.mode("overwrite").text(
        f"{state}/_as_of"
    )
