"""The segmentation job: raw tables in, one row per active customer out.

Stages, each a lazy DataFrame built from the previous ones:

1. clean sessions: one row per session_id (earliest delivery);
2. cancellation counts per trip over the whole log;
3. counted sessions: cohort start on, exclusion list applied, marked with how often
   each counts because of cancellations;
4. trip groups (the rollup) and the combined flight and hotel bookings;
5. trip groups joined to bookings and to the customer's profile, with prices,
   distances and routes;
6. the 52 features per customer, then the labels and scores.

Nothing is cached between stages: each output is one plan, and Catalyst prunes every
column and aggregate the output does not need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripscope.config import DEFAULT, SegmentationConfig
from tripscope.operators import customers, features, history, reservations, segments, sessions, trips
from tripscope.session import scratch_path, tune_session
from tripscope.sources.export import read_table as read_written
from tripscope.sources.export import temporary_table, write_table
from tripscope.sources.schemas import SESSIONS
from tripscope.sources.tables import TravelTables, load_tables, table_path


class Segmentation:
    """Lazily built stages of the segmentation over one set of input tables."""

    def __init__(
        self,
        tables: TravelTables,
        cfg: SegmentationConfig = DEFAULT,
        sessions_are_clean: bool = False,
        cancel_counts: DataFrame | None = None,
        clean_path: str | None = None,
    ):
        """``sessions_are_clean`` skips de-duplication for a log that already holds one
        row per session_id. ``cancel_counts`` (trip_id, n_cancel) stands in for the log's own
        cancellations where it holds only some customers' sessions, as in incremental refreshes."""
        self.tables = tables
        self.cfg = cfg
        self.sessions_are_clean = sessions_are_clean
        self.known_cancel_counts = cancel_counts
        self.clean_path = clean_path

    @classmethod
    def from_path(
        cls, spark: SparkSession, root: str, cfg: SegmentationConfig = DEFAULT, clean_path: str | None = None
    ) -> "Segmentation":
        tune_session(spark, table_path(root, "sessions"))
        return cls(load_tables(spark, root), cfg, clean_path=clean_path)

    def snapshot(self, as_of: dt.date) -> "Segmentation":
        """The segmentation as it stood at the start of ``as_of``: later sessions are unknown to it."""
        midnight = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
        known = self.clean_sessions.where(F.col("session_start") < midnight)
        return Segmentation(replace(self.tables, sessions=known), replace(self.cfg, as_of=as_of), sessions_are_clean=True)

    def write_snapshots(self, path: str, dates: tuple[dt.date, ...], columns: list[str], whole: bool = False) -> StructType:
        """Write user_id and ``columns`` of every date's ``snapshot`` to ``path``, partitioned by as_of.

        All dates share one pass over the log. With ``whole``, the segmentation over the whole log is
        added with as_of NULL, unless it is the same as the last date's. Returns the schema without as_of.
        """
        spark = self.tables.sessions.sparkSession
        limits = [*dates, None] if whole else [*dates]
        log = self.clean_sessions.drop("ingested_at").withColumn("first", history.first_known(limits))
        with temporary_table(spark, log, scratch_path(spark, "snapshot_log")) as clean:
            if whole and dates[-1] == self.cfg.as_of and clean.where(F.col("first") == len(dates)).isEmpty():
                limits = [*dates]
            n = len(limits)
            counted = sessions.counted_sessions(clean, self.tables.session_exclusions, self.cfg.cohort_start).where(F.col("first").isNotNull())
            rows = trips.with_bookings(history.booked_groups(clean, counted, n), self.reservations)
            homes = self.tables.users.select("user_id", "home_city", "home_airport_lat", "home_airport_lon")
            measured = trips.trip_measures(rows, homes, self.cfg.earth_radius_km).select(*history.MEASURES)
            with (
                temporary_table(spark, measured, scratch_path(spark, "snapshot_trips")) as booked,
                temporary_table(spark, history.browsing_sums(counted), scratch_path(spark, "snapshot_visits")) as browsing,
            ):
                sums = history.feature_sums(booked, browsing, n, self.cfg.min_sessions)
                profiles = reduce(DataFrame.unionByName, [
                    customers.customer_profile(self.tables.users, date or self.cfg.as_of, self.cfg.min_age)
                    .select(*features.PROFILE_COLUMNS, F.lit(at).alias("at"), F.lit(date).cast("date").alias("as_of"))
                    for at, date in enumerate(limits)])
                table = features.with_profiles(sums, profiles, ["user_id", "at"], "as_of")
                table = segments.add_segments(table, self.cfg, "as_of").select("user_id", *columns, "as_of")
                table.write.partitionBy("as_of").parquet(path)
        return table.drop("as_of").schema

    @cached_property
    def clean_sessions(self) -> DataFrame:
        if self.sessions_are_clean:
            return self.tables.sessions
        clean = sessions.deduplicate_sessions(self.tables.sessions)
        if self.clean_path is None:
            return clean
        spark = clean.sparkSession
        write_table(clean, self.clean_path)
        return read_written(spark, self.clean_path, SESSIONS)

    @cached_property
    def cancel_counts(self) -> DataFrame:
        if self.known_cancel_counts is not None:
            return self.known_cancel_counts
        return sessions.cancellation_counts(self.clean_sessions)

    @cached_property
    def counted_sessions(self) -> DataFrame:
        return sessions.counted_sessions(self.clean_sessions, self.tables.session_exclusions, self.cfg.cohort_start)

    @cached_property
    def marked_parts(self) -> tuple[DataFrame, DataFrame]:
        return sessions.mark_cancellation_parts(self.counted_sessions, self.cancel_counts)

    @cached_property
    def marked_sessions(self) -> DataFrame:
        browsing, booked = self.marked_parts
        return browsing.unionByName(booked)

    @cached_property
    def active_users(self) -> DataFrame:
        """Known adults with enough counted sessions, from the log and the profiles alone."""
        totals = self.marked_sessions.groupBy("user_id").agg(F.sum("weight").alias("total_number_of_sessions"))
        active = totals.where(F.col("total_number_of_sessions") >= self.cfg.min_sessions)
        return active.join(self.profiles.select("user_id"), "user_id", "left_semi")

    @cached_property
    def trip_parts(self) -> trips.UserTrips:
        return trips.user_trip_parts(*self.marked_parts)

    @cached_property
    def reservations(self) -> DataFrame:
        return reservations.reservations(self.tables.flights, self.tables.hotels)

    @cached_property
    def trip_rows(self) -> DataFrame:
        return trips.trips_with_reservations(self.trip_parts, self.reservations)

    @cached_property
    def profiles(self) -> DataFrame:
        return customers.customer_profile(self.tables.users, self.cfg.as_of, self.cfg.min_age)

    @cached_property
    def measured_trips(self) -> DataFrame:
        homes = self.profiles.select("user_id", "home_city", "home_airport_lat", "home_airport_lon")
        return trips.trip_measures(self.trip_rows, homes, self.cfg.earth_radius_km)

    def features(self, approximate_distinct: bool = False) -> DataFrame:
        return features.customer_features(
            self.measured_trips, self.profiles, self.cfg.min_sessions, approximate_distinct
        )

    @cached_property
    def customer_features(self) -> DataFrame:
        return self.features()

    @cached_property
    def customer_segments(self) -> DataFrame:
        return segments.add_segments(self.customer_features, self.cfg)
