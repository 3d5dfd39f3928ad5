"""Cleaning and marking of the visit log.

The log is landed as it arrives, so one visit can be delivered more than once. Every
step here works on the clean log: one row per ``session_id``, the earliest delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.sources.schemas import SESSIONS

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
MICROS_PER_MINUTE = 60_000_000


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Keep one row per session_id: the delivery with the earliest ``ingested_at``.

    Copies with equal session_id and ingested_at are identical, so any of them will do.
    A top-1-per-key window lets Spark cut each key to one row inside every map task
    before the shuffle on session_id, so a key delivered many times costs one row.
    """
    first = Window.partitionBy("session_id").orderBy(F.col("ingested_at").asc())
    return (
        sessions.withColumn("_delivery", F.row_number().over(first))
        .where(F.col("_delivery") == 1)
        .select(*SESSION_COLUMNS)
    )


def cohort_sessions(sessions: DataFrame, start: dt.datetime) -> DataFrame:
    """Sessions starting at or after ``start``; there is no upper bound."""
    # From text: a timestamp literal would pass through the session's time zone.
    return sessions.where(F.col("session_start") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))


def exclude_sessions(sessions: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop sessions whose id is listed; ids match exactly, a repeated listing drops once."""
    listed = exclusions.select("session_id").where(F.col("session_id").isNotNull())
    return sessions.join(listed, "session_id", "left_anti")


def counted_sessions(clean: DataFrame, exclusions: DataFrame, cohort_start: dt.datetime) -> DataFrame:
    """The sessions that count towards features: in the cohort and not listed."""
    return exclude_sessions(cohort_sessions(clean, cohort_start), exclusions)


def cancelled_trips(clean: DataFrame) -> DataFrame:
    """One row per cancelling session with a trip, over the whole log; repeats kept."""
    return clean.where(F.col("trip_id").isNotNull() & F.col("cancellation")).select(
        "trip_id", F.lit(True).alias("cancellation")
    )


def cancellation_counts(clean: DataFrame) -> DataFrame:
    """Number of cancelling sessions per trip, over the whole log and ignoring exclusions."""
    return cancelled_trips(clean).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_cancel"))


def mark_cancellation_parts(counted: DataFrame, cancel_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counted sessions marked with ``n_cancel``, ``trip_cancelled`` and ``weight``, as
    (browsing part, booked-trip part).

    A session of a trip cancelled n times counts n times downstream (``weight``), the
    booking session included; other sessions count once. Browsing rows (NULL trip_id)
    never match a trip, so they bypass the join: a NULL join key would otherwise send
    the whole browsing log, most of the rows, to a single partition.
    """
    def mark(df: DataFrame) -> DataFrame:
        n = F.coalesce(F.col("n_cancel"), F.lit(0).cast("long"))
        return df.withColumns(
            {"n_cancel": n, "trip_cancelled": n > 0, "weight": F.greatest(n, F.lit(1).cast("long"))}
        )

    browsing = mark(counted.where(F.col("trip_id").isNull()).withColumn("n_cancel", F.lit(0).cast("long")))
    trips = mark(counted.where(F.col("trip_id").isNotNull()).join(cancel_counts, "trip_id", "left"))
    return browsing, trips.select(*browsing.columns)


def mark_cancellations(counted: DataFrame, cancel_counts: DataFrame) -> DataFrame:
    """Every counted session with its cancellation marks (see ``mark_cancellation_parts``)."""
    browsing, trips = mark_cancellation_parts(counted, cancel_counts)
    return browsing.unionByName(trips)


def session_micros(sessions: DataFrame) -> DataFrame:
    """Add ``duration_us``: end minus start in microseconds, NULL without an end."""
    return sessions.withColumn(
        "duration_us", F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    )


def session_minutes(clean: DataFrame) -> DataFrame:
    """Each session's duration in fractional minutes, negative when the end comes first."""
    return session_micros(clean).select(
        "session_id", (F.col("duration_us") / F.lit(float(MICROS_PER_MINUTE))).alias("minutes")
    )


def discount_flags(marked: DataFrame) -> DataFrame:
    """Per counted session, 0/1 discount flags that are 1 only on a live (not cancelled) trip."""
    live = ~F.col("trip_cancelled")
    fd = F.coalesce(F.col("flight_discount"), F.lit(False))
    hd = F.coalesce(F.col("hotel_discount"), F.lit(False))
    return marked.select(
        "session_id",
        F.when(live & (fd | hd), 1).otherwise(0).alias("any_discount"),
        F.when(live & hd, 1).otherwise(0).alias("hotel_discount"),
        F.when(live & fd, 1).otherwise(0).alias("flight_discount"),
    )


def sessions_with_users(counted: DataFrame, users: DataFrame) -> DataFrame:
    """Attach customer attributes to counted sessions, keeping unknown customers."""
    attrs = users.select(
        "user_id",
        F.lit(True).alias("user_found"),
        "gender",
        "home_country",
        "home_city",
        "home_airport",
        "birthdate",
        "sign_up_date",
    )
    return (
        counted.select("session_id", "user_id")
        .join(attrs, "user_id", "left")
        .withColumn("user_found", F.coalesce(F.col("user_found"), F.lit(False)))
        .select(
            "session_id", "user_id", "user_found", "gender", "home_country", "home_city",
            "home_airport", "birthdate", "sign_up_date",
        )
    )


def monthly_engagement(counted: DataFrame, active: DataFrame) -> DataFrame:
    """Per active customer and calendar month of their counted sessions: sessions, page
    clicks, minutes on site, booking sessions (with a trip, not a cancellation) and
    cancellation sessions.

    ``active`` holds the user_id of the customers to report. The counts are rolled up per
    (customer, month) with partial aggregation in every map task, so a customer with a
    very long history adds one row per month and task to the shuffle; only then is the
    small result restricted to the active customers.
    """
    cancelled = F.coalesce(F.col("cancellation"), F.lit(False))
    monthly = (
        session_micros(counted)
        .groupBy("user_id", F.date_trunc("month", F.col("session_start")).cast("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("page_clicks"), F.lit(0).cast("long")).alias("page_clicks"),
            F.coalesce(F.sum("duration_us"), F.lit(0).cast("long")).alias("_us"),
            F.count(F.when(F.col("trip_id").isNotNull() & ~cancelled, 1)).alias("bookings"),
            F.count(F.when(cancelled, 1)).alias("cancellations"),
        )
    )
    return monthly.join(active.select("user_id"), "user_id", "left_semi").select(
        "user_id",
        "month",
        "sessions",
        "page_clicks",
        (F.col("_us") / F.lit(float(MICROS_PER_MINUTE))).alias("minutes"),
        "bookings",
        "cancellations",
    )
