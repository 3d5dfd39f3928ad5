"""Data-quality checks on the raw inputs, and the click-outlier finder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import demographics as demo
from tripscope.functions.text import HOTEL_NAME_SEPARATOR
from tripscope.sources.tables import TravelTables

# The checks of the quality report, in report order.
CHECKS = (
    "session_repeat_copies",
    "session_end_missing",
    "session_end_before_start",
    "session_unknown_user",
    "trip_without_booking",
    "booking_without_session",
    "hotel_nonpositive_nights",
    "hotel_name_without_separator",
    "user_minor",
    "user_gender_unknown",
    "user_country_unknown",
    "exclusion_not_in_log",
)
KNOWN_GENDERS = ("F", "M", "O")
KNOWN_COUNTRIES = ("usa", "canada", "other")


def unmatched_trips(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Trip ids in the visit log but in no booking ('sessions_only'), or booked but never
    visited ('bookings_only'). Both sides are reduced to distinct ids before one full
    outer join on trip_id."""
    visited = sessions.where(F.col("trip_id").isNotNull()).select("trip_id").distinct().withColumn("_s", F.lit(True))
    booked = (
        flights.select("trip_id").unionByName(hotels.select("trip_id")).where(F.col("trip_id").isNotNull()).distinct()
    ).withColumn("_b", F.lit(True))
    both = visited.join(booked, "trip_id", "full")
    return both.where(F.col("_s").isNull() | F.col("_b").isNull()).select(
        "trip_id", F.when(F.col("_b").isNull(), "sessions_only").otherwise("bookings_only").alias("side")
    )


def input_quality_report(t: TravelTables, as_of: dt.date) -> DataFrame:
    """Violations per check over the raw inputs, one row for each of the twelve checks.

    Session checks run in one pass: the log is grouped by session_id (with map-side
    combining) after a left join that flags unknown customers, so each distinct session
    is counted once per check.
    """
    known = t.users.select("user_id").distinct().withColumn("_known", F.lit(True))
    per_session = (
        t.sessions.join(known, "user_id", "left")
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(F.col("session_end").isNull()).alias("end_missing"),
            F.max(F.coalesce(F.col("session_end") < F.col("session_start"), F.lit(False))).alias("end_before"),
            F.max(F.col("_known").isNull()).alias("unknown_user"),
        )
    )
    session_counts = per_session.agg(
        F.sum(F.col("copies") - 1).alias("session_repeat_copies"),
        F.count(F.when(F.col("end_missing"), 1)).alias("session_end_missing"),
        F.count(F.when(F.col("end_before"), 1)).alias("session_end_before_start"),
        F.count(F.when(F.col("unknown_user"), 1)).alias("session_unknown_user"),
    )
    sessions_part = session_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations"))
                    for c in CHECKS[:4]
                ]
            )
        ).alias("r")
    ).select("r.*")

    unmatched = unmatched_trips(t.sessions, t.flights, t.hotels).groupBy().agg(
        F.count(F.when(F.col("side") == "sessions_only", 1)).alias("trip_without_booking"),
        F.count(F.when(F.col("side") == "bookings_only", 1)).alias("booking_without_session"),
    )
    hotel = t.hotels.agg(
        F.count(F.when(F.col("nights") <= 0, 1)).alias("hotel_nonpositive_nights"),
        F.count(F.when(~F.col("hotel_name").contains(HOTEL_NAME_SEPARATOR), 1)).alias("hotel_name_without_separator"),
    )
    age = demo.age_float(F.col("birthdate"), as_of)
    user = t.users.agg(
        F.count(F.when(age < 18, 1)).alias("user_minor"),
        F.count(F.when(~F.coalesce(F.col("gender").isin(*KNOWN_GENDERS), F.lit(False)), 1)).alias(
            "user_gender_unknown"
        ),
        F.count(F.when(~F.coalesce(F.col("home_country").isin(*KNOWN_COUNTRIES), F.lit(False)), 1)).alias(
            "user_country_unknown"
        ),
    )
    listed = t.session_exclusions.select("session_id").distinct()
    logged = t.sessions.select("session_id").distinct()
    exclusion = listed.join(logged, "session_id", "left_anti").agg(F.count(F.lit(1)).alias("exclusion_not_in_log"))

    def melt(df: DataFrame, names: list[str]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [df.select(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations")) for n in names],
        )

    parts = [
        sessions_part,
        melt(unmatched, ["trip_without_booking", "booking_without_session"]),
        melt(hotel, ["hotel_nonpositive_nights", "hotel_name_without_separator"]),
        melt(user, ["user_minor", "user_gender_unknown", "user_country_unknown"]),
        melt(exclusion, ["exclusion_not_in_log"]),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("violations", F.coalesce(F.col("violations"), F.lit(0).cast("long")))


def click_outlier_sessions(cohort: DataFrame, exclusions: DataFrame, fence: float = 3.0) -> DataFrame:
    """Cohort sessions whose clicks exceed q3 + fence * (q3 - q1), flagged when listed.

    q1 and q3 are exact lower quartiles (the smallest click count with at least 25% and
    75% of sessions at or below it), found from counts per distinct click value. The two
    quartiles are the only values brought to the driver.
    """
    from tripscope.operators.explore import exact_quartiles

    values = cohort.select(F.lit("page_clicks").alias("feature"), F.col("page_clicks").cast("double").alias("value"))
    q = exact_quartiles(values).first()
    listed = exclusions.select("session_id").distinct().withColumn("listed", F.lit(True))
    base = cohort.select("session_id", "user_id", "page_clicks")
    if q is None or q["q1"] is None:
        return base.join(listed, "session_id", "left").select(
            "session_id", "user_id", "page_clicks", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
        ).limit(0)
    threshold = float(q["q3"]) + fence * (float(q["q3"]) - float(q["q1"]))
    return (
        base.where(F.col("page_clicks") > F.lit(threshold))
        .join(listed, "session_id", "left")
        .select("session_id", "user_id", "page_clicks", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))
    )
