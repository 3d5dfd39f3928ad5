"""How customers come to book, and how soon they book again.

One account can hold a large share of the log. Its sessions are therefore ordered day by day,
and only one row per day is ordered over a customer's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.segments import by_label
from tripscope.operators.sessions import MICROS_PER_MINUTE, exclude_sessions, session_micros


def booking_sessions(clean: DataFrame, *keep: str) -> DataFrame:
    """The session in which each trip was booked: its earliest one in the whole log, unless that one cancels.

    Returns trip_id, session_start, session_id, user_id, the session's columns in ``keep``, and
    ``cancelled``: whether any session of the log cancels the trip.
    """
    cancels = F.coalesce(F.col("cancellation"), F.lit(False))
    columns = ("session_start", "session_id", "user_id", *keep)
    return (
        clean.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.min(F.struct(*columns, cancels.alias("cancels"))).alias("first"), F.max(cancels).alias("cancelled"))
        .where(~F.col("first.cancels"))
        .select("trip_id", *[f"first.{c}" for c in columns], "cancelled")
    )


def booking_journeys(clean: DataFrame, exclusions: DataFrame) -> DataFrame:
    """One row per booking: the browsing sessions since the customer's previous booking, and the booking session.

    Listed sessions are left out. A listed booking session has no row, but ends a journey all the same.
    Browsing after a customer's last booking belongs to none.
    """
    offered = F.coalesce("flight_discount", F.lit(False)) | F.coalesce("hotel_discount", F.lit(False))
    measured = session_micros(clean).withColumns({
        "minutes": F.col("duration_us") / F.lit(float(MICROS_PER_MINUTE)), "offered": offered.cast("long")})
    kept = ("page_clicks", "minutes", "offered")
    listed = exclusions.select("session_id", F.lit(True).alias("listed")).where("session_id is not null").distinct()
    bookings = booking_sessions(measured, *kept).join(listed, "session_id", "left").select(
        "user_id", "session_start", *kept, "session_id", "trip_id",
        F.struct("session_start", "session_id", "trip_id", "cancelled", F.coalesce("listed", F.lit(False)).alias("listed")).alias("booking"))
    browsing = exclude_sessions(measured.where(F.col("trip_id").isNull()), exclusions).select("user_id", "session_start", *kept, "session_id")
    steps = bookings.drop("trip_id").unionByName(browsing, allowMissingColumns=True).withColumn("day", F.to_date("session_start"))

    latest_first = Window.partitionBy("user_id", "day").orderBy(F.desc("session_start"), F.desc("session_id"))
    next_that_day = F.last("booking", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = {"started_at": F.min, "sessions": F.sum, "page_clicks": F.sum, "minutes": F.sum, "offered": F.sum}

    def added_up(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[how(c).alias(c) for c, how in sums.items()])

    parts = added_up(
        steps.withColumns({"booking": next_that_day, "started_at": F.col("session_start"), "sessions": F.lit(1)}), "user_id", "day", "booking")
    # Browsing after a day's last booking leads to the first booking of a later day.
    first_of_day = parts.where("booking is not null").groupBy("user_id", "day").agg(F.min("booking").alias("first"))
    days = parts.where("booking is null").drop("booking").unionByName(first_of_day, allowMissingColumns=True)
    later_first = Window.partitionBy("user_id").orderBy(F.desc("day"), F.col("first").isNotNull())
    next_day = F.last("first", ignorenulls=True).over(later_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    evenings = days.withColumn("booking", next_day).where("first is null").select(*parts.columns)

    journeys = added_up(parts.unionByName(evenings).where("booking is not null and not booking.listed"), "user_id", "booking")
    return journeys.select(
        "booking.trip_id", "user_id", F.col("booking.session_start").alias("booked_at"), "started_at", "sessions", "page_clicks", "minutes",
        F.col("offered").alias("discount_sessions"), (~F.col("booking.cancelled")).alias("kept"))


def rebooking_curve(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of bookings that were followed by another within so many days, per rule label.

    This is the Kaplan-Meier estimate: a customer's last booking counts as at risk until the date
    of the log's latest session. ``customers`` has user_id and the label columns.
    """
    last_day = clean.agg(F.max(F.to_date("session_start"))).scalar()
    per_day = booking_sessions(clean).groupBy("user_id", F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("bookings"))
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    # All but the last booking of a day are followed by another on that day.
    waits = F.array(
        F.struct(F.lit(0).alias("day"), (F.col("bookings") - 1).alias("bookings"), F.lit(True).alias("again")),
        F.struct(F.date_diff(F.coalesce("next_day", last_day), "day").alias("day"), F.lit(1).cast("long").alias("bookings"), F.col("next_day").isNotNull().alias("again")))
    per_customer = (
        per_day.withColumn("next_day", next_day).select("user_id", F.inline(waits))
        .groupBy("user_id", "day").agg(F.sum("bookings").alias("ended"), F.sum(F.when(F.col("again"), F.col("bookings")).otherwise(0)).alias("rebooked")))
    per_label = by_label(per_customer.join(customers, "user_id")).groupBy("segmentation", "label", "day").agg(
        F.sum("ended").alias("ended"), F.sum("rebooked").alias("rebooked"))
    label = Window.partitionBy("segmentation", "label")
    at_risk = F.sum("ended").over(label.orderBy(F.desc("day")))
    not_yet = F.product(1 - F.col("rebooked") / F.col("at_risk")).over(label.orderBy("day"))
    return (
        per_label.withColumn("at_risk", at_risk).where("rebooked > 0")
        .select("segmentation", "label", "day", "at_risk", "rebooked", (1 - not_yet).alias("share_rebooked")))
