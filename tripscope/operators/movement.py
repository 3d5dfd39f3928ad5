"""How the customers behind each rule label move, respond to offers and travel.

Visits and trips are first counted per customer, so the labels join small tables and each
customer's history is shuffled as partial counts only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.bookings import booking_sessions
from tripscope.operators.segments import LABEL_COLUMNS, by_label


def segment_migration(labels: DataFrame, dates: tuple[dt.date, ...]) -> DataFrame:
    """Customers per pair of labels in consecutive snapshots; new customers come from NULL.

    ``labels`` has user_id, as_of and the label columns. Sessions and ages only grow, so a
    customer stays in every later snapshot and the row before is the previous snapshot's.
    """
    before = Window.partitionBy("user_id", "segmentation").orderBy("as_of")
    steps = F.create_map(*[F.lit(d) for pair in zip(dates[1:], dates[:-1]) for d in pair])
    return (
        by_label(labels)
        .withColumn("from_label", F.lag("label").over(before))
        .where(F.col("as_of") > F.lit(dates[0]))
        .groupBy(steps[F.col("as_of")].alias("from_as_of"), F.col("as_of").alias("to_as_of"), "segmentation", "from_label", F.col("label").alias("to_label"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def discount_response(clean: DataFrame, counted: DataFrame, customers: DataFrame) -> DataFrame:
    """Visits, bookings and kept bookings per label and offered discount.

    A trip is booked in its earliest session of the whole log, unless that one cancels.
    Visits are the counted sessions without a trip and those that book one.
    """
    trips = booking_sessions(clean).select("trip_id", "session_id", "cancelled")
    flight, hotel = (F.coalesce(F.col(c), F.lit(False)) for c in ("flight_discount", "hotel_discount"))
    offer = F.when(flight & hotel, "both").when(flight, "flight").when(hotel, "hotel").otherwise("none")
    visits = counted.withColumn("offer", offer)
    browsing = visits.where(F.col("trip_id").isNull()).select("user_id", "offer", F.lit(0).alias("booked"), F.lit(0).alias("kept"))
    booking = visits.join(trips, ["trip_id", "session_id"]).select(
        "user_id", "offer", F.lit(1).alias("booked"), F.when(F.col("cancelled"), 0).otherwise(1).alias("kept")
    )
    per_customer = browsing.union(booking).groupBy("user_id", "offer").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("booked").alias("bookings"), F.sum("kept").alias("kept_bookings")
    )
    sums = by_label(per_customer.join(customers.select("user_id", *LABEL_COLUMNS), "user_id")).groupBy("segmentation", "label", "offer").agg(
        *[F.sum(c).alias(c) for c in ("visits", "bookings", "kept_bookings")]
    )
    return sums.withColumns(
        {"booking_rate": F.col("bookings") / F.col("visits"), "kept_rate": F.col("kept_bookings") / F.col("visits")}
    )


def travelled(trip_rows: DataFrame) -> DataFrame:
    """user_id, trip_id and destination of every kept trip, once. The flight's destination counts, else the hotel's city."""
    kept = trip_rows.where(F.col("live") & F.col("trip_id").isNotNull())
    return kept.select("user_id", "trip_id", F.coalesce("destination", "hotel_city").alias("destination")).where("destination is not null").distinct()


def segment_destinations(trip_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Kept trips and customers per label and destination, with the destination's share of
    the label's trips and how that compares with its share of all customers' trips (lift).

    A trip counts once, however many rows its sessions form.
    """
    per_customer = travelled(trip_rows).groupBy("user_id", "destination").agg(F.count(F.lit(1)).alias("trips"))
    counts = by_label(per_customer.join(customers.select("user_id", *LABEL_COLUMNS), "user_id")).groupBy("segmentation", "label", "destination").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("users")
    )

    def total(*keys: str):
        return F.sum("trips").over(Window.partitionBy(*keys))

    share = F.col("trips") / total("segmentation", "label")
    overall = total("segmentation", "destination") / total("segmentation")
    return counts.select("segmentation", "label", "destination", "trips", "users", share.alias("share"), (share / overall).alias("lift"))
