"""Flight and hotel bookings combined per trip, with hotel names split and nights repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.text import hotel_city, hotel_group


def hotel_brand_city(hotels: DataFrame) -> DataFrame:
    """Split each hotel name into group and city on the exact ' - ' separator."""
    return hotels.select(
        "trip_id",
        hotel_group(F.col("hotel_name")).alias("hotel_group"),
        hotel_city(F.col("hotel_name")).alias("hotel_city"),
    )


def repaired_nights(nights: Column, return_time: Column, check_in: Column, check_out: Column) -> Column:
    """Nights with zero or negative counts replaced.

    With a return flight the stay runs from the check-in date to the return date, at
    least one night when both fall on the same day; the difference is kept even when
    negative. Without one it runs to the check-out date, at least one night. Positive or
    NULL counts, and counts whose needed dates are NULL, stay as stored.
    """
    stay = F.datediff(F.to_date(F.coalesce(return_time, check_out)), F.to_date(check_in))
    shortest = F.when(return_time.isNull(), F.greatest(stay, F.lit(1))).otherwise(stay)
    repaired = F.when(stay == 0, F.lit(1)).otherwise(shortest)
    return F.when((nights <= 0) & stay.isNotNull(), repaired).otherwise(nights).cast("int")


def repair_nights(hotels: DataFrame, flights: DataFrame) -> DataFrame:
    """Stored and repaired nights of every hotel stay, using the same trip's return flight."""
    returns = flights.select("trip_id", "return_time")
    return hotels.join(returns, "trip_id", "left").select(
        "trip_id",
        F.col("nights").alias("nights_orj"),
        repaired_nights(F.col("nights"), F.col("return_time"), F.col("check_in_time"), F.col("check_out_time")).alias(
            "nights"
        ),
    )


def reservations(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip booked as a flight, a hotel stay or both.

    A full outer join on trip_id; ``has_flight`` and ``has_hotel`` tell which side holds
    the trip. Amounts and coordinates keep their exact decimal types here.
    """
    f = flights.select(
        "trip_id",
        F.lit(True).alias("has_flight"),
        "origin_airport",
        "destination",
        "destination_airport",
        "seats",
        "return_flight_booked",
        "departure_time",
        "return_time",
        "checked_bags",
        "trip_airline",
        "destination_airport_lat",
        "destination_airport_lon",
        "base_fare_usd",
    )
    h = hotels.select(
        "trip_id",
        F.lit(True).alias("has_hotel"),
        "hotel_name",
        F.col("nights").alias("nights_orj"),
        "rooms",
        "check_in_time",
        "check_out_time",
        "hotel_per_room_usd",
    )
    both = f.join(h, "trip_id", "full")
    return both.select(
        "trip_id",
        F.coalesce(F.col("has_flight"), F.lit(False)).alias("has_flight"),
        F.coalesce(F.col("has_hotel"), F.lit(False)).alias("has_hotel"),
        "hotel_name",
        hotel_group(F.col("hotel_name")).alias("hotel_group"),
        hotel_city(F.col("hotel_name")).alias("hotel_city"),
        "nights_orj",
        repaired_nights(
            F.col("nights_orj"), F.col("return_time"), F.col("check_in_time"), F.col("check_out_time")
        ).alias("nights"),
        "rooms",
        "check_in_time",
        "check_out_time",
        "hotel_per_room_usd",
        "origin_airport",
        "destination",
        "destination_airport",
        "seats",
        "return_flight_booked",
        "departure_time",
        "return_time",
        "checked_bags",
        "trip_airline",
        "destination_airport_lat",
        "destination_airport_lon",
        "base_fare_usd",
    )


RESERVATION_DOUBLES = ("hotel_per_room_usd", "destination_airport_lat", "destination_airport_lon", "base_fare_usd")


def reservations_table(res: DataFrame) -> DataFrame:
    """The reservations table as published: amounts and coordinates as doubles."""
    return res.withColumns({c: F.col(c).cast("double") for c in RESERVATION_DOUBLES})
