"""Declared schemas of the input tables, in stored column order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COORD = DecimalType(9, 6)
MONEY = DecimalType(12, 2)
RATE = DecimalType(4, 2)

USERS = _schema(
    ("user_id", LongType()),
    ("birthdate", DateType()),
    ("gender", StringType()),
    ("married", BooleanType()),
    ("has_children", BooleanType()),
    ("home_country", StringType()),
    ("home_city", StringType()),
    ("home_airport", StringType()),
    ("home_airport_lat", COORD),
    ("home_airport_lon", COORD),
    ("sign_up_date", DateType()),
)

SESSIONS = _schema(
    ("session_id", StringType()),
    ("user_id", LongType()),
    ("trip_id", StringType()),
    ("session_start", TimestampNTZType()),
    ("session_end", TimestampNTZType()),
    ("flight_discount", BooleanType()),
    ("hotel_discount", BooleanType()),
    ("flight_discount_amount", RATE),
    ("hotel_discount_amount", RATE),
    ("page_clicks", IntegerType()),
    ("cancellation", BooleanType()),
    ("ingested_at", TimestampNTZType()),
)

FLIGHTS = _schema(
    ("trip_id", StringType()),
    ("origin_airport", StringType()),
    ("destination", StringType()),
    ("destination_airport", StringType()),
    ("seats", IntegerType()),
    ("return_flight_booked", BooleanType()),
    ("departure_time", TimestampNTZType()),
    ("return_time", TimestampNTZType()),
    ("checked_bags", IntegerType()),
    ("trip_airline", StringType()),
    ("destination_airport_lat", COORD),
    ("destination_airport_lon", COORD),
    ("base_fare_usd", MONEY),
)

HOTELS = _schema(
    ("trip_id", StringType()),
    ("hotel_name", StringType()),
    ("nights", IntegerType()),
    ("rooms", IntegerType()),
    ("check_in_time", TimestampNTZType()),
    ("check_out_time", TimestampNTZType()),
    ("hotel_per_room_usd", MONEY),
)

SESSION_EXCLUSIONS = _schema(
    ("session_id", StringType()),
    ("reason", StringType()),
    ("listed_on", DateType()),
)

TABLES: dict[str, StructType] = {
    "users": USERS,
    "sessions": SESSIONS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "session_exclusions": SESSION_EXCLUSIONS,
}
