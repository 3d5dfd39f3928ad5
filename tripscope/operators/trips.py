"""Trip-level rollup of the counted sessions, joined to the bookings.

A row of the rollup is a (user, trip, any-discount flag, hotel-discount flag) group of
counted sessions; browsing sessions (no trip) form up to four groups per user. The two
flags are part of the key, so a live trip whose sessions differ in discount use splits
into several rows, each carrying the trip's booking again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.geo import cosine_km, haversine_km
from tripscope.functions.numeric import round_ratio
from tripscope.operators.sessions import MICROS_PER_MINUTE, session_micros

TRIP_KEY = ["user_id", "trip_id", "discounted_trips", "hotel_discounted_trips"]
CENTIMINUTE_US = MICROS_PER_MINUTE // 100


def _zero_rate() -> Column:
    return F.lit(0).cast("decimal(4,2)")


def _session_measures(marked: DataFrame) -> DataFrame:
    live = ~F.col("trip_cancelled")
    fd = F.coalesce(F.col("flight_discount"), F.lit(False))
    hd = F.coalesce(F.col("hotel_discount"), F.lit(False))
    return session_micros(marked).select(
        "user_id",
        "trip_id",
        F.when(live & (fd | hd), 1).otherwise(0).alias("discounted_trips"),
        F.when(live & hd, 1).otherwise(0).alias("hotel_discounted_trips"),
        F.col("trip_cancelled"),
        F.col("weight"),
        (F.when(live & fd, 1).otherwise(0) * F.col("weight")).alias("_fd"),
        F.when(live, F.col("session_start")).alias("_live_start"),
        F.when(live, F.coalesce(F.col("flight_discount_amount"), _zero_rate())).otherwise(_zero_rate()).alias("_f_rate"),
        F.when(live, F.coalesce(F.col("hotel_discount_amount"), _zero_rate())).otherwise(_zero_rate()).alias("_h_rate"),
        (F.col("page_clicks").cast("long") * F.col("weight")).alias("_clicks"),
        (F.col("duration_us") * F.col("weight")).alias("_us"),
    )


def _rollup(measures: DataFrame) -> DataFrame:
    agg = measures.groupBy(*TRIP_KEY).agg(
        F.max("trip_cancelled").alias("cancellation"),
        F.sum("_fd").alias("flight_discounted_trips"),
        F.min("_live_start").alias("reservation_date"),
        F.max("_f_rate").alias("flight_rate"),
        F.max("_h_rate").alias("hotel_rate"),
        F.sum("weight").alias("number_of_sessions_per_trip"),
        F.sum("_clicks").alias("number_of_page_click_per_trip"),
        F.sum("_us").alias("_us"),
    )
    return agg.withColumn("minutes_centi", round_ratio(F.col("_us"), F.lit(CENTIMINUTE_US))).drop("_us")


@dataclass(frozen=True)
class UserTrips:
    """The trip rollup in two parts: browsing groups and groups of booked trips.

    The parts are kept apart because only booked trips join the bookings; the browsing
    part, most of the log, never needs a shuffle on trip_id.
    """

    browsing: DataFrame
    booked: DataFrame

    def all_rows(self) -> DataFrame:
        return self.browsing.unionByName(self.booked)


def user_trip_parts(marked_browsing: DataFrame, marked_booked: DataFrame) -> UserTrips:
    """Roll marked counted sessions up to trip groups (see the module docstring).

    Takes the browsing and booked-trip parts of the marked sessions. Counts, clicks and
    minutes of a cancelled trip are multiplied by how many times it was cancelled
    (``weight``); flags, rates and the reservation date only come from live trips.
    Minutes are summed exactly in microseconds and rounded per group to 2 dp.
    """
    browsing = _rollup(_session_measures(marked_browsing))
    booked = _rollup(_session_measures(marked_booked))
    return UserTrips(browsing=browsing, booked=booked)


def user_trips_table(ut: DataFrame) -> DataFrame:
    """The published trip rollup: rates and minutes as doubles."""
    return ut.select(
        "user_id",
        "trip_id",
        F.col("discounted_trips").cast("int"),
        F.col("hotel_discounted_trips").cast("int"),
        "cancellation",
        F.col("flight_discounted_trips").cast("long"),
        "reservation_date",
        F.col("flight_rate").cast("double").alias("flight_discount_amount"),
        F.col("hotel_rate").cast("double").alias("hotel_discount_amount"),
        F.col("number_of_sessions_per_trip").cast("long"),
        F.col("number_of_page_click_per_trip").cast("long"),
        (F.col("minutes_centi") / F.lit(100.0)).alias("session_duration_per_trip_in_minutes"),
    )


_BOOKING_COLUMNS = [
    "has_flight",
    "has_hotel",
    "hotel_name",
    "hotel_group",
    "hotel_city",
    "nights",
    "rooms",
    "destination",
    "origin_airport",
    "trip_airline",
    "seats",
    "checked_bags",
    "return_flight_booked",
    "base_fare_usd",
    "hotel_per_room_usd",
    "departure_time",
    "check_in_time",
    "destination_airport_lat",
    "destination_airport_lon",
]


def trips_with_reservations(parts: UserTrips, res: DataFrame) -> DataFrame:
    """Every trip group with its booking, if any; browsing groups never match.

    Output keeps exact decimal amounts; ``live`` is true unless the trip was cancelled.
    """
    booked = _join_bookings(parts.booked, res)
    browsing = parts.browsing
    for field in res.select(*_BOOKING_COLUMNS).schema.fields:
        browsing = browsing.withColumn(field.name, F.lit(None).cast(field.dataType))
    return _mark_bookings(browsing.unionByName(booked)).withColumn("live", ~F.col("cancellation"))


def with_bookings(booked: DataFrame, res: DataFrame) -> DataFrame:
    """Groups of booked trips with their booking, if any."""
    return _mark_bookings(_join_bookings(booked, res))


def _join_bookings(booked: DataFrame, res: DataFrame) -> DataFrame:
    return booked.join(res.select("trip_id", *_BOOKING_COLUMNS), "trip_id", "left")


def _mark_bookings(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_flight", "has_hotel")})


def trips_with_reservations_table(rows: DataFrame) -> DataFrame:
    """The published joined table."""
    return rows.select(
        "user_id",
        "trip_id",
        F.col("discounted_trips").cast("int"),
        F.col("hotel_discounted_trips").cast("int"),
        "cancellation",
        "live",
        "has_flight",
        "has_hotel",
        "hotel_name",
        "hotel_group",
        "hotel_city",
        "nights",
        "rooms",
        "destination",
        "origin_airport",
        "trip_airline",
        "seats",
        "checked_bags",
        "return_flight_booked",
        F.col("base_fare_usd").cast("double"),
        F.col("hotel_per_room_usd").cast("double"),
        "departure_time",
        "check_in_time",
    )


# ---------------------------------------------------------------------------
# Row measures: prices, legs, distances and routes of each trip group.


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def trip_measures(rows: DataFrame, homes: DataFrame, radius_km: float = 6371.0, how: str = "inner") -> DataFrame:
    """Attach the customer's home and compute the measures of every trip group.

    ``homes`` has user_id, home_city, home_airport_lat and home_airport_lon. With the
    default inner join, groups of customers missing from ``homes`` drop out; with
    ``how="left"`` they stay, with NULL home fields. Money is kept in exact whole units:
    gross amounts in cents, net amounts and savings in ten-thousandths of a dollar.
    Measures that only count for live rows are NULL on cancelled rows.
    """
    live = F.col("live")
    f_pct = (F.col("flight_rate") * 100).cast("long")
    h_pct = (F.col("hotel_rate") * 100).cast("long")
    fare_c = F.when(live, _cents(F.col("base_fare_usd")))
    hotel_c = F.when(live, _cents(F.col("hotel_per_room_usd")) * F.col("rooms") * F.col("nights"))
    legs = F.when(live & F.col("has_flight"), F.when(F.col("return_flight_booked"), 2).when(~F.col("return_flight_booked"), 1))
    home = (F.col("home_airport_lat"), F.col("home_airport_lon"))
    dest = (F.col("destination_airport_lat"), F.col("destination_airport_lon"))
    joined = rows.join(homes, "user_id", how)
    return joined.withColumns(
        {
            "flight_gross_c": fare_c,
            "flight_net_u": fare_c * (F.lit(100) - f_pct),
            "flight_saving_u": fare_c * f_pct,
            "hotel_gross_c": hotel_c,
            "hotel_net_u": hotel_c * (F.lit(100) - h_pct),
            "hotel_saving_u": hotel_c * h_pct,
            "f_pct": f_pct,
            "h_pct": h_pct,
            "legs": legs.cast("int"),
            "km_cos": F.when(live & F.col("has_flight"), cosine_km(*home, *dest, radius=radius_km)),
            "km_hav": F.when(live & F.col("has_flight"), haversine_km(*home, *dest, radius=radius_km)),
            "route": F.when(
                live,
                F.concat(
                    F.coalesce(F.col("origin_airport"), F.col("home_city")),
                    F.coalesce(F.col("destination"), F.col("hotel_city")),
                ),
            ),
            "lead_days": F.datediff(
                F.to_date(F.coalesce(F.col("departure_time"), F.col("check_in_time"))),
                F.to_date(F.col("reservation_date")),
            ),
        }
    )


def trip_prices_table(measured: DataFrame) -> DataFrame:
    """Gross, net and saving per live booked trip group, as doubles."""
    return measured.where(F.col("live") & F.col("trip_id").isNotNull()).select(
        *TRIP_KEY,
        (F.col("flight_gross_c") / F.lit(100.0)).alias("flight_gross"),
        (F.col("flight_net_u") / F.lit(10000.0)).alias("flight_net"),
        (F.col("flight_saving_u") / F.lit(10000.0)).alias("flight_saving"),
        (F.col("hotel_gross_c") / F.lit(100.0)).alias("hotel_gross"),
        (F.col("hotel_net_u") / F.lit(10000.0)).alias("hotel_net"),
        (F.col("hotel_saving_u") / F.lit(10000.0)).alias("hotel_saving"),
    )


def trip_routes_table(measured: DataFrame) -> DataFrame:
    """Route key of each live trip group."""
    return measured.where(F.col("live")).select(*TRIP_KEY, "route")


def trip_distance_table(measured: DataFrame, formula: str) -> DataFrame:
    """Distance from home to destination of each live flight, by ``formula``
    ('cosine' or 'haversine'), with legs and the legs-weighted total."""
    km = F.col("km_cos") if formula == "cosine" else F.col("km_hav")
    return measured.where(F.col("live") & F.col("has_flight")).select(
        *TRIP_KEY,
        km.alias("km"),
        F.col("legs"),
        (km * F.col("legs")).alias("km_total"),
    )
