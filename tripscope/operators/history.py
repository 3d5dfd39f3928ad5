"""The customer features as they stood on several dates, from one pass over the log.

Sessions are added up per customer, trip and the first date that knows them, and only these sums
are repeated for later dates. A trip group that looks the same on several dates is one row with the
set of its dates, so its booking, prices and distances are worked out once. A set of dates is a
whole number with one bit per date, which allows for 63 dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numeric import round_ratio
from tripscope.operators import features, trips
from tripscope.operators.sessions import session_micros

SUMS = ["sessions", "clicks", "us", "flight_discounted"]
FLAGS = ["discounted_trips", "hotel_discounted_trips"]
# What the features need to know of a booked trip group.
MEASURES = [
    "user_id", "trip_id", "known", "live", *FLAGS, "flight_discounted_trips", "number_of_sessions_per_trip", "number_of_page_click_per_trip", "minutes_centi",
    "lead_days", "legs", "has_flight", "has_hotel", "return_flight_booked", "flight_gross_c", "flight_net_u", "flight_saving_u", "hotel_gross_c", "hotel_net_u",
    "hotel_saving_u", "f_pct", "h_pct", "rooms", "nights", "seats", "checked_bags", "km_cos", "km_hav", *features.DIVERSITY.values(),
]


def first_known(limits: list[dt.date | None]) -> Column:
    """Position of the first limit that a session starts before; None, allowed at the end, knows all sessions."""
    found = F.lit(None).cast("int") if limits[-1] is not None else F.lit(len(limits) - 1)
    for at, limit in reversed([*enumerate(limits)]):
        if limit is not None:
            found = F.when(F.col("session_start") < F.lit(f"{limit.isoformat()} 00:00:00").cast("timestamp_ntz"), F.lit(at)).otherwise(found)
    return found


def _on_each_date(rows: DataFrame, dates: int) -> DataFrame:
    """Each row once for every date from ``first`` on, as ``at``."""
    return rows.withColumn("at", F.explode(F.sequence("first", F.lit(dates - 1)))).drop("first")


def _by_first_date(counted: DataFrame, *keys: str) -> DataFrame:
    flight, hotel = (F.coalesce(F.col(c), F.lit(False)) for c in ("flight_discount", "hotel_discount"))
    rate = lambda c: F.max(F.coalesce(F.col(c), F.lit(0).cast("decimal(4,2)")))
    rows = session_micros(counted).withColumns({FLAGS[0]: (flight | hotel).cast("int"), FLAGS[1]: hotel.cast("int")})
    return rows.groupBy(*keys, *FLAGS, "first").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("page_clicks").alias("clicks"), F.sum("duration_us").alias("us"), F.count_if(flight).alias("flight_discounted"),
        rate("flight_discount_amount").alias("flight_rate"), rate("hotel_discount_amount").alias("hotel_rate"), F.min("session_start").alias("reservation_date"))


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """Trip groups from the sums of their sessions, under the names that the features read."""
    groups = rows.groupBy(*keys, *FLAGS, "at").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("flight_rate").alias("flight_rate"), F.max("hotel_rate").alias("hotel_rate"), F.min("reservation_date").alias("reservation_date"))
    return groups.withColumn("minutes_centi", round_ratio(F.col("us"), F.lit(trips.CENTIMINUTE_US))).drop("us").withColumnsRenamed({
        "sessions": "number_of_sessions_per_trip", "clicks": "number_of_page_click_per_trip", "flight_discounted": "flight_discounted_trips"})


def browsing_sums(counted: DataFrame) -> DataFrame:
    """Each customer's sessions without a trip, added up by discounts and the first date that knows them."""
    return _by_first_date(counted.where(F.col("trip_id").isNull() & F.col("user_id").isNotNull()), "user_id").drop("reservation_date")


def active_dates(booked: DataFrame, browsing: DataFrame, dates: int, min_sessions: int) -> DataFrame:
    """The set of dates (``active``) on which each customer has enough sessions, if there are any."""
    visits = booked.select("user_id", "known", F.col("number_of_sessions_per_trip").alias("n")).unionByName(
        browsing.select("user_id", _from_first(dates).alias("known"), F.col("sessions").alias("n")))
    totals = visits.groupBy("user_id").agg(*[F.sum(F.when(_is_known(at), F.col("n"))).alias(f"n{at}") for at in range(dates)])
    active = sum((F.when(F.col(f"n{at}") >= min_sessions, F.lit(1 << at)).otherwise(0).cast("long") for at in range(dates)), F.lit(0).cast("long"))
    return totals.select("user_id", active.alias("active")).where("active > 0")


def _from_first(dates: int) -> Column:
    """The set of all dates from ``first`` on."""
    return F.element_at(F.array(*[F.lit((1 << dates) - (1 << at)).cast("long") for at in range(dates)]), F.col("first") + 1)


def browsing_groups(browsing: DataFrame, dates: int) -> DataFrame:
    """Groups of sessions without a trip on each date (``at``) on which their customer is active."""
    dated = _on_each_date(browsing.withColumn("reservation_date", F.lit(None).cast("timestamp_ntz")), dates)
    groups = _grouped(dated.where(F.getbit("active", F.col("at")) == 1), "user_id")
    rates = {"f_pct": (F.col("flight_rate") * 100).cast("long"), "h_pct": (F.col("hotel_rate") * 100).cast("long")}
    return groups.withColumns(rates | {"live": F.lit(True)}).drop("flight_rate", "hotel_rate", "reservation_date")


def booked_groups(clean: DataFrame, counted: DataFrame, dates: int) -> DataFrame:
    """Each trip's groups of sessions with the set of dates (``known``) on which they look like this.

    On dates that know of a cancellation, discounts and rates no longer count, and every session counts
    as often as the trip was cancelled.
    """
    cancelling = clean.where(F.col("trip_id").isNotNull() & F.col("cancellation") & F.col("first").isNotNull())
    cancels = cancelling.groupBy("trip_id").agg(F.array(*[F.count_if(F.col("first") <= at) for at in range(dates)]).alias("cancels"))
    booked = _by_first_date(counted.where(F.col("trip_id").isNotNull()), "user_id", "trip_id").join(cancels, "trip_id", "left")
    dated = _on_each_date(booked, dates).withColumn("cancels", F.coalesce(F.get("cancels", F.col("at")), F.lit(0).cast("long")))
    live, times = F.col("cancels") == 0, F.greatest("cancels", F.lit(1).cast("long"))
    none = F.lit(0)
    dated = dated.withColumns(
        {c: F.col(c) * times for c in SUMS[:3]}
        | {c: F.when(live, F.col(c)).otherwise(none) for c in (SUMS[3], *FLAGS)}
        | {c: F.when(live, F.col(c)).otherwise(none.cast("decimal(4,2)")) for c in ("flight_rate", "hotel_rate")}
        | {"reservation_date": F.when(live, F.col("reservation_date")), "live": live})
    groups = _grouped(dated, "user_id", "trip_id", "live")
    alike = [c for c in groups.columns if c != "at"]
    return groups.groupBy(*alike).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("known"))


def _is_known(at: Column | int) -> Column:
    return F.getbit("known", F.lit(at) if isinstance(at, int) else at) == 1


def distinct_counts(booked: DataFrame, dates: int) -> DataFrame:
    """Per customer and kind of place or company, an array of the number of different ones on each date.

    Each different value is one row, so no customer's values are held together in memory.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in enumerate(features.DIVERSITY.values())])
    values = booked.where("live").select("user_id", "known", F.explode(kinds).alias("v")).select("user_id", "known", "v.*").where(F.col("value").isNotNull())
    different = values.groupBy("user_id", "kind", "value").agg(F.bit_or("known").alias("known"))
    return different.groupBy("user_id").agg(*[
        F.array(*[F.count_if((F.col("kind") == k) & _is_known(at)) for at in range(dates)]).alias(name) for k, name in enumerate(features.DIVERSITY)])


def feature_sums(booked: DataFrame, browsing: DataFrame, dates: int, min_sessions: int) -> DataFrame:
    """The unfinished features of every customer with enough sessions, on each date (``at``).

    ``booked`` has the measures of the trip groups, ``browsing`` the ``browsing_sums``. Both are read
    more than once, so they should be written tables.
    """
    active = active_dates(booked, browsing, dates, min_sessions)
    booked = booked.join(active, "user_id").withColumn("known", F.col("known").bitwiseAND(F.col("active"))).where("known != 0").drop("active")
    on_dates = F.filter(F.array(*map(F.lit, range(dates))), _is_known)
    rows = booked.drop(*features.DIVERSITY.values()).withColumn("at", F.explode(on_dates)).drop("known")
    rows = rows.unionByName(browsing_groups(browsing.join(active, "user_id"), dates), allowMissingColumns=True)
    sums = rows.groupBy("user_id", "at").agg(*features.feature_aggregates())
    counts = distinct_counts(booked, dates)
    return sums.join(counts, "user_id", "left").withColumns({name: F.get(name, F.col("at")) for name in features.DIVERSITY})
