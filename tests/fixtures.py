"""Small hand-made input tables (invented customers, visits and bookings) for tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from tripscope.sources import schemas

T0 = dt.datetime(2023, 3, 1, 10, 0)


def session_row(sid, user, trip=None, start=T0, seconds=120, clicks=10, f_rate=None, h_rate=None,
                cancel=False, end=None, fd=None, hd=None, ingested=None):
    return (
        sid, user, trip, start, end if end is not None else start + dt.timedelta(seconds=seconds),
        f_rate is not None if fd is None else fd, h_rate is not None if hd is None else hd,
        Decimal(str(f_rate)) if f_rate is not None else None, Decimal(str(h_rate)) if h_rate is not None else None,
        clicks, cancel, ingested if ingested is not None else start,
    )


def user_row(uid, birth, gender="F", married=False, children=False, country="usa", city="alpha", airport="AAA",
             lat="0", lon="0", signup=dt.date(2023, 1, 1)):
    return (uid, birth, gender, married, children, country, city, airport, Decimal(lat), Decimal(lon), signup)


def flight_row(trip, dest, lat, lon, seats, round_trip, departs, returns, bags, airline, fare, origin="AAA"):
    return (
        trip, origin, dest, "XXX", seats, round_trip, departs, returns, bags, airline,
        Decimal(str(lat)), Decimal(str(lon)), Decimal(fare),
    )


def hotel_row(trip, name, nights, rooms, check_in, check_out, price):
    return (trip, name, nights, rooms, check_in, check_out, Decimal(price) if price is not None else None)


def golden_tables() -> dict[str, list[tuple]]:
    """Five invented customers; customers 1 and 2 survive the segmentation."""
    d = dt.datetime
    users = [
        user_row(1, dt.date(1998, 8, 1), "F", True, True, "usa", "alpha", "AAA"),
        user_row(2, dt.date(1973, 9, 1), "M", None, False, "canada", "beta", "BBB", signup=dt.date(2023, 2, 7)),
        user_row(3, dt.date(2006, 2, 2), "O", False, False),
        user_row(4, dt.date(1990, 1, 1), "F", False, False),
    ]
    s = [
        session_row("u1-1", 1, "t1", f_rate=0.10),
        session_row("u1-2", 1, "t2", h_rate=0.20),
        session_row("u1-3", 1, "t3", f_rate=0.50),
        session_row("u1-4", 1, "t3", cancel=True),
        session_row("u1-5", 1, "t4"),
        session_row("u1-6", 1, f_rate=0.30),
        session_row("u1-7", 1, f_rate=0.20),
        session_row("u1-8", 1, f_rate=0.10),
        session_row("u1-9", 1, h_rate=0.10),
        session_row("u1-10", 1),
    ]
    s += [session_row(f"u2-{i}", 2) for i in range(8)]
    s += [session_row(f"u3-{i}", 3) for i in range(8)]
    s += [session_row(f"u4-{i}", 4) for i in range(7)]
    s += [session_row("u4-early", 4, start=d(2023, 1, 4, 23, 59, 59)), session_row("u4-listed", 4)]
    s += [session_row(f"u5-{i}", 5) for i in range(8)]
    flights = [
        flight_row("t1", "gamma", 0, 90, 2, True, d(2023, 3, 11, 8), d(2023, 3, 14, 20), 1, "air_a", "1000.00"),
        flight_row("t3", "sigma", 0, 30, 1, True, d(2023, 3, 21, 8), d(2023, 3, 25, 20), 3, "air_c", "700.00"),
        flight_row("t4", "delta", 0, 45, 1, False, d(2023, 3, 31, 8), None, 0, "air_b", "200.01"),
    ]
    hotels = [
        hotel_row("t1", "inn - gamma", 0, 1, d(2023, 3, 11, 15), d(2023, 3, 11, 11), "100.00"),
        hotel_row("t2", "inn - omega", 2, 2, d(2023, 3, 21, 15), d(2023, 3, 23, 11), "50.00"),
    ]
    exclusions = [("u4-listed", "unusual number of clicks", dt.date(2023, 6, 1))]
    return {"users": users, "sessions": s, "flights": flights, "hotels": hotels, "session_exclusions": exclusions}


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write the rows as the five Parquet input tables under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
