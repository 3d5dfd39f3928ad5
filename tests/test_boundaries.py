"""Boundary cases of the per-row rules, on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_tables, session_row, write_tables
from tripscope.functions import demographics as demo
from tripscope.functions.geo import cosine_km, haversine_km
from tripscope.functions.text import hotel_city, hotel_group
from tripscope.operators.reservations import repaired_nights
from tripscope.operators.segments import SEGMENT_COLUMNS, booker_label, budget_label, flyer_label
from tripscope.operators.sessions import session_minutes
from tripscope.plans.segmentation import Segmentation
from tripscope.sources.schemas import SESSIONS

AS_OF = dt.date(2024, 2, 1)


def test_tenure_periods(spark):
    days = [29, 30, 59, -59]
    df = spark.createDataFrame([(AS_OF - dt.timedelta(days=d),) for d in days], "s date")
    got = [r[0] for r in df.select(demo.tenure_periods(F.col("s"), AS_OF)).collect()]
    assert got == [0, 1, 1, -1]


def test_age_and_bands(spark):
    births = [dt.date(1998, 9, 1), dt.date(1998, 8, 1), dt.date(1973, 9, 1), dt.date(1973, 8, 1), dt.date(2006, 3, 1)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    age = demo.nearest_age(demo.age_float(F.col("b"), AS_OF))
    got = [(r[0], r[1]) for r in df.select(age, demo.age_band(age)).collect()]
    assert got == [(25, "18-25"), (26, "26-30"), (50, "41-50"), (51, "50+"), (18, "18-25")]


def test_month_end_birthday(spark):
    df = spark.createDataFrame([(dt.date(2000, 8, 31),)], "b date")
    row = df.select(
        demo.completed_months(F.col("b"), dt.date(2023, 2, 28)).alias("m"),
        demo.age_float(F.col("b"), dt.date(2023, 2, 28)).cast("double").alias("a"),
    ).first()
    assert row["m"] == 269 and row["a"] == pytest.approx(22.42)


def test_minor_by_a_month_is_dropped(spark):
    df = spark.createDataFrame([(dt.date(2006, 2, 2),)], "b date")
    assert float(df.select(demo.age_float(F.col("b"), AS_OF)).first()[0]) == pytest.approx(17.92)


def test_codes_are_exact(spark):
    df = spark.createDataFrame([("F", "usa"), ("f", "USA"), (" F", "canada "), ("X", "other"), (None, None)], "g string, c string")
    got = [tuple(r) for r in df.select(demo.gender_code(F.col("g")), demo.country_code(F.col("c"))).collect()]
    assert got == [(0, 0), (None, None), (None, None), (None, None), (None, None)]


def test_fractional_seconds(spark):
    start = dt.datetime(2023, 3, 1, 0, 0, 0, 900000)
    end = dt.datetime(2023, 3, 1, 0, 0, 2, 100000)
    df = spark.createDataFrame([session_row("s", 1, start=start, end=end)], SESSIONS)
    minutes = session_minutes(df).first()["minutes"]
    assert minutes == pytest.approx(1.2 / 60)


def test_hotel_name_split(spark):
    df = spark.createDataFrame([("inn",), ("a - b - c",), (None,), ("x - y ",)], "n string")
    got = [tuple(r) for r in df.select(hotel_group(F.col("n")), hotel_city(F.col("n"))).collect()]
    assert got == [("inn", ""), ("a", "b"), (None, None), ("x", "y ")]


def test_night_repair(spark):
    d = dt.datetime
    cin = d(2023, 3, 10, 15)
    rows = [
        (0, d(2023, 3, 13, 20), cin, cin),   # return 3 days later
        (0, d(2023, 3, 10, 20), cin, cin),   # return on the check-in day
        (0, d(2023, 3, 9, 20), cin, cin),    # return before check-in: kept negative
        (-1, None, cin, d(2023, 3, 10, 11)),  # no return, check-out same day
        (-1, None, cin, d(2023, 3, 12, 11)),  # no return, two days
        (None, None, cin, cin),
        (0, d(2023, 3, 13, 20), None, cin),   # needed date missing
        (4, d(2023, 3, 13, 20), cin, cin),
    ]
    df = spark.createDataFrame(rows, "n int, r timestamp_ntz, i timestamp_ntz, o timestamp_ntz")
    got = [r[0] for r in df.select(repaired_nights(F.col("n"), F.col("r"), F.col("i"), F.col("o"))).collect()]
    assert got == [3, 1, -1, 1, 2, None, 0, 4]


def test_labels(spark):
    pairs = [(8, 4), (9, 4), (10, 2), (8, 1), (17, 2), (8, 0)]
    df = spark.createDataFrame(pairs, "s long, t long")
    got = [r[0] for r in df.select(booker_label(F.col("s"), F.col("t"))).collect()]
    assert got == ["Rare Booker", "Occasional Booker", "Occasional Booker", "Frequent Booker", "Super Booker", "Never Booker"]
    budgets = spark.createDataFrame([(x, 0.0) for x in (1000.0, 1000.01, 2000.0, 3000.0, 3000.01)], "a double, b double")
    got = [r[0] for r in budgets.select(budget_label(F.col("a"), F.col("b"))).collect()]
    assert got == ["Low Budget", "Moderate Budget", "Moderate Budget", "High Budget", "Luxury Budget"]
    legs = spark.createDataFrame([(x,) for x in (0, 4, 5, 9, 10, 12, 13)], "l long")
    got = [r[0] for r in legs.select(flyer_label(F.col("l"))).collect()]
    assert got == ["Rare Flyer", "Rare Flyer", "Regular Flyer", "Regular Flyer", "Frequent Flyer", "Frequent Flyer", "Bird"]


def test_distance_clamp_and_nulls(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    rows = df.select(
        cosine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("cos"),
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("hav"),
    ).collect()
    assert rows[0]["cos"] == pytest.approx(0.0, abs=1e-3) and rows[0]["hav"] == 0.0
    assert rows[1]["cos"] is None and rows[1]["hav"] is None
    assert rows[2]["cos"] == pytest.approx(6371 * 3.141592653589793 / 2) == rows[2]["hav"]


def _segments(spark, folder, rows):
    return Segmentation.from_path(spark, write_tables(spark, folder, rows)).customer_segments


def test_empty_inputs_give_no_rows(spark, scratch):
    df = _segments(spark, scratch, {})
    assert df.columns == SEGMENT_COLUMNS and df.count() == 0


def test_repeated_cancellation_counts_sessions_again(spark, scratch):
    rows = golden_tables()
    # A second cancelling session of trip t3 for customer 1: its three sessions count twice each.
    rows["sessions"].append(session_row("u1-11", 1, "t3", cancel=True))
    row = _segments(spark, scratch, rows).where("user_id = 1").first()
    assert row["total_number_of_sessions"] == 10 + 1 + 3
    assert row["total_cancelled_trips"] == 1


def test_repeated_delivery_counts_once(spark, scratch):
    rows = golden_tables()
    first = rows["sessions"][0]
    # The same visit landed again an hour later, otherwise equal.
    rows["sessions"].append(first[:-1] + (first[-1] + dt.timedelta(hours=1),))
    row = _segments(spark, scratch, rows).where("user_id = 1").first()
    assert row["total_number_of_sessions"] == 10


def test_split_discount_flags_count_a_trip_twice(spark, scratch):
    rows = golden_tables()
    # A second, undiscounted visit to trip t1 puts it in two discount-flag groups.
    rows["sessions"].append(session_row("u1-12", 1, "t1"))
    row = _segments(spark, scratch, rows).where("user_id = 1").first()
    assert row["total_trips"] == 4
    assert row["total_paid_for_flights_before_disc"] == pytest.approx(2200.01)


def test_null_return_flag_adds_no_legs(spark, scratch):
    rows = golden_tables()
    rows["flights"] = [f if f[0] != "t4" else f[:5] + (None,) + f[6:] for f in rows["flights"]]
    row = _segments(spark, scratch, rows).where("user_id = 1").first()
    assert row["total_flights"] == 2
    assert row["total_paid_for_flights_before_disc"] == pytest.approx(1200.01)


def test_listed_cancelling_session_still_cancels(spark, scratch):
    rows = golden_tables()
    rows["session_exclusions"].append(("u1-4", "listed for the test", dt.date(2023, 6, 1)))
    row = _segments(spark, scratch, rows).where("user_id = 1").first()
    assert row["total_cancelled_trips"] == 1
    assert row["total_number_of_sessions"] == 9


def test_results_survive_repartitioning(spark, scratch):
    rows = golden_tables()
    root = write_tables(spark, scratch, rows)
    seg = Segmentation.from_path(spark, root)
    base = sorted(map(tuple, seg.customer_segments.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, Segmentation.from_path(spark, root).customer_segments.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
