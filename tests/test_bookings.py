"""Journeys to a booking, rebooking curves and recommendations on hand-made visits, worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tripscope.operators import bookings, recommendations
from tripscope.operators.recommendations import destination_recommendations
from tripscope.operators.segments import LABEL_COLUMNS
from tripscope.sources.schemas import SESSIONS


def _log(spark, visits):
    """Visits as (session_id, user_id, trip_id, day of March 2023, hour, cancels)."""
    rows = []
    for session, user, trip, day, hour, cancels in visits:
        start = dt.datetime(2023, 3, day, hour)
        known = dict(session_id=session, user_id=user, trip_id=trip, session_start=start, session_end=start + dt.timedelta(minutes=2),
                     cancellation=cancels, page_clicks=10, flight_discount=session.endswith("f"), ingested_at=start)
        rows.append(tuple(known.get(f.name) for f in SESSIONS.fields))
    return spark.createDataFrame(rows, SESSIONS)


def test_journeys(spark):
    log = _log(spark, [
        ("a1", 1, None, 1, 8, False), ("a2f", 1, None, 3, 8, False), ("a3", 1, "t1", 3, 9, None),  # two visits lead to t1
        ("a4", 1, "t1", 3, 10, False),  # a revisit belongs to no journey
        ("a5", 1, None, 3, 11, False), ("a6", 1, "t2", 5, 9, False),  # an evening's visit leads to a later day's booking
        ("a7", 1, "t3", 5, 9, False),  # booked at the same time, so by session_id
        ("a8", 1, None, 6, 9, False), ("a9", 1, "t4", 7, 9, False),  # listed below, so without a row
        ("b1", 1, None, 7, 10, False), ("b2", 1, "t5", 8, 9, False), ("b3", 1, None, 9, 9, False), ("b4", 1, "t2", 9, 10, True),
        ("c1", 2, "t6", 1, 9, True), ("c2", 2, None, 2, 9, False),  # never booked, only cancelled
    ])
    listed = spark.createDataFrame([("a9",), ("a1",), ("a9",), (None,)], "session_id string")
    found = {r.trip_id: r for r in bookings.booking_journeys(log, listed).collect()}
    assert {t: (r.started_at.day, r.booked_at.day, r.sessions, r.page_clicks, r.minutes, r.discount_sessions, r.kept) for t, r in found.items()} == {
        "t1": (3, 3, 2, 20, 4.0, 1, True), "t2": (3, 5, 2, 20, 4.0, 0, False), "t3": (5, 5, 1, 10, 2.0, 0, True), "t5": (7, 8, 2, 20, 4.0, 0, True)}
    assert bookings.booking_journeys(log.limit(0), listed).count() == 0


def test_rebooking_curve(spark):
    log = _log(spark, [
        ("a1", 1, "t1", 1, 8, False), ("a2", 1, "t2", 1, 9, False), ("a3", 1, "t3", 4, 9, False),  # waits of 0 and 3 days, then 6 watched
        ("b1", 2, "t4", 5, 9, False), ("b2", 2, None, 10, 9, False),  # 5 days watched
        ("c1", 3, "t5", 5, 9, False), ("c2", 3, "t6", 6, 9, False)])  # no customer of the segmentation
    customers = spark.createDataFrame([(1, "x", "x", "x"), (2, "x", "x", "y")], ["user_id", *LABEL_COLUMNS])
    rows = bookings.rebooking_curve(log, customers).where(F.col("segmentation") == LABEL_COLUMNS[0]).orderBy("day").collect()
    assert [(r.label, r.day, r.at_risk, r.rebooked) for r in rows] == [("x", 0, 4, 1), ("x", 3, 3, 1)]
    assert [r.share_rebooked for r in rows] == pytest.approx([1 / 4, 1 / 2])


def test_recommendations(spark):
    visits = [(1, "Rome"), (1, "Oslo"), (2, "Rome"), (2, "Bern"), (3, "Rome"), (3, "Bern"), (4, "Kyiv"), (5, "Oslo"), (5, "Oslo")]
    found = destination_recommendations(spark.createDataFrame(visits, "user_id long, destination string"))
    rows = {(r.user_id, r["rank"]): (r.destination, r.score) for r in found.collect()}
    assert {k: d for k, (d, _) in rows.items()} == {(1, 1): "Bern", (2, 1): "Oslo", (3, 1): "Oslo", (5, 1): "Rome"}
    assert rows[1, 1][1] == pytest.approx(2 / 6**0.5) and rows[5, 1][1] == pytest.approx(1 / 6**0.5)


def test_equal_scores_are_in_order_of_the_destination(spark):
    visits = [(1, "Rome"), *[(2, d) for d in ("Rome", "f", "e", "d", "c", "b", "a")]]
    found = destination_recommendations(spark.createDataFrame(visits, "user_id long, destination string"))
    assert [r.destination for r in found.orderBy("rank").collect()] == ["a", "b", "c", "d", "e"]


def test_scores_are_ranked_where_they_are_added_up(spark):
    visits = [(user, f"d{(user * k) % 11}") for user in range(1, 30) for k in (1, 2, 5)]
    found = destination_recommendations(spark.createDataFrame(visits, "user_id long, destination string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(set#\d+L, destination#", plan)


def test_recommendations_without_broadcast(spark, monkeypatch):
    visits = [(user, f"d{(user * k) % 11}") for user in range(1, 30) for k in (1, 2, 5)]
    visited = spark.createDataFrame(visits, "user_id long, destination string")
    rows = [sorted((r.user_id, r["rank"], r.destination) for r in destination_recommendations(visited).collect())]
    monkeypatch.setattr(recommendations, "BROADCAST_PAIRS", 0)
    monkeypatch.setattr(recommendations, "SCORES_PER_TASK", 20)
    rows.append(sorted((r.user_id, r["rank"], r.destination) for r in destination_recommendations(visited).collect()))
    assert rows[0] and rows[0] == rows[1]
