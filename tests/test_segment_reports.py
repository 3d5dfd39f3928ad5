"""Monthly engagement and segment value shares on the hand-made customers, worked out by hand."""

import datetime as dt

import pytest

from tests.fixtures import golden_tables, write_tables
from tripscope.plans import jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")), golden_tables())


def test_monthly_engagement(spark, root):
    rows = {r["user_id"]: r.asDict() for r in jobs.monthly_engagement(spark, root).collect()}
    # Only the two active customers; every counted visit of theirs falls in March 2023.
    assert sorted(rows) == [1, 2]
    march = dt.date(2023, 3, 1)
    assert rows[1] == dict(user_id=1, month=march, sessions=10, page_clicks=100, minutes=20.0,
                           bookings=4, cancellations=1)
    assert rows[2] == dict(user_id=2, month=march, sessions=8, page_clicks=80, minutes=16.0,
                           bookings=0, cancellations=0)


def test_segment_spend_share(spark, root):
    rows = {(r["segmentation"], r["label"]): r.asDict() for r in jobs.segment_spend_share(spark, root).collect()}
    assert len(rows) == 4
    budget = rows[("budget_segmentation", "Low Budget")]
    assert (budget["users"], budget["user_share"], budget["trips"], budget["trip_share"]) == (2, 1.0, 3, 1.0)
    assert budget["flight_spend"] == pytest.approx(1100.01)
    assert budget["hotel_spend_share"] == pytest.approx(1.0)
    occasional = rows[("booking_rate_per_session_segmentation", "Occasional Booker")]
    never = rows[("booking_rate_per_session_segmentation", "Never Booker")]
    assert occasional["user_share"] == never["user_share"] == 0.5
    assert (occasional["trip_share"], never["trip_share"]) == (1.0, 0.0)
    assert never["flight_spend"] == 0.0 and never["flight_spend_share"] == 0.0
    assert occasional["hotel_spend"] == pytest.approx(460.0)
