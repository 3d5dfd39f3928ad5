"""The segmentation of five invented customers, worked out by hand."""

import math

import pytest

from tests.fixtures import golden_tables, write_tables
from tripscope.operators.segments import SEGMENT_COLUMNS
from tripscope.plans.segmentation import Segmentation

EXPECTED = {
    1: dict(
        gender=0, home_country=0, home_city="alpha", months_since_sign_up=13, has_children=1, is_married=1,
        is_family=1, age=26, age_group="26-30", avg_days_from_res_to_trip=20.0, total_number_of_sessions=10,
        total_number_of_page_clicks=100, total_session_duration_in_minutes=20.0, total_trips=3,
        total_discounted_trips=4, total_hotel_discounted_trips=2, total_flight_discounted_trips=4,
        total_cancelled_trips=1, total_flights=3, return_flights=1, total_hotel_res=2,
        total_paid_for_flights_before_disc=1200.01, avg_paid_for_flights_before_disc=600.01,
        total_paid_for_flights_after_disc=1100.01, avg_paid_for_flights_after_disc=550.01,
        total_disc_for_flights=100.0, avg_disc_for_flight=50.0, avg_disc_perc_for_flight=0.07,
        avg_disc_perc_for_hotel=0.05, total_paid_for_hotels_before_disc=500.0,
        avg_paid_for_hotels_before_disc=250.0, total_paid_for_hotels_after_disc=460.0,
        avg_paid_for_hotels_after_disc=230.0, total_disc_for_hotels=40.0, avg_disc_for_hotels=20.0,
        avg_num_of_rooms_per_hotel_res=1.5, avg_num_of_nights_per_hotel_res=2.5, tot_num_of_nights_for_hotel_res=5,
        num_of_diff_hotels_stayed=2, num_of_diff_hotel_groups_stayed=1, num_of_diff_hotel_cities_stayed=2,
        num_of_diff_flight_dest=2, num_of_diff_airlines=2, num_of_diff_routes=3,
        avg_num_of_seats_booked_per_flight=1.5, tot_num_of_seats_booked_for_flights=3,
        tot_number_of_checked_bags_for_flights=1, avg_of_checked_bags_for_flights=0.5,
        tot_flight_distance_km=25018.858495, tot_flight_dist_km=25018.858495, avg_flight_dist_km=12509.429248,
        booking_rate_per_session_segmentation="Occasional Booker", budget_segmentation="Low Budget",
        flyer_segmentation="Rare Flyer", customer_value=520.003333, ads_per_km=0.043967,
        discount_flight_proportion=1.333333, bargain_hunter_index=0.004104, avg_session_dur_min=2.0,
    ),
}
_TEXT = {"home_city": "beta", "age_group": "41-50", "booking_rate_per_session_segmentation": "Never Booker",
         "budget_segmentation": "Low Budget", "flyer_segmentation": "Rare Flyer"}
EXPECTED[2] = {c: 0 for c in EXPECTED[1]}
EXPECTED[2].update(_TEXT, gender=1, home_country=1, months_since_sign_up=11, age=50, total_number_of_sessions=8,
                   total_number_of_page_clicks=80, total_session_duration_in_minutes=16.0, avg_session_dur_min=2.0)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_tables())
    return Segmentation.from_path(spark, root).customer_segments.collect()


def test_two_customers_survive(golden):
    assert sorted(r["user_id"] for r in golden) == [1, 2]
    assert list(golden[0].asDict()) == SEGMENT_COLUMNS


@pytest.mark.parametrize("user", [1, 2])
def test_every_column(golden, user):
    row = next(r for r in golden if r["user_id"] == user).asDict()
    for col, want in EXPECTED[user].items():
        got = row[col]
        if isinstance(want, float) or isinstance(got, float):
            assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6), (col, got, want)
        else:
            assert got == want, (col, got, want)
