"""Rule-based labels and value scores on top of the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import DEFAULT, SegmentationConfig
from tripscope.functions.numeric import ratio_or_zero
from tripscope.operators.features import FEATURE_COLUMNS

# Labels of each rule, from the lowest band to the catch-all.
BOOKER_LABELS = ("Rare Booker", "Occasional Booker", "Frequent Booker", "Never Booker", "Super Booker")
BUDGET_LABELS = ("Low Budget", "Moderate Budget", "High Budget", "Luxury Budget")
FLYER_LABELS = ("Rare Flyer", "Regular Flyer", "Frequent Flyer", "Bird")

LABEL_COLUMNS = ["booking_rate_per_session_segmentation", "budget_segmentation", "flyer_segmentation"]
SCORE_COLUMNS = [
    "customer_value",
    "ads_per_km",
    "discount_flight_proportion",
    "bargain_hunter_index",
    "avg_session_dur_min",
]
SEGMENT_COLUMNS = FEATURE_COLUMNS + LABEL_COLUMNS + SCORE_COLUMNS


def by_label(customers: DataFrame) -> DataFrame:
    """One row per customer and rule: segmentation and label, beside the other columns."""
    others = [c for c in customers.columns if c not in LABEL_COLUMNS]
    return customers.unpivot(others, LABEL_COLUMNS, "segmentation", "label")


def booker_label(sessions: Column, trips: Column, bounds=DEFAULT.booker_bounds) -> Column:
    """Label by sessions per kept trip, compared exactly as sessions <= bound * trips.

    The first matching band wins; without trips the ratio is undefined and the customer
    is a 'Never Booker'. Booking on every visit is 'Rare', which is how the rule reads.
    """
    rare, occasional, frequent, never, superb = BOOKER_LABELS
    has = trips > 0
    return (
        F.when(has & (sessions <= trips * bounds[0]), rare)
        .when(has & (sessions <= trips * bounds[1]), occasional)
        .when(has & (sessions <= trips * bounds[2]), frequent)
        .when(F.coalesce(trips, F.lit(0)) == 0, never)
        .otherwise(superb)
    )


def budget_label(avg_flight_net: Column, avg_hotel_net: Column, bounds=DEFAULT.budget_bounds) -> Column:
    """Label by the sum of the two rounded average net spends, compared in whole cents."""
    cents = F.round(avg_flight_net * 100).cast("long") + F.round(avg_hotel_net * 100).cast("long")
    low, moderate, high, luxury = BUDGET_LABELS
    return (
        F.when(cents <= bounds[0] * 100, low)
        .when(cents <= bounds[1] * 100, moderate)
        .when(cents <= bounds[2] * 100, high)
        .otherwise(luxury)
    )


def flyer_label(legs: Column, bounds=DEFAULT.flyer_bounds) -> Column:
    rare, regular, frequent, bird = FLYER_LABELS
    return (
        F.when(legs <= bounds[0], rare)
        .when(legs <= bounds[1], regular)
        .when(legs <= bounds[2], frequent)
        .otherwise(bird)
    )


def _spend_per_km() -> Column:
    return ratio_or_zero(F.col("total_paid_for_flights_after_disc"), F.col("tot_flight_dist_km"))


def _discount_proportion() -> Column:
    return ratio_or_zero(F.col("total_flight_discounted_trips"), F.col("total_trips"))


def add_segments(features: DataFrame, cfg: SegmentationConfig = DEFAULT, *keep: str) -> DataFrame:
    """Append the three labels and five scores to the feature table (60 columns), before the columns in ``keep``."""
    out = features.withColumns(
        {
            "booking_rate_per_session_segmentation": booker_label(
                F.col("total_number_of_sessions"), F.col("total_trips"), cfg.booker_bounds
            ),
            "budget_segmentation": budget_label(
                F.col("avg_paid_for_flights_after_disc"), F.col("avg_paid_for_hotels_after_disc"), cfg.budget_bounds
            ),
            "flyer_segmentation": flyer_label(F.col("total_flights"), cfg.flyer_bounds),
            "customer_value": ratio_or_zero(
                F.col("total_paid_for_flights_after_disc") + F.col("total_paid_for_hotels_after_disc"),
                F.col("total_trips"),
            ),
            "ads_per_km": _spend_per_km(),
            "discount_flight_proportion": _discount_proportion(),
            "avg_session_dur_min": ratio_or_zero(
                F.col("total_session_duration_in_minutes"), F.col("total_number_of_sessions")
            ),
        }
    )
    out = out.withColumn(
        "bargain_hunter_index",
        F.col("ads_per_km") * F.col("discount_flight_proportion") * F.col("avg_disc_perc_for_flight"),
    )
    return out.select(*SEGMENT_COLUMNS, *keep)


_INT_COLUMNS = {"gender", "home_country", "months_since_sign_up", "has_children", "is_married", "is_family", "age"}
_TEXT_COLUMNS = {"home_city", "age_group", *LABEL_COLUMNS}
_LONG_COLUMNS = {
    "user_id",
    "total_number_of_sessions",
    "total_number_of_page_clicks",
    "total_trips",
    "total_discounted_trips",
    "total_hotel_discounted_trips",
    "total_flight_discounted_trips",
    "total_cancelled_trips",
    "total_flights",
    "return_flights",
    "total_hotel_res",
    "tot_num_of_nights_for_hotel_res",
    "num_of_diff_hotels_stayed",
    "num_of_diff_hotel_groups_stayed",
    "num_of_diff_hotel_cities_stayed",
    "num_of_diff_flight_dest",
    "num_of_diff_airlines",
    "num_of_diff_routes",
    "tot_num_of_seats_booked_for_flights",
    "tot_number_of_checked_bags_for_flights",
}
# Columns rounded to two places, kept with two places in text exports.
TWO_PLACE_COLUMNS = [
    c for c in FEATURE_COLUMNS if c.startswith("avg_") and c not in ("avg_days_from_res_to_trip", "avg_flight_dist_km")
]


def _segment_type(name: str) -> str:
    if name in _INT_COLUMNS:
        return "int"
    if name in _TEXT_COLUMNS:
        return "string"
    if name in _LONG_COLUMNS:
        return "bigint"
    return "double"


# Declared schema of the segmentation table (60 columns).
SEGMENTS_DDL = ", ".join(f"{c} {_segment_type(c)}" for c in SEGMENT_COLUMNS)
