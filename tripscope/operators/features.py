"""The per-customer feature table: 52 columns per active adult customer.

Trip groups are joined to the customer's profile, then rolled up per customer in a
single aggregation whose buffers are all fixed-width numbers, so Spark aggregates
partially inside every map task before the shuffle; a customer holding a large share of
the log costs one partial row per task. The six exact distinct counts sit in the same
aggregation: Spark rewrites them into an expansion by (customer, kind, value) that is
de-duplicated by shuffling, so no per-customer set is ever held in memory and the trip
pipeline runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numeric import mean_2dp, units_to_double

PROFILE_COLUMNS = [
    "user_id",
    "gender",
    "home_country",
    "home_city",
    "months_since_sign_up",
    "has_children",
    "is_married",
    "is_family",
    "age",
    "age_group",
]

DIVERSITY = {
    "num_of_diff_hotels_stayed": "hotel_name",
    "num_of_diff_hotel_groups_stayed": "hotel_group",
    "num_of_diff_hotel_cities_stayed": "hotel_city",
    "num_of_diff_flight_dest": "destination",
    "num_of_diff_airlines": "trip_airline",
    "num_of_diff_routes": "route",
}

SKETCH_LOG_SIZE = 14  # logarithm of the most buckets of an approximate count's sketch

FEATURE_COLUMNS = PROFILE_COLUMNS + [
    "avg_days_from_res_to_trip",
    "total_number_of_sessions",
    "total_number_of_page_clicks",
    "total_session_duration_in_minutes",
    "total_trips",
    "total_discounted_trips",
    "total_hotel_discounted_trips",
    "total_flight_discounted_trips",
    "total_cancelled_trips",
    "total_flights",
    "return_flights",
    "total_hotel_res",
    "total_paid_for_flights_before_disc",
    "avg_paid_for_flights_before_disc",
    "total_paid_for_flights_after_disc",
    "avg_paid_for_flights_after_disc",
    "total_disc_for_flights",
    "avg_disc_for_flight",
    "avg_disc_perc_for_flight",
    "avg_disc_perc_for_hotel",
    "total_paid_for_hotels_before_disc",
    "avg_paid_for_hotels_before_disc",
    "total_paid_for_hotels_after_disc",
    "avg_paid_for_hotels_after_disc",
    "total_disc_for_hotels",
    "avg_disc_for_hotels",
    "avg_num_of_rooms_per_hotel_res",
    "avg_num_of_nights_per_hotel_res",
    "tot_num_of_nights_for_hotel_res",
    *DIVERSITY,
    "avg_num_of_seats_booked_per_flight",
    "tot_num_of_seats_booked_for_flights",
    "tot_number_of_checked_bags_for_flights",
    "avg_of_checked_bags_for_flights",
    "tot_flight_distance_km",
    "tot_flight_dist_km",
    "avg_flight_dist_km",
]

# Column families of the feature table, as published one by one.
FAMILIES = {
    "booking_lead_time": ["avg_days_from_res_to_trip"],
    "engagement_totals": [
        "total_number_of_sessions",
        "total_number_of_page_clicks",
        "total_session_duration_in_minutes",
    ],
    "trip_counts": ["total_trips", "total_cancelled_trips"],
    "discount_usage": [
        "total_discounted_trips",
        "total_hotel_discounted_trips",
        "total_flight_discounted_trips",
        "avg_disc_perc_for_flight",
        "avg_disc_perc_for_hotel",
    ],
    "booking_counts": ["total_flights", "return_flights", "total_hotel_res"],
    "flight_spend": [
        "total_paid_for_flights_before_disc",
        "avg_paid_for_flights_before_disc",
        "total_paid_for_flights_after_disc",
        "avg_paid_for_flights_after_disc",
        "total_disc_for_flights",
        "avg_disc_for_flight",
    ],
    "hotel_spend": [
        "total_paid_for_hotels_before_disc",
        "avg_paid_for_hotels_before_disc",
        "total_paid_for_hotels_after_disc",
        "avg_paid_for_hotels_after_disc",
        "total_disc_for_hotels",
        "avg_disc_for_hotels",
    ],
    "stay_profile": [
        "avg_num_of_rooms_per_hotel_res",
        "avg_num_of_nights_per_hotel_res",
        "tot_num_of_nights_for_hotel_res",
    ],
    "travel_diversity": list(DIVERSITY),
    "seats_and_bags": [
        "avg_num_of_seats_booked_per_flight",
        "tot_num_of_seats_booked_for_flights",
        "tot_number_of_checked_bags_for_flights",
        "avg_of_checked_bags_for_flights",
    ],
    "distance_flown": ["tot_flight_distance_km", "tot_flight_dist_km", "avg_flight_dist_km"],
}


def _live(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.col("live"), c)


def _sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def _count(c: Column) -> Column:
    return F.count(c)


def feature_aggregates() -> list[Column]:
    """Partial sums and counts per customer; finished in ``finish_features``."""
    live = F.col("live")
    return [
        F.avg("lead_days").alias("_lead"),
        _sum(F.col("number_of_sessions_per_trip")).alias("total_number_of_sessions"),
        _sum(F.col("number_of_page_click_per_trip")).alias("total_number_of_page_clicks"),
        _sum(F.col("minutes_centi")).alias("_minutes_centi"),
        F.count(F.when(live & F.col("trip_id").isNotNull(), 1)).alias("total_trips"),
        _sum(F.col("discounted_trips").cast("long")).alias("total_discounted_trips"),
        _sum(F.col("hotel_discounted_trips").cast("long")).alias("total_hotel_discounted_trips"),
        _sum(F.col("flight_discounted_trips")).alias("total_flight_discounted_trips"),
        F.count(F.when(~live, 1)).alias("total_cancelled_trips"),
        _sum(F.col("legs").cast("long")).alias("total_flights"),
        F.count(F.when(live & F.col("has_flight") & F.col("return_flight_booked"), 1)).alias("return_flights"),
        F.count(F.when(live & F.col("has_hotel"), 1)).alias("total_hotel_res"),
        F.sum("flight_gross_c").alias("_fg"),
        F.sum("flight_net_u").alias("_fn"),
        F.sum("flight_saving_u").alias("_fs"),
        F.count("flight_gross_c").alias("_n_fare"),
        F.sum(_live("f_pct")).alias("_fp"),
        F.sum(_live("h_pct")).alias("_hp"),
        F.count(_live("f_pct")).alias("_n_live"),
        F.sum("hotel_gross_c").alias("_hg"),
        F.sum("hotel_net_u").alias("_hn"),
        F.sum("hotel_saving_u").alias("_hs"),
        F.count("hotel_gross_c").alias("_n_hotel"),
        F.sum(_live(F.col("rooms").cast("long"))).alias("_rooms"),
        F.count(_live("rooms")).alias("_n_rooms"),
        F.sum(_live(F.col("nights").cast("long"))).alias("_nights"),
        F.count(_live("nights")).alias("_n_nights"),
        F.sum(_live(F.col("seats").cast("long"))).alias("_seats"),
        F.count(_live("seats")).alias("_n_seats"),
        F.sum(_live(F.col("checked_bags").cast("long"))).alias("_bags"),
        F.count(_live("checked_bags")).alias("_n_bags"),
        F.sum(F.col("km_cos") * F.col("legs")).alias("_km_cos"),
        F.sum(F.col("km_hav") * F.col("legs")).alias("_km_hav"),
        F.avg(F.col("km_hav") * F.col("legs")).alias("_km_hav_avg"),
    ]


def _sketched_count(value: Column) -> Column:
    """Distinct values by a HyperLogLog sketch with a standard error below 1%.

    The sketch grows with the values it has met, so a customer with a short history costs a
    few bytes. It takes hashes because it would ignore an empty text.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_LOG_SIZE)))


def _distinct_aggregates(approximate: bool) -> list[Column]:
    """Exact or sketched distinct counts over live rows, inside the same aggregation."""
    count = _sketched_count if approximate else F.count_distinct
    return [count(_live(src)).alias(name) for name, src in DIVERSITY.items()]


def _zero(c: Column, dtype: str = "double") -> Column:
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def finish_features(agg: DataFrame) -> DataFrame:
    """Turn the partial columns into the published features (doubles and longs, no NULLs)."""
    def total(col: str, scale: int) -> Column:
        return _zero(units_to_double(F.col(col), scale))

    def mean(col: str, n: str, scale: int) -> Column:
        return _zero(mean_2dp(F.col(col), F.col(n), scale))

    return agg.withColumns(
        {
            "avg_days_from_res_to_trip": _zero(F.col("_lead")),
            "total_session_duration_in_minutes": total("_minutes_centi", 2),
            "total_paid_for_flights_before_disc": total("_fg", 2),
            "avg_paid_for_flights_before_disc": mean("_fg", "_n_fare", 2),
            "total_paid_for_flights_after_disc": total("_fn", 4),
            "avg_paid_for_flights_after_disc": mean("_fn", "_n_fare", 4),
            "total_disc_for_flights": total("_fs", 4),
            "avg_disc_for_flight": mean("_fs", "_n_fare", 4),
            "avg_disc_perc_for_flight": mean("_fp", "_n_live", 2),
            "avg_disc_perc_for_hotel": mean("_hp", "_n_live", 2),
            "total_paid_for_hotels_before_disc": total("_hg", 2),
            "avg_paid_for_hotels_before_disc": mean("_hg", "_n_hotel", 2),
            "total_paid_for_hotels_after_disc": total("_hn", 4),
            "avg_paid_for_hotels_after_disc": mean("_hn", "_n_hotel", 4),
            "total_disc_for_hotels": total("_hs", 4),
            "avg_disc_for_hotels": mean("_hs", "_n_hotel", 4),
            "avg_num_of_rooms_per_hotel_res": mean("_rooms", "_n_rooms", 0),
            "avg_num_of_nights_per_hotel_res": mean("_nights", "_n_nights", 0),
            "tot_num_of_nights_for_hotel_res": _zero(F.col("_nights"), "long"),
            "avg_num_of_seats_booked_per_flight": mean("_seats", "_n_seats", 0),
            "tot_num_of_seats_booked_for_flights": _zero(F.col("_seats"), "long"),
            "tot_number_of_checked_bags_for_flights": _zero(F.col("_bags"), "long"),
            "avg_of_checked_bags_for_flights": mean("_bags", "_n_bags", 0),
            "tot_flight_distance_km": _zero(F.col("_km_cos")),
            "tot_flight_dist_km": _zero(F.col("_km_hav")),
            "avg_flight_dist_km": _zero(F.col("_km_hav_avg")),
        }
    )


def customer_features(
    measured: DataFrame,
    profiles: DataFrame,
    min_sessions: int = 8,
    approximate_distinct: bool = False,
) -> DataFrame:
    """Roll measured trip groups up to the 52-column feature table.

    ``measured`` comes from ``trip_measures`` (so only known adult customers remain) and
    ``profiles`` from ``customer_profile``. Customers with fewer than ``min_sessions``
    counted sessions are dropped after the rollup.
    """
    agg = measured.groupBy("user_id").agg(*feature_aggregates(), *_distinct_aggregates(approximate_distinct))
    agg = agg.where(F.col("total_number_of_sessions") >= min_sessions)
    return with_profiles(agg, profiles, ["user_id"])


def with_profiles(agg: DataFrame, profiles: DataFrame, keys: list[str], *keep: str) -> DataFrame:
    """The feature table from the partial columns and the profiles with the same keys, before the columns in ``keep``."""
    out = finish_features(agg).join(profiles.select(*dict.fromkeys([*PROFILE_COLUMNS, *keys, *keep])), keys, "inner")
    out = out.withColumns({name: _zero(F.col(name), "long") for name in DIVERSITY})
    return out.select(*FEATURE_COLUMNS, *keep)
