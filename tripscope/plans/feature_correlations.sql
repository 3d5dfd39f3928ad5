, numeric_features AS (
    SELECT user_id,
           CAST(gender AS DOUBLE) AS gender,
           CAST(home_country AS DOUBLE) AS home_country,
           CAST(months_since_sign_up AS DOUBLE) AS months_since_sign_up,
           CAST(has_children AS DOUBLE) AS has_children,
           CAST(is_married AS DOUBLE) AS is_married,
           CAST(is_family AS DOUBLE) AS is_family,
           CAST(age AS DOUBLE) AS age,
           CAST(avg_days_from_res_to_trip AS DOUBLE) AS avg_days_from_res_to_trip,
           CAST(total_number_of_sessions AS DOUBLE) AS total_number_of_sessions,
           CAST(total_number_of_page_clicks AS DOUBLE) AS total_number_of_page_clicks,
           CAST(total_session_duration_in_minutes AS DOUBLE) AS total_session_duration_in_minutes,
           CAST(total_trips AS DOUBLE) AS total_trips,
           CAST(total_discounted_trips AS DOUBLE) AS total_discounted_trips,
           CAST(total_hotel_discounted_trips AS DOUBLE) AS total_hotel_discounted_trips,
           CAST(total_flight_discounted_trips AS DOUBLE) AS total_flight_discounted_trips,
           CAST(total_cancelled_trips AS DOUBLE) AS total_cancelled_trips,
           CAST(total_flights AS DOUBLE) AS total_flights,
           CAST(return_flights AS DOUBLE) AS return_flights,
           CAST(total_hotel_res AS DOUBLE) AS total_hotel_res,
           CAST(total_paid_for_flights_before_disc AS DOUBLE) AS total_paid_for_flights_before_disc,
           CAST(avg_paid_for_flights_before_disc AS DOUBLE) AS avg_paid_for_flights_before_disc,
           CAST(total_paid_for_flights_after_disc AS DOUBLE) AS total_paid_for_flights_after_disc,
           CAST(avg_paid_for_flights_after_disc AS DOUBLE) AS avg_paid_for_flights_after_disc,
           CAST(total_disc_for_flights AS DOUBLE) AS total_disc_for_flights,
           CAST(avg_disc_for_flight AS DOUBLE) AS avg_disc_for_flight,
           CAST(avg_disc_perc_for_flight AS DOUBLE) AS avg_disc_perc_for_flight,
           CAST(avg_disc_perc_for_hotel AS DOUBLE) AS avg_disc_perc_for_hotel,
           CAST(total_paid_for_hotels_before_disc AS DOUBLE) AS total_paid_for_hotels_before_disc,
           CAST(avg_paid_for_hotels_before_disc AS DOUBLE) AS avg_paid_for_hotels_before_disc,
           CAST(total_paid_for_hotels_after_disc AS DOUBLE) AS total_paid_for_hotels_after_disc,
           CAST(avg_paid_for_hotels_after_disc AS DOUBLE) AS avg_paid_for_hotels_after_disc,
           CAST(total_disc_for_hotels AS DOUBLE) AS total_disc_for_hotels,
           CAST(avg_disc_for_hotels AS DOUBLE) AS avg_disc_for_hotels,
           CAST(avg_num_of_rooms_per_hotel_res AS DOUBLE) AS avg_num_of_rooms_per_hotel_res,
           CAST(avg_num_of_nights_per_hotel_res AS DOUBLE) AS avg_num_of_nights_per_hotel_res,
           CAST(tot_num_of_nights_for_hotel_res AS DOUBLE) AS tot_num_of_nights_for_hotel_res,
           CAST(num_of_diff_hotels_stayed AS DOUBLE) AS num_of_diff_hotels_stayed,
           CAST(num_of_diff_hotel_groups_stayed AS DOUBLE) AS num_of_diff_hotel_groups_stayed,
           CAST(num_of_diff_hotel_cities_stayed AS DOUBLE) AS num_of_diff_hotel_cities_stayed,
           CAST(num_of_diff_flight_dest AS DOUBLE) AS num_of_diff_flight_dest,
           CAST(num_of_diff_airlines AS DOUBLE) AS num_of_diff_airlines,
           CAST(num_of_diff_routes AS DOUBLE) AS num_of_diff_routes,
           CAST(avg_num_of_seats_booked_per_flight AS DOUBLE) AS avg_num_of_seats_booked_per_flight,
           CAST(tot_num_of_seats_booked_for_flights AS DOUBLE) AS tot_num_of_seats_booked_for_flights,
           CAST(tot_number_of_checked_bags_for_flights AS DOUBLE) AS tot_number_of_checked_bags_for_flights,
           CAST(avg_of_checked_bags_for_flights AS DOUBLE) AS avg_of_checked_bags_for_flights,
           CAST(tot_flight_dist_km AS DOUBLE) AS tot_flight_dist_km,
           CAST(avg_flight_dist_km AS DOUBLE) AS avg_flight_dist_km,
           CAST(customer_value AS DOUBLE) AS customer_value,
           CAST(ads_per_km AS DOUBLE) AS ads_per_km,
           CAST(discount_flight_proportion AS DOUBLE) AS discount_flight_proportion,
           CAST(bargain_hunter_index AS DOUBLE) AS bargain_hunter_index,
           CAST(avg_session_dur_min AS DOUBLE) AS avg_session_dur_min
    FROM customer_segments
),
numbered AS (
    SELECT row_number() OVER () AS rid, * EXCLUDE (user_id) FROM numeric_features
),
long_values AS (
    SELECT * FROM numbered UNPIVOT (value FOR feature IN (gender, home_country, months_since_sign_up, has_children, is_married, is_family, age, avg_days_from_res_to_trip, total_number_of_sessions, total_number_of_page_clicks, total_session_duration_in_minutes, total_trips, total_discounted_trips, total_hotel_discounted_trips, total_flight_discounted_trips, total_cancelled_trips, total_flights, return_flights, total_hotel_res, total_paid_for_flights_before_disc, avg_paid_for_flights_before_disc, total_paid_for_flights_after_disc, avg_paid_for_flights_after_disc, total_disc_for_flights, avg_disc_for_flight, avg_disc_perc_for_flight, avg_disc_perc_for_hotel, total_paid_for_hotels_before_disc, avg_paid_for_hotels_before_disc, total_paid_for_hotels_after_disc, avg_paid_for_hotels_after_disc, total_disc_for_hotels, avg_disc_for_hotels, avg_num_of_rooms_per_hotel_res, avg_num_of_nights_per_hotel_res, tot_num_of_nights_for_hotel_res, num_of_diff_hotels_stayed, num_of_diff_hotel_groups_stayed, num_of_diff_hotel_cities_stayed, num_of_diff_flight_dest, num_of_diff_airlines, num_of_diff_routes, avg_num_of_seats_booked_per_flight, tot_num_of_seats_booked_for_flights, tot_number_of_checked_bags_for_flights, avg_of_checked_bags_for_flights, tot_flight_dist_km, avg_flight_dist_km, customer_value, ads_per_km, discount_flight_proportion, bargain_hunter_index, avg_session_dur_min))
),
feature_order (pos, feature) AS (
    VALUES
        (0, 'gender'),
        (1, 'home_country'),
        (2, 'months_since_sign_up'),
        (3, 'has_children'),
        (4, 'is_married'),
        (5, 'is_family'),
        (6, 'age'),
        (7, 'avg_days_from_res_to_trip'),
        (8, 'total_number_of_sessions'),
        (9, 'total_number_of_page_clicks'),
        (10, 'total_session_duration_in_minutes'),
        (11, 'total_trips'),
        (12, 'total_discounted_trips'),
        (13, 'total_hotel_discounted_trips'),
        (14, 'total_flight_discounted_trips'),
        (15, 'total_cancelled_trips'),
        (16, 'total_flights'),
        (17, 'return_flights'),
        (18, 'total_hotel_res'),
        (19, 'total_paid_for_flights_before_disc'),
        (20, 'avg_paid_for_flights_before_disc'),
        (21, 'total_paid_for_flights_after_disc'),
        (22, 'avg_paid_for_flights_after_disc'),
        (23, 'total_disc_for_flights'),
        (24, 'avg_disc_for_flight'),
        (25, 'avg_disc_perc_for_flight'),
        (26, 'avg_disc_perc_for_hotel'),
        (27, 'total_paid_for_hotels_before_disc'),
        (28, 'avg_paid_for_hotels_before_disc'),
        (29, 'total_paid_for_hotels_after_disc'),
        (30, 'avg_paid_for_hotels_after_disc'),
        (31, 'total_disc_for_hotels'),
        (32, 'avg_disc_for_hotels'),
        (33, 'avg_num_of_rooms_per_hotel_res'),
        (34, 'avg_num_of_nights_per_hotel_res'),
        (35, 'tot_num_of_nights_for_hotel_res'),
        (36, 'num_of_diff_hotels_stayed'),
        (37, 'num_of_diff_hotel_groups_stayed'),
        (38, 'num_of_diff_hotel_cities_stayed'),
        (39, 'num_of_diff_flight_dest'),
        (40, 'num_of_diff_airlines'),
        (41, 'num_of_diff_routes'),
        (42, 'avg_num_of_seats_booked_per_flight'),
        (43, 'tot_num_of_seats_booked_for_flights'),
        (44, 'tot_number_of_checked_bags_for_flights'),
        (45, 'avg_of_checked_bags_for_flights'),
        (46, 'tot_flight_dist_km'),
        (47, 'avg_flight_dist_km'),
        (48, 'customer_value'),
        (49, 'ads_per_km'),
        (50, 'discount_flight_proportion'),
        (51, 'bargain_hunter_index'),
        (52, 'avg_session_dur_min')
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.pos AS pa, b.pos AS pb
    FROM feature_order a JOIN feature_order b ON a.pos < b.pos
),
sums AS (
    SELECT x.feature AS feature_a, y.feature AS feature_b, count(*) AS n,
           corr(x.value, y.value) AS r,
           min(x.value) < max(x.value) AND min(y.value) < max(y.value) AS varies
    FROM long_values x JOIN long_values y ON x.rid = y.rid AND x.feature <> y.feature
    GROUP BY x.feature, y.feature
)
SELECT p.feature_a, p.feature_b, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       CASE WHEN s.n >= 2 AND s.varies THEN s.r END AS correlation
FROM pairs p LEFT JOIN sums s ON s.feature_a = p.feature_a AND s.feature_b = p.feature_b
