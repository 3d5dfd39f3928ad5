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
long_values AS (
    SELECT * FROM numeric_features UNPIVOT (value FOR feature IN (gender, home_country, months_since_sign_up, has_children, is_married, is_family, age, avg_days_from_res_to_trip, total_number_of_sessions, total_number_of_page_clicks, total_session_duration_in_minutes, total_trips, total_discounted_trips, total_hotel_discounted_trips, total_flight_discounted_trips, total_cancelled_trips, total_flights, return_flights, total_hotel_res, total_paid_for_flights_before_disc, avg_paid_for_flights_before_disc, total_paid_for_flights_after_disc, avg_paid_for_flights_after_disc, total_disc_for_flights, avg_disc_for_flight, avg_disc_perc_for_flight, avg_disc_perc_for_hotel, total_paid_for_hotels_before_disc, avg_paid_for_hotels_before_disc, total_paid_for_hotels_after_disc, avg_paid_for_hotels_after_disc, total_disc_for_hotels, avg_disc_for_hotels, avg_num_of_rooms_per_hotel_res, avg_num_of_nights_per_hotel_res, tot_num_of_nights_for_hotel_res, num_of_diff_hotels_stayed, num_of_diff_hotel_groups_stayed, num_of_diff_hotel_cities_stayed, num_of_diff_flight_dest, num_of_diff_airlines, num_of_diff_routes, avg_num_of_seats_booked_per_flight, tot_num_of_seats_booked_for_flights, tot_number_of_checked_bags_for_flights, avg_of_checked_bags_for_flights, tot_flight_dist_km, avg_flight_dist_km, customer_value, ads_per_km, discount_flight_proportion, bargain_hunter_index, avg_session_dur_min))
),
ranges AS (
    SELECT feature, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0 AS w
    FROM long_values GROUP BY feature
),
grid AS (
    SELECT r.*, b.bin, r.lo + (b.bin - 1) * r.w AS lower, r.lo + b.bin * r.w AS upper
    FROM ranges r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b
)
SELECT g.feature, g.bin, g.lower, g.upper,
       CAST(count(v.value) AS BIGINT) AS count
FROM grid g
LEFT JOIN long_values v ON v.feature = g.feature AND (
    (g.w > 0 AND ((v.value >= g.lower AND v.value < g.upper) OR (g.bin = 10 AND v.value = g.hi)))
    OR (g.w = 0 AND g.bin = 1))
GROUP BY g.feature, g.bin, g.lower, g.upper
