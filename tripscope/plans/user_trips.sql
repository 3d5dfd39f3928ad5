SELECT user_id, trip_id, CAST(discounted_trips AS INTEGER) AS discounted_trips,
       CAST(hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips, cancellation,
       CAST(flight_discounted_trips AS BIGINT) AS flight_discounted_trips, reservation_date,
       CAST(flight_rate AS DOUBLE) AS flight_discount_amount, CAST(hotel_rate AS DOUBLE) AS hotel_discount_amount,
       CAST(number_of_sessions_per_trip AS BIGINT) AS number_of_sessions_per_trip,
       CAST(number_of_page_click_per_trip AS BIGINT) AS number_of_page_click_per_trip,
       minutes_centi / 100.0 AS session_duration_per_trip_in_minutes
FROM user_trips
