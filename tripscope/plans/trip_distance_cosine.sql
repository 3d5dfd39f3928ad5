SELECT user_id, trip_id, CAST(discounted_trips AS INTEGER) AS discounted_trips,
       CAST(hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips,
       km, legs, km * legs AS km_total
FROM (
    SELECT t.*,
           CAST(CASE WHEN t.return_flight_booked THEN 2 WHEN NOT t.return_flight_booked THEN 1 END AS INTEGER) AS legs,
           6371.0 * acos(CASE WHEN c > 1 THEN 1.0 WHEN c < -1 THEN -1.0 ELSE c END) AS km
    FROM (
        SELECT tr.*,
               cos(radians(CAST(tr.destination_airport_lat AS DOUBLE))) * cos(radians(CAST(u.home_airport_lat AS DOUBLE)))
                   * cos(radians(CAST(u.home_airport_lon AS DOUBLE)) - radians(CAST(tr.destination_airport_lon AS DOUBLE)))
                   + sin(radians(CAST(tr.destination_airport_lat AS DOUBLE))) * sin(radians(CAST(u.home_airport_lat AS DOUBLE)))
                   AS c
        FROM trip_rows tr JOIN users u ON u.user_id = tr.user_id
        WHERE tr.live AND tr.has_flight
    ) t
)
