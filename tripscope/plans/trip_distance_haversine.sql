SELECT user_id, trip_id, CAST(discounted_trips AS INTEGER) AS discounted_trips,
       CAST(hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips,
       km, legs, km * legs AS km_total
FROM (
    SELECT t.*,
           CAST(CASE WHEN t.return_flight_booked THEN 2 WHEN NOT t.return_flight_booked THEN 1 END AS INTEGER) AS legs,
           12742.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS km
    FROM (
        SELECT tr.*,
               sin((radians(CAST(tr.destination_airport_lat AS DOUBLE)) - radians(CAST(u.home_airport_lat AS DOUBLE))) / 2)
                   * sin((radians(CAST(tr.destination_airport_lat AS DOUBLE)) - radians(CAST(u.home_airport_lat AS DOUBLE))) / 2)
                   + cos(radians(CAST(u.home_airport_lat AS DOUBLE))) * cos(radians(CAST(tr.destination_airport_lat AS DOUBLE)))
                   * sin((radians(CAST(tr.destination_airport_lon AS DOUBLE)) - radians(CAST(u.home_airport_lon AS DOUBLE))) / 2)
                   * sin((radians(CAST(tr.destination_airport_lon AS DOUBLE)) - radians(CAST(u.home_airport_lon AS DOUBLE))) / 2)
                   AS h
        FROM trip_rows tr JOIN users u ON u.user_id = tr.user_id
        WHERE tr.live AND tr.has_flight
    ) t
)
