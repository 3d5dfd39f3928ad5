SELECT t.user_id, t.trip_id, CAST(t.discounted_trips AS INTEGER) AS discounted_trips,
       CAST(t.hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips,
       coalesce(t.origin_airport, u.home_city) || coalesce(t.destination, t.hotel_city) AS route
FROM trip_rows t LEFT JOIN users u ON u.user_id = t.user_id
WHERE t.live
