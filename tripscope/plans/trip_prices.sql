SELECT user_id, trip_id, CAST(discounted_trips AS INTEGER) AS discounted_trips,
       CAST(hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips,
       CAST(base_fare_usd AS DOUBLE) AS flight_gross,
       CAST(base_fare_usd * (1 - flight_rate) AS DOUBLE) AS flight_net,
       CAST(base_fare_usd * flight_rate AS DOUBLE) AS flight_saving,
       CAST(hotel_per_room_usd * rooms * nights AS DOUBLE) AS hotel_gross,
       CAST(hotel_per_room_usd * rooms * nights * (1 - hotel_rate) AS DOUBLE) AS hotel_net,
       CAST(hotel_per_room_usd * rooms * nights * hotel_rate AS DOUBLE) AS hotel_saving
FROM trip_rows
WHERE live AND trip_id IS NOT NULL
