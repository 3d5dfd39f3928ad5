SELECT user_id, trip_id, CAST(discounted_trips AS INTEGER) AS discounted_trips,
       CAST(hotel_discounted_trips AS INTEGER) AS hotel_discounted_trips, cancellation, live, has_flight, has_hotel,
       hotel_name, hotel_group, hotel_city, CAST(nights AS INTEGER) AS nights, rooms, destination, origin_airport,
       trip_airline, seats, checked_bags, return_flight_booked, CAST(base_fare_usd AS DOUBLE) AS base_fare_usd,
       CAST(hotel_per_room_usd AS DOUBLE) AS hotel_per_room_usd, departure_time, check_in_time
FROM trip_rows
