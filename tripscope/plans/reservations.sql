SELECT trip_id, has_flight, has_hotel, hotel_name, hotel_group, hotel_city, nights_orj, CAST(nights AS INTEGER) AS nights,
       rooms, check_in_time, check_out_time, CAST(hotel_per_room_usd AS DOUBLE) AS hotel_per_room_usd,
       origin_airport, destination, destination_airport, seats, return_flight_booked, departure_time, return_time,
       checked_bags, trip_airline, CAST(destination_airport_lat AS DOUBLE) AS destination_airport_lat,
       CAST(destination_airport_lon AS DOUBLE) AS destination_airport_lon, CAST(base_fare_usd AS DOUBLE) AS base_fare_usd
FROM reservations
