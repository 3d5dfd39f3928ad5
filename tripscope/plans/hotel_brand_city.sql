SELECT trip_id, split_part(hotel_name, ' - ', 1) AS hotel_group, split_part(hotel_name, ' - ', 2) AS hotel_city FROM hotels
