SELECT user_id, num_of_diff_hotels_stayed, num_of_diff_hotel_groups_stayed, num_of_diff_hotel_cities_stayed, num_of_diff_flight_dest, num_of_diff_airlines, num_of_diff_routes FROM customer_features
