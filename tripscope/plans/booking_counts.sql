SELECT user_id, total_flights, return_flights, total_hotel_res FROM customer_features
