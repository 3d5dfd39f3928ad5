SELECT user_id, discount_flight_proportion FROM customer_segments
