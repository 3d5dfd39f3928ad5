SELECT user_id, customer_value FROM customer_segments
