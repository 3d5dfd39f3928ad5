SELECT user_id, total_number_of_sessions FROM customer_features
