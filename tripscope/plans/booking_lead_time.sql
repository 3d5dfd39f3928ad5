SELECT user_id, avg_days_from_res_to_trip FROM customer_features
