SELECT user_id, total_trips, total_cancelled_trips FROM customer_features
