SELECT user_id, ads_per_km FROM customer_segments
