SELECT user_id, tot_flight_distance_km, tot_flight_dist_km, avg_flight_dist_km FROM customer_features
