SELECT user_id, total_discounted_trips, total_hotel_discounted_trips, total_flight_discounted_trips, avg_disc_perc_for_flight, avg_disc_perc_for_hotel FROM customer_features
