SELECT user_id, total_paid_for_flights_before_disc, avg_paid_for_flights_before_disc, total_paid_for_flights_after_disc, avg_paid_for_flights_after_disc, total_disc_for_flights, avg_disc_for_flight FROM customer_features
