SELECT user_id, avg_num_of_seats_booked_per_flight, tot_num_of_seats_booked_for_flights, tot_number_of_checked_bags_for_flights, avg_of_checked_bags_for_flights FROM customer_features
