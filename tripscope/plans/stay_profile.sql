SELECT user_id, avg_num_of_rooms_per_hotel_res, avg_num_of_nights_per_hotel_res, tot_num_of_nights_for_hotel_res FROM customer_features
